"""Text tokenization with a ``tokenizers`` vocabulary file and a word-level cache.

A tokenizer spends most of its time on repeated words. Texts are therefore split at boundaries
that the tokenizer itself would use, each distinct word is encoded once, and the token ids are
reassembled with array operations. The result is identical to encoding each text in one call.
"""

import os
import string
import threading
import uuid
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keelstream.llm.batches import flatten, chunk_slices, unflatten
from keelstream.llm.plain_words import PlainWords
from keelstream.llm.workspace import prepare_workers, release_memory

_PORTION_BYTES = 1 << 20
_IDLE_SECONDS = 3.0
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_PAGE = 50_000
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PAGE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Synthetic text covering the constructs that tokenizers split differently.
_PROBE_TEXT = "It's  a tip,we'll see:\n\n Café né e\u0301 12 345\tx1 a.b!  \r\n<|endoftext|> ΟΔΟΣ 語 a "


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LETTER = _byte_set(string.ascii_letters)
_VISIBLE = _byte_set(string.ascii_letters + string.digits + string.punctuation)
_SPACE = _byte_set(" \t\r\n")
_PUNCTUATION = _byte_set('!"#$%&()*,.:;?')


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets into UTF-8 bytes that are safe to split at because no token spans them.

    They fall before whitespace that follows a visible character, and before punctuation that
    follows a letter.
    """
    candidates = np.flatnonzero(data[2:] <= ord("?")) + 2
    current = data[candidates]
    previous = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_visible = _VISIBLE[previous] | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    return candidates[
        (_SPACE[current] & after_visible) | (_PUNCTUATION[current] & _LETTER[previous])
    ]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length and up to eight bytes at its start, middle and end."""
    data, offsets = flatten(words)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    tail_offsets = np.maximum(lengths - 8, 0)
    excess_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    hashes = lengths.view(np.uint64)
    for pos in (starts, starts + (tail_offsets >> 1), starts + tail_offsets):
        hashes = (
            hashes ^ (hashes >> 29) ^ (windows[pos] << excess_bits >> excess_bits)
        ) * _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class Encoder:
    """Encodes text columns within one Python worker, using a bounded word cache.

    If a probe text shows that the tokenizer's output depends on neighbouring words, the encoder
    falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = PlainWords(self._tokenizer)
        self._end_id = end_id
        # Cached words get sequence numbers in insertion order. Each page is stored with its first
        # word's number, and each hash slot holds the number of the latest word hashed to it.
        self._pages: list[tuple[np.uint32, pa.RecordBatch]] = []
        self._numbers = np.zeros(1 << _SLOT_BITS, np.uint32)
        self._learned = 0
        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        words = [
            part.tobytes().decode() for part in np.split(probe, word_starts(probe))
        ]
        self._by_word = b"".join(self._tokenize(words)) == b"".join(
            self._tokenize([_PROBE_TEXT])
        )
        release_memory()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and row offsets for each chunk of texts.

        The end token is appended to every text. Null texts are treated as empty.
        """
        data, offsets = flatten(texts)
        for row_slice in chunk_slices(offsets, _PORTION_BYTES):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            ids, starts = self._encode(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            yield row_slice, np.insert(
                ids, starts[1:], self._end_id
            ), starts + np.arange(len(starts))

    def _encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        if self._by_word:
            is_split[word_starts(data)] = True
        split_points = np.flatnonzero(is_split)
        words = unflatten(data, split_points).dictionary_encode()
        ids, offsets = flatten(self._recall(words.dictionary).take(words.indices))
        return ids.view("<u4"), offsets[np.searchsorted(split_points, bounds)] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing only the cache misses."""
        slots = _hash_words(words)
        words = words.cast(pa.binary())
        seq_nums = self._numbers[slots]
        take_indices = np.full(len(words), -1)
        parts = []
        offset = 0
        for first_seq_num, page in self._pages:
            candidates = np.flatnonzero(seq_nums - first_seq_num < len(page))
            cached = page.take(seq_nums[candidates] - first_seq_num)
            hits = np.flatnonzero(pc.equal(cached["word"], words.take(candidates)))
            take_indices[candidates[hits]] = offset + hits
            parts.append(cached["ids"])
            offset += len(cached)
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = offset + np.arange(len(misses))
        new_words = words.take(misses)
        texts = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        page = pa.record_batch(
            [new_words, list(self._tokenize(texts))], schema=_PAGE_SCHEMA
        )
        self._remember(page, slots[misses])
        return (
            pa.concat_arrays([*parts, page["ids"]])
            .cast(pa.large_binary())
            .take(take_indices)
        )

    def _remember(self, page: pa.RecordBatch, slots: np.ndarray) -> None:
        first_seq_num = np.uint32(self._learned % (1 << 32))
        self._numbers[slots] = first_seq_num + np.arange(len(page), dtype=np.uint32)
        self._learned += len(page)
        if self._pages and len(self._pages[-1][1]) < _WORDS_PER_PAGE:
            first_seq_num, partial_page = self._pages.pop()
            page = pa.concat_batches([partial_page, page])
        self._pages.append((first_seq_num, page))
        while sum(page.nbytes for _, page in self._pages) > _REMEMBERED_BYTES:
            # Evict from the middle: old pages hold frequent words, new ones the current topic's.
            del self._pages[len(self._pages) // 2]

    def _tokenize(self, texts: list[str]) -> Iterator[bytes]:
        """Yield each text's packed token ids. Plain words go directly to the tokenizer's model."""
        model = self._tokenizer.model
        is_plain = self._plain.pattern.fullmatch
        for text in texts:
            if is_plain(text):
                ids = [
                    token.id
                    for token in model.tokenize(text.translate(self._plain.spelling))
                ]
            else:
                ids = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            yield array("I", ids).tobytes()


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors need no local copy of its file."""

    definition: Broadcast
    end_id: int
    largest_id: int
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file. ``end_id`` is appended to every document."""
        prepare_workers(spark)
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        return cls(spark.sparkContext.broadcast(tokenizer_json), end_id, largest_id)


_idle_encoders: dict[str, tuple[Encoder, threading.Timer]] = {}


@contextmanager
def worker_encoder(vocabulary: Vocabulary) -> Iterator[Encoder]:
    """Yield an encoder that a job's tasks reuse within a Python worker, until an idle timeout."""
    encoder, timer = _idle_encoders.pop(vocabulary.identity, (None, None))
    if timer:
        timer.cancel()
    encoder = encoder or Encoder(vocabulary.definition.value, vocabulary.end_id)
    yield encoder
    timer = threading.Timer(_IDLE_SECONDS, _evict_encoder, [vocabulary.identity])
    timer.daemon = True
    _idle_encoders[vocabulary.identity] = encoder, timer
    timer.start()
    release_memory()


def _evict_encoder(identity: str) -> None:
    _idle_encoders.pop(identity, None)
    release_memory()
