"""Harmonic bin packing of tokenized documents into training sequences.

A piece of length n is in size class k = capacity // n: k such pieces fit into a sequence and k + 1
do not. Each task keeps one open sequence per class and closes it at exactly k pieces, so tasks run
independently and no shuffle is needed.

On its own, that rule can leave half a sequence empty. Documents are therefore split at the class
boundaries (capacity, capacity // 2, capacity // 3, ...) until the remainder fills its slot to
within ``slack`` tokens. Sequences that are still open when a task ends are repacked using first-fit
decreasing.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.llm.batches import lengths_to_offsets, unflatten
from keelstream.llm.joins import quoted
from keelstream.llm.tokens import Vocabulary, worker_encoder

_PIECE_FIELDS = ["doc_id", "doc_tokens", "start", "length", "offset"]
_ID_BYTES = 4


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def split_lengths(length: int, capacity: int, slack: int) -> Iterator[int]:
    """Yield piece lengths that sum to ``length`` and each fill a slot to within ``slack``."""
    while length:
        slots = capacity // length
        fills_slot = slots and capacity // slots - length <= slack
        piece_length = length if fills_slot else capacity // (slots + 1)
        yield piece_length
        length -= piece_length


class HarmonicBins:
    """The open sequences of a task, one per size class."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece to its bin and return the completed sequence, if any."""
        slots = self._capacity // len(piece.ids)
        self._open[slots].append(piece)
        return [self._open.pop(slots)] if len(self._open[slots]) == slots else []

    def drain(self) -> list[list[Piece]]:
        """Flush the open sequences, repacking their pieces using first-fit decreasing."""
        pieces = [
            piece for slots in sorted(self._open) for piece in self._open.pop(slots)
        ]
        sequences: list[list[Piece]] = []
        remaining: list[int] = []
        for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
            bin_idx = next(
                (i for i, free in enumerate(remaining) if free >= len(piece.ids)),
                len(remaining),
            )
            if bin_idx == len(remaining):
                sequences.append([])
                remaining.append(self._capacity)
            sequences[bin_idx].append(piece)
            remaining[bin_idx] -= len(piece.ids)
        return sequences


def _pieces(
    doc_id: int | None, ids: np.ndarray, capacity: int, slack: int
) -> Iterator[Piece]:
    start = 0
    for length in split_lengths(len(ids), capacity, slack):
        # Copy the slice so that a buffered piece does not keep the whole batch in memory.
        yield Piece(doc_id, len(ids), start, ids[start : start + length].copy())
        start += length


def _to_record_batch(sequences: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for pieces in sequences for piece in pieces)
    )
    lengths = np.array([len(piece_tokens) for piece_tokens in ids])
    counts = np.array([len(pieces) for pieces in sequences])
    token_offsets = lengths_to_offsets(lengths)
    piece_offsets = lengths_to_offsets(counts)
    offsets = token_offsets[:-1] - np.repeat(token_offsets[piece_offsets[:-1]], counts)
    fields = [
        pa.array(x, pa.int64()) for x in (doc_ids, doc_tokens, starts, lengths, offsets)
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    return pa.record_batch(
        {
            "token_ids": unflatten(
                np.concatenate(ids), token_offsets[piece_offsets]
            ).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(piece_offsets.astype(np.int32), pieces),
        }
    )


def _pack(
    vocabulary: Vocabulary, capacity: int, slack: int, batches: Iterator[pa.RecordBatch]
):
    bins = HarmonicBins(capacity)
    with worker_encoder(vocabulary) as encoder:
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for rows, ids, offsets in encoder.encode(batch["text"]):
                completed = []
                for doc_id, token_ids in zip(
                    doc_ids[rows], np.split(ids, offsets[1:-1])
                ):
                    for piece in _pieces(doc_id, token_ids, capacity, slack):
                        completed += bins.add(piece)
                if completed:
                    yield _to_record_batch(completed)
    if remaining := bins.drain():
        yield _to_record_batch(remaining)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    slack: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are sequence_id, n_tokens, padding, token_ids and pieces. ``token_ids`` are
    little-endian unsigned 32-bit integers. ``padding`` is the number of tokens that a loader
    appends: up to ``capacity``, or none if the length is a power of two. ``pieces`` records the
    source of each piece. With ``slack = capacity``, only documents over ``capacity`` are split.

    A null or empty text produces only the end token, a long text fills whole sequences, and
    duplicate rows are each packed. Null ids are preserved, other columns are ignored, and empty
    input produces no rows. Packing follows the input's partitioning and row order, so a task that
    reads from files is recomputed deterministically if its executor is lost.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack must not be negative")
    texts = docs.select(
        quoted(id_column).cast("long").alias("doc_id"),
        quoted(text_column).cast("string").alias("text"),
    )
    piece_schema = ", ".join(f"{name} long" for name in _PIECE_FIELDS)
    sequences = texts.mapInArrow(
        partial(_pack, vocabulary, capacity, slack),
        f"token_ids binary, pieces array<struct<{piece_schema}>>",
    )
    length = (F.length("token_ids") / _ID_BYTES).cast("long")
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"),
        length.alias("n_tokens"),
        F.when(F.bit_count(length) == 1, 0)
        .otherwise(capacity - length)
        .alias("padding"),
        "token_ids",
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: sequence_id, the ``pieces`` fields and its own ``token_ids``."""
    start_byte = F.col("offset") * _ID_BYTES + 1
    num_bytes = F.col("length") * _ID_BYTES
    return sequences.select("sequence_id", F.inline("pieces"), "token_ids").withColumn(
        "token_ids",
        F.substring("token_ids", start_byte.cast("int"), num_bytes.cast("int")),
    )
