"""A Bloom filter that detects hashes that may occur more than once in a table.

The filter has two bit planes: bits set at least once, and bits set at least twice. All bits of a
duplicate hash are in the second plane, so a hash with any bit missing there is definitely unique.
Partial filters can be merged in any order, so each task builds its own. All bits of a hash fall in
one 64-bit word, so a lookup takes a single memory access.

The filter is broadcast, which limits its size, and the unique rows of a larger table would saturate
both planes. In that case the 8-byte hashes are counted across the cluster, which shuffles about as
much data as the partial filters would, and only the duplicates are inserted.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.batches import run_starts, unflatten
from keelstream.llm.workspace import Workspace, prepare_workers

BITS_PER_ROW = 16
MAX_FILTER_BYTES = 256 << 20

_BITS_PER_HASH = 5
_SHARDS = 256
_ENTRY = np.dtype([("place", "<u4"), ("bits", "<u8")])
_PARTIAL_FILTER = "shard int, is_second boolean, entries binary"


@dataclass(frozen=True)
class _Shape:
    """Filter dimensions: the number of 64-bit words per shard and of bits set per hash."""

    shard_words: int
    bits_per_hash: int

    @classmethod
    def for_rows(cls, num_rows: int, max_bytes: int) -> "_Shape":
        """Size the filter. If space is tight, fewer bits per hash minimize false positives."""
        shard_words = max(
            1, min(num_rows * BITS_PER_ROW // 8, max_bytes) // (8 * _SHARDS)
        )
        optimal_bits = round(
            math.log(2) * 64 * shard_words * _SHARDS / max(num_rows, 1)
        )
        return cls(shard_words, min(max(optimal_bits, 1), _BITS_PER_HASH))

    def places(self, hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index (from its high bits) and bit mask (from its low bits)."""
        values = hashes.to_numpy().view(np.uint64)
        masks = np.zeros(len(values), np.uint64)
        for bit in range(self.bits_per_hash):
            masks |= np.uint64(1) << ((values >> (6 * bit)) & 63)
        return (values >> (6 * _BITS_PER_HASH)) % (self.shard_words * _SHARDS), masks


def _fold(word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Merge entries by word index. Return three rows: the sorted word indices and both planes."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    step = 1
    # After each pass, an entry aggregates the next 2 * step entries with the same word index.
    while len(idx := np.flatnonzero(word_idx[step:] == word_idx[:-step])):
        twice[idx] |= twice[idx + step] | (once[idx] & once[idx + step])
        once[idx] |= once[idx + step]
        step *= 2
    return np.stack((word_idx, once, twice))[:, run_starts(word_idx)]


def _build_partial_filters(
    shape: _Shape, all_repeat: bool, batches: Iterator[pa.RecordBatch]
):
    """Yield the bit planes of each batch's filter, split by shard and omitting zero words."""
    for batch in batches:
        word_idx, masks = shape.places(batch["hash"])
        word_idx, once, twice = _fold(word_idx, masks, np.zeros_like(masks))
        for is_second, bits in (
            [(True, once)] if all_repeat else [(False, once), (True, twice)]
        ):
            shards, offsets = np.divmod(word_idx[bits != 0], shape.shard_words)
            if len(starts := run_starts(shards)):
                entries = np.rec.fromarrays((offsets, bits[bits != 0]), _ENTRY)
                shard_entries = unflatten(entries, np.append(starts, len(entries)))
                yield pa.record_batch(
                    {
                        "shard": shards[starts].astype(np.int32),
                        "is_second": np.full(len(starts), is_second),
                        "entries": shard_entries.cast(pa.binary()),
                    }
                )


def _merge_shards(shard_words: int, batches: Iterator[pa.RecordBatch]):
    planes = defaultdict(lambda: np.zeros((2, shard_words), np.uint64))
    for batch in batches:
        for shard, is_second, payload in zip(*batch.to_pydict().values()):
            seen, repeated = planes[shard]
            entries = np.frombuffer(payload, _ENTRY)
            offsets, bits = entries["place"], entries["bits"]
            repeated[offsets] |= bits if is_second else seen[offsets] & bits
            if not is_second:
                seen[offsets] |= bits
    for shard, (_, repeated) in planes.items():
        yield pa.record_batch(
            {"shard": np.int32([shard]), "words": [repeated.tobytes()]}
        )


def _broadcast_repeat_bits(
    hashes: DataFrame, shape: _Shape, all_repeat: bool
) -> Broadcast:
    spark = hashes.sparkSession
    prepare_workers(spark)
    shards = (
        hashes.mapInArrow(
            partial(_build_partial_filters, shape, all_repeat), _PARTIAL_FILTER
        )
        .repartition("shard")
        .mapInArrow(
            partial(_merge_shards, shape.shard_words), "shard int, words binary"
        )
    )
    repeated = np.zeros((_SHARDS, shape.shard_words), np.uint64)
    for shard, words in shards.collect():
        repeated[shard] = np.frombuffer(words, np.uint64)
    return spark.sparkContext.broadcast(repeated.ravel())


class RepeatFilter:
    """A duplicate-key filter, built in a first pass and probed by ``may_repeat`` in a second.

    The filter uses two bytes per row, up to ``max_bytes``, which bounds what is collected and
    broadcast. Beyond that it uses two bytes per duplicate key, and if those do not fit either, the
    false positive rate rises. There are no false negatives.

    With ``all_repeat``, every key in ``rows`` tests positive, as in a standard Bloom filter.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column,
        max_bytes: int = MAX_FILTER_BYTES,
        all_repeat: bool = False,
    ):
        hashes = rows.select(F.xxhash64(key).alias("hash"))
        count = rows.count()
        if not all_repeat and count * BITS_PER_ROW > 8 * max_bytes:
            duplicates = (
                hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
            )
            hashes = Workspace(rows.sparkSession, "repeats").save("hashes", duplicates)
            count, all_repeat = hashes.count(), True
        self._shape = _Shape.for_rows(count, max_bytes)
        self._repeated = _broadcast_repeat_bits(hashes, self._shape, all_repeat)

    def may_repeat(self, key: Column) -> Column:
        """Return a predicate that is false only if ``key`` occurs at most once in the table."""
        shape, repeated = self._shape, self._repeated

        @F.arrow_udf("boolean")
        def may_repeat(hashes: pa.Array) -> pa.Array:
            word_idx, masks = shape.places(hashes)
            return pa.array((repeated.value[word_idx] & masks) == masks)

        return may_repeat(F.xxhash64(key))
