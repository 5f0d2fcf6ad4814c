"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Fingerprints are first deduplicated, then bucketed by their fuzzy keys (see ``golay``), self-joined
in tiles of bounded size, and verified by exact Hamming distance. Buckets grow with the corpus, so
large tiles are partitioned again within their task using the pigeonhole principle (see
``hamming``). No matching pair is missed, and none is collected to the driver.

Null, empty and blank texts have fingerprint zero and are matched like any other. Texts of any
length are processed in full with bounded memory. Duplicate rows belong to the same group, and a
group's id is null only if all its members have null ids. Empty input produces an empty result.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelstream.llm import golay
from keelstream.llm.components import SpanningForest, connected_components
from keelstream.llm.hamming import link_near_duplicates
from keelstream.llm.joins import fits_broadcast, lookup_join, quoted, row_as_struct
from keelstream.llm.repeats import RepeatFilter
from keelstream.llm.tiles import repartition_by_tile, rebatch_by_tile
from keelstream.llm.workspace import Workspace, prepare_workers, shuffle_partitions

SHINGLE_WORDS = 4
BLOCK_ROWS = 1 << 16

_SEED = 42
_CHUNK_BYTES = 1 << 20
_SAMPLED_PER_BLOCK = 32
_MIN_BLOCK_ROWS = 1024
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of about one megabyte of text."""
    words: list[bytes] = []
    start, has_full_shingle = 0, False
    while start < len(text):
        space = _SPACE.search(text, start + _CHUNK_BYTES)
        end = space.end() if space else len(text)
        words += text[start:end].lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[i:] for i in range(length))))
            words, has_full_shingle = words[len(words) - length + 1 :], True
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        for shingles in _shingles(text.as_py() or b"", shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time, and a text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, shingle_words))

    return simhash(text.cast("string"))


def _with_bucket_keys(nodes: DataFrame) -> DataFrame:
    def explode_bucket_keys(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            keys, counts = golay.fuzzy_keys(fingerprints)
            yield pa.record_batch(
                {"bucket": keys, "node": np.repeat(fingerprints, counts)}
            )

    return nodes.mapInArrow(explode_bucket_keys, "bucket int, node long")


def _verified_links(max_distance: int, batches: Iterator[pa.RecordBatch]):
    forest = SpanningForest()
    for rows, offsets in rebatch_by_tile(batches):
        link_near_duplicates(rows["node"].to_numpy(), offsets, max_distance, forest)
    src, dst = np.ascontiguousarray(forest.links())
    yield pa.record_batch({"node": src, "other": dst})


def _build_groups(
    fingerprints: DataFrame, max_distance: int, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Return (node, copies, first) for each fingerprint whose group has more than one row.

    Each row of ``fingerprints`` has a fingerprint ``node`` and a ``rank``. ``first`` is the minimum
    rank in the group.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    distinct = fingerprints.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("rank").alias("rank")
    )
    distinct = workspace.save("distinct", distinct)
    nodes = distinct.select("node")

    # A fingerprint has about 30 keys, so a tile of two blocks this size is 1/4 of a task's rows.
    balanced_block_rows = (
        4 * distinct.count() // shuffle_partitions(fingerprints.sparkSession)
    )
    block_rows = min(block_rows, max(balanced_block_rows, _MIN_BLOCK_ROWS))
    stride = max(1, block_rows // _SAMPLED_PER_BLOCK)
    sample = _with_bucket_keys(
        nodes.filter(F.pmod(F.xxhash64("node"), F.lit(stride)) == 0)
    )
    bucket_sizes = sample.groupBy("bucket").agg((F.count("*") * stride).alias("size"))
    tiles = repartition_by_tile(
        _with_bucket_keys(nodes), bucket_sizes, block_rows, workspace
    )
    edges = tiles.mapInArrow(
        partial(_verified_links, max_distance), "node long, other long"
    )

    components = distinct.join(connected_components(edges, workspace), "node", "left")
    components = workspace.save(
        "rooted", components.withColumn("root", F.coalesce("root", "node"))
    )
    group_stats = components.groupBy("root").agg(
        F.min("rank").alias("first"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("nodes"),
    )
    group_stats = workspace.save("totals", group_stats.filter(F.col("rows") > 1))
    members = lookup_join(components, group_stats, "root", "nodes", F.col("node"))
    members = members.filter(F.col("rows").isNotNull()).select(
        "node", "copies", "first"
    )
    groups = workspace.save("groups", members)
    workspace.release(distinct, components, group_stats)
    return groups


def _dedup_rank(doc_id: Column, text: Column) -> Column:
    """Return a sort key that is lowest for the row to keep and ties only on equal id and text."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("spelling"),
    )


def _assign_groups(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    shingle_words: int,
    max_distance: int,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return (node, rank, first) for each row; ``first`` is null for singleton groups."""
    prepare_workers(docs.sparkSession)
    fingerprints = docs.select(
        fingerprint(text, shingle_words).alias("node"),
        _dedup_rank(doc_id, text).alias("rank"),
    )
    fingerprints = workspace.save("fingerprints", fingerprints)
    groups = _build_groups(fingerprints, max_distance, block_rows, workspace)
    return lookup_join(fingerprints, groups, "node", "copies", F.col("rank"))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each document's doc_id, fingerprint and component_id (its group's smallest id)."""
    workspace = Workspace(docs.sparkSession, "simhash")
    doc_id = quoted(id_column)
    text = quoted(text_column)
    rows = _assign_groups(
        docs, doc_id, text, shingle_words, max_distance, block_rows, workspace
    )
    return rows.select(
        F.col("rank.doc_id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.coalesce("first", "rank")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id.

    All columns are preserved. If there are too many rows to drop to broadcast them, a Bloom filter
    of those rows lets the other documents skip the shuffle.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    doc_id = quoted(id_column)
    text = quoted(text_column)
    rows = _assign_groups(
        docs, doc_id, text, shingle_words, max_distance, block_rows, workspace
    )
    decisions = (
        rows.filter(F.col("first").isNotNull())
        .groupBy("rank", (F.col("rank") == F.col("first")).alias("stays"))
        .agg(F.count("*").alias("rows"))
    )
    decisions = workspace.save(
        "verdicts", decisions.filter(~F.col("stays") | (F.col("rows") > 1))
    )

    ranked = docs.select(_dedup_rank(doc_id, text).alias("rank"), row_as_struct(docs))
    is_candidate = F.lit(True)
    if not fits_broadcast(decisions):
        rank = F.col("rank")
        is_candidate = RepeatFilter(decisions, rank, all_repeat=True).may_repeat(rank)
    joined = lookup_join(
        ranked.filter(is_candidate), decisions, "rank", "rows", F.spark_partition_id()
    )
    deduped = ranked.filter(~is_candidate).union(
        joined.filter("stays IS NULL").select("rank", "row")
    )
    if not decisions.filter("stays").isEmpty():
        deduped = deduped.union(
            joined.filter("stays").select("rank", "row").dropDuplicates(["rank"])
        )
    return deduped.select("row.*")
