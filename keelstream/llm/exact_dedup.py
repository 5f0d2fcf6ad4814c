"""Exact deduplication using a two-pass Bloom filter.

The first pass builds a filter of digests that may occur more than once. In the second pass, rows
known to be unique skip the shuffle, and only duplicate candidates are grouped by digest.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The
row with the longest original text is kept, with ties broken by smallest id, nulls last. Identical
rows are treated like any other duplicates. Texts are hashed in full regardless of length, and
empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.joins import lookup_join, quoted, row_as_struct
from keelstream.llm.repeats import MAX_FILTER_BYTES, RepeatFilter
from keelstream.llm.workspace import Workspace


def text_digest(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of the text with ASCII whitespace removed."""
    return F.sha2(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256
    )


def _dedup_rank(doc_id: Column, text: Column) -> Column:
    """Return a sort key that orders the row to keep first."""
    return F.struct(
        (-F.coalesce(F.length(text), F.lit(0))).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    )


def duplicate_groups(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept and text_sha256.

    The texts are read once and never shuffled. Exactly one row per duplicate group is marked
    ``kept``, even when several rows have the same id and length.
    """
    workspace = Workspace(docs_df.sparkSession, "exact-dedup")
    doc_id = quoted(id_column)
    text = quoted(text_column)
    # The generated id breaks ties between identical rows; materialising it keeps it stable.
    rank = _dedup_rank(doc_id, text).withField(
        "serial", F.monotonically_increasing_id()
    )
    digests_df = workspace.save(
        "digests",
        docs_df.select(F.unhex(text_digest(text)).alias("digest"), rank.alias("rank")),
    )
    digest = F.col("digest")
    is_candidate = RepeatFilter(
        digests_df, digest, max_bytes=max_filter_bytes
    ).may_repeat(digest)
    candidates_df = workspace.save("suspects", digests_df.filter(is_candidate))
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("size")
    )
    groups_df = workspace.save("groups", groups_df.filter(F.col("size") > 1))
    labelled_df = lookup_join(
        candidates_df, groups_df, "digest", "size", F.col("rank.serial")
    )
    best_rank = F.coalesce("best", "rank")
    return labelled_df.unionByName(
        digests_df.filter(~is_candidate), allowMissingColumns=True
    ).select(
        F.col("rank.doc_id").alias("doc_id"),
        best_rank["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (best_rank["serial"] == F.col("rank.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove exact duplicates, preserving all input columns regardless of their names.

    With partial aggregation, each task shuffles only its top-ranked row per group, so a text with
    millions of duplicates does not cause skew.
    """
    digest = text_digest(quoted(text_column))
    is_candidate = RepeatFilter(docs_df, digest, max_bytes=max_filter_bytes).may_repeat(
        digest
    )
    candidates_df = docs_df.filter(is_candidate).select(
        digest.alias("digest"), row_as_struct(docs_df)
    )
    doc_id = F.col("row")[id_column]
    text = F.col("row")[text_column]
    rank = _dedup_rank(doc_id, text).withField("spelling", F.xxhash64(text))
    deduplicated_df = candidates_df.groupBy("digest").agg(
        F.min_by("row", rank).alias("row")
    )
    return docs_df.filter(~is_candidate).union(deduplicated_df.select("row.*"))
