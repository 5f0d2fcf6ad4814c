"""Reconciliation, compaction and repair of an archive of (topic, value) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.records import (
    RECORD_KEY,
    deduplicate_records,
    with_unread_flag,
    messages,
)


def copy_count(archive: DataFrame) -> Column:
    """Return the message count of each row: ``copies`` in a compacted archive, otherwise 1."""
    return F.col("copies") if "copies" in archive.columns else F.lit(1).cast("long")


def count_copies(archive: DataFrame) -> DataFrame:
    """Return one row per distinct (topic, value), with its total number of ``copies``."""
    return archive.groupBy("topic", "value").agg(
        F.sum(copy_count(archive)).alias("copies")
    )


def compare_with_log(
    archive: DataFrame, log_records: DataFrame, position: DataFrame
) -> DataFrame:
    """Count ``expected`` records below ``position`` and ``archived`` rows per (topic, value).

    The archive stores no offsets, so the two sides can only be matched by content.
    """
    consumed = with_unread_flag(log_records, position).filter(~F.col("unread"))
    expected = messages(
        deduplicate_records(consumed.select(*RECORD_KEY, "batch_no", "value"))
    )
    archived = archive.select("topic", "value", F.lit(0), copy_count(archive))
    return (
        expected.withColumns({"expected": F.lit(1), "archived": F.lit(0)})
        .union(archived)
        .groupBy("topic", "value")
        .agg(F.sum("expected").alias("expected"), F.sum("archived").alias("archived"))
    )


def restore_missing_copies(comparison: DataFrame) -> DataFrame:
    """Backfill each (topic, value) so that ``copies`` is at least its count in the log.

    ``restored`` counts the added copies, and no row is removed. For values still in the log,
    ``excess`` counts the copies beyond the log's. These may be duplicate writes, but without
    offsets they cannot be distinguished from older records with the same value.
    """
    expected = F.col("expected")
    archived = F.col("archived")
    copies = F.greatest(expected, archived)
    return comparison.select(
        "topic",
        "value",
        copies.alias("copies"),
        (copies - archived).alias("restored"),
        F.when(expected > 0, copies - expected).otherwise(0).alias("excess"),
    )


def discrepancies(comparison: DataFrame) -> DataFrame:
    """Return the (topic, value) count mismatches, plus one row per topic totalling the matches."""
    is_mismatch = F.col("expected") != F.col("archived")
    return comparison.groupBy(
        "topic",
        is_mismatch.alias("differs"),
        F.when(is_mismatch, F.col("value")).alias("value"),
    ).agg(F.sum("expected").alias("expected"), F.sum("archived").alias("archived"))


def reconciliation_summary(comparison: DataFrame) -> DataFrame:
    """Count expected, archived, lost, duplicated and unmatched (not in the log) rows per topic."""
    expected = F.col("expected")
    archived = F.col("archived")

    def sum_positive(delta: Column) -> Column:
        return F.sum(F.greatest(delta, F.lit(0)))

    return comparison.groupBy("topic").agg(
        F.sum(expected).alias("expected"),
        F.sum(archived).alias("archived"),
        sum_positive(expected - archived).alias("lost"),
        sum_positive(F.when(expected > 0, archived - expected)).alias("doubled"),
        sum_positive(F.when(expected == 0, archived)).alias("unmatched"),
    )
