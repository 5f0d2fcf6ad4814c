"""Offset continuity checks, which verify that each batch starts where the previous one ended.

A batch can break continuity in three ways. A partition with a saved offset is *missing* if the
batch has records for its topic but none for the partition. It has a *gap* if it starts after its
saved offset, and an *overlap* if it starts before. A partition with no saved offset may start
anywhere.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.arrays import force_shuffle_reuse
from keelstream.operators.records import (
    PARTITION_KEY,
    RECORD_KEY,
    compute_offset_ranges,
    compute_contiguous_offset_ranges,
)
from keelstream.operators.skew import with_preceding_aggregates

MISSING = "missing"
GAP = "gap"
OVERLAP = "overlap"


def classify_offset_mismatch() -> Column:
    """Return 'gap' or 'overlap' if ``from_offset`` differs from ``saved_offset``, else null."""
    from_offset = F.col("from_offset")
    saved_offset = F.col("saved_offset")
    return F.when(from_offset > saved_offset, GAP).when(
        from_offset < saved_offset, OVERLAP
    )


def advance_offsets(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Advance a consumer's offsets by one batch, returning one row per partition in either input.

    ``saved_offset`` is the position before the batch and ``next_offset`` the position after it,
    which never decreases. ``from_offset`` is null for an idle partition, and ``checksum`` is a hash
    of the delivered records. The inputs are combined in one aggregation, which is the only shuffle.
    """
    saved_offsets = positions.selectExpr(*PARTITION_KEY, "next_offset AS saved_offset")
    return (
        records.selectExpr(
            *RECORD_KEY, "batch_no", "xxhash64(offset, timestamp, key, value) AS digest"
        )
        .unionByName(saved_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.expr("max(batch_no) AS batch_no"),
            F.expr("max(saved_offset) AS saved_offset"),
            F.expr("min(offset) AS from_offset"),
            F.expr("greatest(max(offset) + 1, max(saved_offset)) AS next_offset"),
            F.expr("count(offset) AS row_count"),
            F.expr("bit_xor(digest) AS checksum"),
        )
    )


def faults(progress: DataFrame) -> DataFrame:
    """Return the partitions from :func:`advance_offsets` that break continuity, with a ``kind``."""
    topic_has_records = F.count("from_offset").over(Window.partitionBy("topic")) > 0
    is_missing = F.col("from_offset").isNull() & topic_has_records
    kind = F.when(is_missing, MISSING).otherwise(classify_offset_mismatch())
    return progress.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def find_gaps_and_overlaps(records: DataFrame) -> DataFrame:
    """Return each batch and partition that does not start where its previous batch ended."""
    batch_window = Window.partitionBy(*PARTITION_KEY).orderBy("batch_no")
    return (
        compute_offset_ranges(records)
        .withColumn("saved_offset", F.lag("next_offset").over(batch_window))
        .select(
            "batch_no",
            *PARTITION_KEY,
            "saved_offset",
            "from_offset",
            classify_offset_mismatch().alias("kind"),
            F.abs(F.col("from_offset") - F.col("saved_offset")).alias("size"),
        )
        .filter(F.col("kind").isNotNull())
    )


def missing_partitions(records: DataFrame) -> DataFrame:
    """Return the previously seen partitions that are absent from a batch containing their topic.

    Each topic's batches get a sequence number, ``turn``. Only the gaps in a partition's sequence
    are exploded into rows, which avoids a cross join of batches and partitions.
    """
    topic_window = Window.partitionBy("topic")
    end_offsets = force_shuffle_reuse(
        compute_offset_ranges(records).select("batch_no", *PARTITION_KEY, "next_offset")
    )
    numbered_batches = (
        end_offsets.select("topic", "batch_no")
        .distinct()
        .withColumn("turn", F.row_number().over(topic_window.orderBy("batch_no")))
        .withColumn("last_turn", F.max("turn").over(topic_window))
    )
    ranges = end_offsets.join(numbered_batches, ["topic", "batch_no"])
    next_batch_index = F.lead("turn").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("turn")
    )
    idle_ranges = ranges.withColumn(
        "idle_until", F.coalesce(next_batch_index - 1, "last_turn")
    )
    missing = idle_ranges.filter(F.col("idle_until") > F.col("turn")).select(
        *PARTITION_KEY,
        F.col("next_offset").alias("saved_offset"),
        F.explode(F.sequence(F.col("turn") + 1, "idle_until")).alias("turn"),
    )
    return missing.join(numbered_batches, ["topic", "turn"]).select(
        "batch_no", *PARTITION_KEY, "saved_offset"
    )


def offset_holes(records: DataFrame) -> DataFrame:
    """Return each offset range between two records of a partition that was never delivered.

    A gap lies between a delivered range and the highest end offset of the preceding ranges. If
    several batches deliver the record on either side of it, the earliest batch is used.
    """
    ranges = with_preceding_aggregates(
        compute_contiguous_offset_ranges(records),
        PARTITION_KEY,
        ["first", "batch_no"],
        like=records.withColumnRenamed("offset", "first"),
        before=(F.max, F.struct("last", F.bitwise_not("batch_no").alias("earliness"))),
    )
    return ranges.select(
        *PARTITION_KEY,
        (F.col("before.last") + 1).alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - F.col("before.last") - 1).alias("missing"),
        (F.col("batch_no") == F.bitwise_not("before.earliness")).alias("inside_batch"),
    ).filter(F.col("missing") > 0)
