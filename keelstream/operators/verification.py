"""Verify offset continuity for all consumer groups over an entire log at once.

A group stops at its first batch that fails the continuity check, so all earlier batches were
committed. Each batch can therefore be compared with the previous one, without looping over
groups or batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.arrays import force_shuffle_reuse
from keelstream.operators.consumers import (
    ASSIGNMENT_KEY,
    SUBSCRIPTION_KEY,
    subscriptions,
    with_backlog_aggregates,
)
from keelstream.operators.continuity import classify_offset_mismatch
from keelstream.operators.records import PARTITION_KEY, compute_contiguous_offset_ranges

_BATCH_PARTITION_KEY = ["batch_no", *PARTITION_KEY]


def compute_group_ranges(
    log_df: DataFrame, groups_df: DataFrame, saved_offsets_df: DataFrame
) -> DataFrame:
    """Compute each group's offset range and prior saved offset per batch and partition.

    Rows below the group's starting offset are excluded, and any resulting empty range is dropped.
    """
    contiguous_ranges_df = force_shuffle_reuse(compute_contiguous_offset_ranges(log_df))
    offset_bounds = [
        F.min("first").alias("from_offset"),
        F.max("last").alias("to_offset"),
    ]
    ranges_df = force_shuffle_reuse(
        contiguous_ranges_df.groupBy(*_BATCH_PARTITION_KEY).agg(*offset_bounds)
    )
    start_offset = F.col("next_offset")

    start_offsets_df = saved_offsets_df.select(*PARTITION_KEY, start_offset).distinct()
    partial_ranges_df = (
        ranges_df.join(start_offsets_df, PARTITION_KEY)
        .filter(
            (F.col("from_offset") < start_offset) & (start_offset <= F.col("to_offset"))
        )
        .select(*_BATCH_PARTITION_KEY, start_offset)
    )
    # A starting offset may fall in a gap, so find the first contiguous range ending at or after it.
    resume_offsets_df = with_backlog_aggregates(
        partial_ranges_df,
        contiguous_ranges_df.withColumnRenamed("last", "offset"),
        _BATCH_PARTITION_KEY,
        like=log_df,
        next_run=(F.min, "first"),
    )

    assignment_window = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("batch_no")
    return (
        subscriptions(groups_df)
        .join(ranges_df, "topic")
        .join(saved_offsets_df, ASSIGNMENT_KEY, "left")
        .filter(start_offset.isNull() | (start_offset <= F.col("to_offset")))
        .join(resume_offsets_df, [*_BATCH_PARTITION_KEY, "next_offset"], "left")
        .select(
            *ASSIGNMENT_KEY,
            "batch_no",
            F.coalesce(
                F.lag("to_offset").over(assignment_window) + 1, start_offset
            ).alias("saved_offset"),
            F.greatest("from_offset", "next_run", start_offset).alias("from_offset"),
            "to_offset",
        )
    )


def verify_groups(
    ranges_df: DataFrame, groups_df: DataFrame, saved_offsets_df: DataFrame
) -> DataFrame:
    """Report each group's valid batch count, its first failed batch and the cause of failure.

    ``ranges_df`` is the output of :func:`compute_group_ranges`.
    """
    initial_counts_df = saved_offsets_df.groupBy(*SUBSCRIPTION_KEY).agg(
        F.count("*").alias("saved_at_start")
    )
    cumulative_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("batch_no")
    expected_partitions = F.coalesce("saved_at_start", F.lit(0)) + F.sum(
        "first_seen"
    ).over(cumulative_window)
    batch_stats_df = (
        ranges_df.groupBy(*SUBSCRIPTION_KEY, "batch_no")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("saved_offset").isNull()).alias("first_seen"),
            F.count(classify_offset_mismatch()).alias("misplaced"),
        )
        .join(initial_counts_df, SUBSCRIPTION_KEY, "left")
        .withColumn("absent", expected_partitions - F.col("present"))
        .groupBy("group_id", "batch_no")
        .agg(F.sum("absent").alias("absent"), F.sum("misplaced").alias("misplaced"))
    )

    batch_no = F.col("batch_no")
    first_failed_batch = F.col("broken_batch")
    failed_batch_no = F.when(F.col("absent") + F.col("misplaced") > 0, batch_no)
    group_stats_df = (
        batch_stats_df.withColumn(
            "broken_batch", F.min(failed_batch_no).over(Window.partitionBy("group_id"))
        )
        .filter(first_failed_batch.isNull() | (batch_no <= first_failed_batch))
        .groupBy("group_id")
        .agg(
            F.count_if(failed_batch_no.isNull()).alias("good_batches"),
            F.max(first_failed_batch).alias("broken_batch"),
            F.sum("absent").alias("absent_partitions"),
            F.sum("misplaced").alias("misplaced_partitions"),
        )
    )
    return (
        groups_df.select("group_id")
        .join(group_stats_df, "group_id", "left")
        .fillna(0, ["good_batches", "absent_partitions", "misplaced_partitions"])
    )


def compute_verified_offsets(
    ranges_df: DataFrame, group_results_df: DataFrame
) -> DataFrame:
    """Compute the offsets that each group commits before its first failed batch, if any."""
    first_failed_batch = F.col("broken_batch")
    return (
        ranges_df.join(
            group_results_df.select("group_id", first_failed_batch), "group_id"
        )
        .filter(first_failed_batch.isNull() | (F.col("batch_no") < first_failed_batch))
        .groupBy(*ASSIGNMENT_KEY)
        .agg((F.max("to_offset") + 1).alias("next_offset"))
    )
