"""Consumer group operators: subscriptions, backlog, lag and starting offsets.

The log is either aggregated to one row per partition or unioned with the groups' offsets and
scanned once, so the cost is not multiplied by the number of groups that read a topic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.records import (
    PARTITION_KEY,
    RECORD_KEY,
    deduplicate_records,
    compute_log_bounds,
    value_size_bytes,
)
from keelstream.operators.skew import Aggregate, with_preceding_aggregates

SUBSCRIPTION_KEY = ["group_id", "topic"]
ASSIGNMENT_KEY = [*SUBSCRIPTION_KEY, "partition"]


def subscriptions(groups: DataFrame) -> DataFrame:
    """Explode each group's comma-separated topics into distinct (group_id, topic) rows."""
    topics = F.array_distinct(F.split("topics", ","))
    return groups.select("group_id", F.explode(topics).alias("topic"))


def subscribed_offsets(saved_offsets: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter saved offsets to the topics that their group still subscribes to."""
    return saved_offsets.join(subscriptions(groups), SUBSCRIPTION_KEY, "left_semi")


def find_unsubscribed_topics(saved_offsets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each (group_id, topic) that has saved offsets but no subscription."""
    topics = saved_offsets.select(*SUBSCRIPTION_KEY).distinct()
    return topics.join(subscriptions(groups), SUBSCRIPTION_KEY, "left_anti")


def offsets_to_json(saved_offsets: DataFrame, *group_cols: str) -> DataFrame:
    """Serialize offsets as ``startingOffsets`` for Spark's Kafka source: ``{"a":{"2":5,"10":7}}``.

    Topics and partitions are sorted so that the output is deterministic.
    """

    def collect_sorted_entries(key_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(key_col, value_col)))

    per_topic = saved_offsets.groupBy(*group_cols, "topic").agg(
        collect_sorted_entries("partition", "next_offset").alias("offsets")
    )
    topics = F.map_from_entries(collect_sorted_entries("topic", "offsets"))
    offsets_map = F.transform_values(
        topics, lambda _, offsets: F.map_from_entries(offsets)
    )
    return per_topic.groupBy(*group_cols).agg(
        F.to_json(offsets_map).alias("starting_offsets"),
        F.count("*").alias("topic_count"),
        F.sum(F.size("offsets")).alias("partition_count"),
    )


def starting_positions(groups: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return each group's starting offsets as JSON, or 'latest' if none are saved for its topics."""
    offsets_json = offsets_to_json(
        subscribed_offsets(saved_offsets, groups), "group_id"
    )
    return (
        groups.select("group_id")
        .join(offsets_json, "group_id", "left")
        .fillna({"starting_offsets": "latest", "topic_count": 0, "partition_count": 0})
    )


def check_data_loss(saved_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Check each saved offset against the log bounds and count any lost offsets."""
    position = F.col("next_offset")
    start = F.col("log_start")
    end = F.col("log_end")
    status = (
        F.when(start.isNull(), "no_partition")
        .when(position < start, "aged_out")
        .when(position > end, "beyond_end")
        .otherwise("ok")
    )
    lost_offsets = F.when(position < start, start - position).when(start.isNotNull(), 0)
    return saved_offsets.join(
        compute_log_bounds(records), PARTITION_KEY, "left"
    ).select(
        *ASSIGNMENT_KEY,
        start,
        end,
        status.alias("status"),
        lost_offsets.alias("lost_offsets"),
    )


def blocked_groups(data_loss_report: DataFrame) -> DataFrame:
    """Summarize the failures from :func:`check_data_loss` for each group that must not resume."""
    return (
        data_loss_report.filter(F.col("status") != "ok")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("faulty_partitions"),
            F.coalesce(F.sum("lost_offsets"), F.lit(0)).alias("lost_offsets"),
        )
    )


def safe_trim_offsets(
    records: DataFrame, groups: DataFrame, saved_offsets: DataFrame
) -> DataFrame:
    """Return the offset below which each log partition can be trimmed without data loss.

    A group with no saved offsets starts at the latest offsets and is not counted in ``readers``.
    A reader needs a partition from its saved offset onward, or in full if it has no offset for it.
    """
    positions = subscribed_offsets(saved_offsets, groups)
    reader_counts = (
        subscriptions(groups)
        .join(positions.select("group_id").distinct(), "group_id")
        .groupBy("topic")
        .agg(F.count("*").alias("readers"))
    )
    min_offsets = positions.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("positions"), F.min("next_offset").alias("lowest")
    )
    start, end = F.col("log_start"), F.col("log_end")
    keep_from = F.when(F.col("positions") < F.col("readers"), start).otherwise(
        F.greatest(start, F.least("lowest", end))
    )
    return (
        compute_log_bounds(records)
        .join(min_offsets, PARTITION_KEY, "left")
        .join(reader_counts, "topic", "left")
        .fillna(0, ["readers", "positions"])
        .select(
            *PARTITION_KEY,
            "readers",
            keep_from.alias("keep_from"),
            (keep_from - start).alias("expendable_offsets"),
            (end - keep_from).alias("needed_offsets"),
        )
    )


def seek_offsets_to_timestamp(
    saved_offsets: DataFrame, records: DataFrame, target_time: datetime
) -> DataFrame:
    """Pair each saved offset with a new offset that skips no record at or after ``target_time``."""
    seek_offset = F.min(
        F.when(F.col("timestamp") >= F.lit(target_time), F.col("offset"))
    )
    return saved_offsets.join(
        compute_log_bounds(records, seek_offset.alias("first_due")),
        PARTITION_KEY,
        "left",
    ).select(
        *ASSIGNMENT_KEY,
        F.col("next_offset").alias("old_offset"),
        F.coalesce("first_due", "log_end", "next_offset").alias("new_offset"),
    )


def with_backlog_aggregates(
    positions: DataFrame,
    records: DataFrame,
    keys: list[str],
    *,
    like: DataFrame | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """For each position, add aggregates over its key's records at or after ``next_offset``.

    Positions are unioned with the records and scanned once in descending offset order.
    """
    descending_offset = F.bitwise_not("offset")
    record_sort_cols = {"_depth": descending_offset, "_is_position": F.lit(0)}
    position_sort_cols = {
        "_depth": F.bitwise_not("next_offset"),
        "_is_position": F.lit(1),
    }
    combined = records.withColumns(record_sort_cols).unionByName(
        positions.withColumns(position_sort_cols), allowMissingColumns=True
    )
    aggregated = with_preceding_aggregates(
        combined,
        keys,
        list(record_sort_cols),
        like=(records if like is None else like).withColumns(record_sort_cols),
        **aggregates,
    )
    return aggregated.filter(F.col("_is_position") == 1).select(
        *positions.columns, *aggregates
    )


def compute_consumer_lag(saved_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute consumer lag per group and topic, in offsets, records, bytes and time."""
    record_sizes = records.select(
        *RECORD_KEY, "batch_no", "timestamp", value_size_bytes().alias("value_bytes")
    )
    backlog = with_backlog_aggregates(
        saved_offsets,
        deduplicate_records(record_sizes),
        PARTITION_KEY,
        like=records,
        last_offset=(F.max, "offset"),
        record_count=(F.sum, F.col("offset").isNotNull().cast("int")),
        byte_count=(F.sum, "value_bytes"),
        oldest=(F.min, "timestamp"),
    )
    lag_metrics = {
        "offset_lag": F.col("last_offset") + 1 - F.col("next_offset"),
        "pending_records": F.col("record_count"),
        "pending_bytes": F.col("byte_count"),
    }
    return backlog.groupBy(*SUBSCRIPTION_KEY).agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in lag_metrics.items()
        ),
        F.min("oldest").alias("oldest_pending"),
    )
