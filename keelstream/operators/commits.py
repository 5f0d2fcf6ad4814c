"""Operators over the offset store's commit log.

A *put* has both a partition and a ``next_offset`` and sets that offset, even to a lower value.
Any other row is a *reset*, which clears the offsets of all partitions of its group and topic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.regression import least_squares_slope
from keelstream.functions.text import decode_utf8, parse_integer
from keelstream.functions.times import MICROS_PER_SECOND
from keelstream.operators.consumers import ASSIGNMENT_KEY, SUBSCRIPTION_KEY
from keelstream.operators.records import PARTITION_KEY, compute_log_bounds
from keelstream.operators.skew import with_preceding_aggregates

STALL_SECONDS = 180

# Offset node path in a hierarchical store: /consumers/GROUP/offsets/TOPIC/PARTITION.
_OFFSET_NODE = r"\A/consumers/([^/]+)/offsets/([^/]+)/([^/]+)\z"


def is_put() -> Column:
    """Return whether a commit is a put rather than a reset."""
    return F.col("partition").isNotNull() & F.col("next_offset").isNotNull()


def compact_commits(commits: DataFrame, order_col: str) -> DataFrame:
    """Keep the last reset per group and topic, and the latest put per partition after that reset.

    A put with the same ``order_col`` value as a reset is treated as coming after it.
    """
    is_reset = F.col("partition").isNull()
    last_reset = F.max(F.when(is_reset, F.col(order_col))).over(
        Window.partitionBy(*SUBSCRIPTION_KEY)
    )
    return (
        commits.groupBy(
            *SUBSCRIPTION_KEY, F.when(is_put(), F.col("partition")).alias("partition")
        )
        .agg(
            F.max_by("next_offset", order_col).alias("next_offset"),
            F.max(order_col).alias(order_col),
        )
        .withColumn("last_reset", last_reset)
        .filter(
            F.col("last_reset").isNull() | (F.col(order_col) >= F.col("last_reset"))
        )
        .select(*ASSIGNMENT_KEY, "next_offset")
    )


def find_rewinds(saved_offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the puts that lowered the current offset, with ``saved_offsets`` as initial state."""
    order_cols = ["is_commit", "commit_id"]
    initial_offsets = saved_offsets.withColumns(
        {"is_commit": F.lit(0), "commit_id": F.lit(0)}
    )
    commit_log = commits.withColumn("is_commit", F.lit(1)).select(
        *initial_offsets.columns
    )
    commit_log = commit_log.unionByName(initial_offsets)

    # Two offsets are only comparable if there is no reset between them.
    puts = with_preceding_aggregates(
        commit_log,
        SUBSCRIPTION_KEY,
        order_cols,
        last_reset=(F.max, F.when(~is_put(), F.col("commit_id"))),
    ).filter(is_put())
    with_previous = with_preceding_aggregates(
        puts,
        ASSIGNMENT_KEY,
        order_cols,
        like=commit_log,
        previous=(F.max, F.struct(*order_cols, "last_reset", "next_offset")),
    )
    previous_offset = F.col("previous.next_offset")
    no_reset_between = F.col("previous.last_reset").eqNullSafe(F.col("last_reset"))
    return with_previous.filter(
        no_reset_between & (F.col("next_offset") < previous_offset)
    ).select(
        "commit_id",
        *ASSIGNMENT_KEY,
        previous_offset.alias("previous_offset"),
        "next_offset",
        (previous_offset - F.col("next_offset")).alias("rewound"),
    )


def progress_status(
    commits: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Report, per group and partition, whether the consumer keeps committing without advancing.

    Works on both batch and streaming DataFrames.
    """
    commit_micros = F.unix_micros("committed_at")
    # Order by offset descending, then by commit time ascending.
    highest_commit = F.min(F.struct(F.bitwise_not("next_offset"), "committed_at"))
    reached_at = highest_commit["committed_at"]
    stall_micros = F.max(commit_micros) - F.unix_micros(reached_at)
    return (
        commits.filter(is_put())
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.max("next_offset").alias("high_offset"),
            reached_at.alias("reached_at"),
            F.max("committed_at").alias("last_commit_at"),
            (stall_micros >= stall_seconds * MICROS_PER_SECOND).alias("stalled"),
        )
    )


def catch_up_forecast(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate the consumption rate, backlog and catch-up time per group and partition."""
    slope = least_squares_slope(F.col("next_offset"), F.unix_micros("committed_at"))
    rates = (
        commits.filter(is_put())
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.count("*").alias("puts"),
            (slope * MICROS_PER_SECOND).alias("offsets_per_second"),
            F.max_by("next_offset", "commit_id").alias("next_offset"),
            (F.min("committed_at") < F.max("committed_at")).alias("spans_time"),
        )
        .filter("spans_time")
    )
    rate = F.col("offsets_per_second")
    backlog = F.col("log_end") - F.least("next_offset", "log_end")
    return rates.join(compute_log_bounds(records), PARTITION_KEY, "left").select(
        *ASSIGNMENT_KEY,
        "puts",
        rate,
        backlog.alias("backlog"),
        F.when(rate > 0, backlog / rate).alias("catch_up_seconds"),
    )


def parse_offset_nodes(nodes: DataFrame) -> DataFrame:
    """Parse the offset nodes in a hierarchical store's dump, flagging valid ones as ``readable``.

    ``importable`` is true if all nodes of the group and topic are readable. A partial import
    would make the remaining partitions look unconsumed.
    """

    def extract_segment(group_index: int) -> Column:
        return F.regexp_extract("node_path", _OFFSET_NODE, group_index)

    return (
        nodes.filter(F.col("node_path").rlike(_OFFSET_NODE))
        .select(
            extract_segment(1).alias("group_id"),
            extract_segment(2).alias("topic"),
            parse_integer(extract_segment(3), "int").alias("partition"),
            parse_integer(decode_utf8(F.col("node_data")), "bigint").alias(
                "next_offset"
            ),
            "node_path",
            "node_data",
        )
        .withColumn("readable", is_put())
        .withColumn(
            "importable",
            F.bool_and("readable").over(Window.partitionBy(*SUBSCRIPTION_KEY)),
        )
    )


def to_offset_nodes(saved_offsets: DataFrame) -> DataFrame:
    """Add the ``node_path`` and ``node_data`` of each saved offset in a hierarchical store.

    ``node_path`` is null if the group or the topic is not a valid path segment.
    """
    path = F.format_string("/consumers/%s/offsets/%s/%s", *ASSIGNMENT_KEY)
    return saved_offsets.withColumns(
        {
            "node_path": F.when(path.rlike(_OFFSET_NODE), path),
            "node_data": F.col("next_offset").cast("string").cast("binary"),
        }
    )
