"""Rate limiting by a maximum number of offsets per trigger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.consumers import ASSIGNMENT_KEY, subscribed_offsets
from keelstream.operators.records import PARTITION_KEY, compute_log_bounds
from keelstream.operators.skew import with_preceding_aggregates


def plan_next_trigger(
    log_df: DataFrame, groups_df: DataFrame, saved_offsets_df: DataFrame
) -> DataFrame:
    """Compute the offset range each group's next trigger reads from each backlogged partition."""
    backlogs_df = (
        subscribed_offsets(saved_offsets_df, groups_df)
        .join(compute_log_bounds(log_df), PARTITION_KEY)
        .filter(F.col("log_end") > F.col("next_offset"))
        .withColumn("backlog", F.col("log_end") - F.col("next_offset"))
    )
    group_totals_df = backlogs_df.groupBy("group_id").agg(
        F.sum(F.col("backlog").cast("decimal(19, 0)")).alias("total")
    )
    share = _proportional_share(F.col("max_offsets_per_trigger"), F.col("total"))
    return backlogs_df.join(
        group_totals_df.join(groups_df, "group_id"), "group_id"
    ).select(
        *ASSIGNMENT_KEY,
        "backlog",
        F.col("next_offset").alias("from_offset"),
        (F.col("next_offset") + share).alias("until_offset"),
    )


def with_chunk_index(batch_df: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``piece``, a zero-based index of ``chunk_size``-record chunks in timestamp order.

    This ordering leaves a last-write-wins sink in the same state as writing the batch at once.
    """
    keyed_df = batch_df.withColumns(
        {
            "_all": F.lit(0),
            "_sent": F.unix_micros("timestamp"),
            "_topic": F.xxhash64("topic"),
        }
    )
    order_by = ["_sent", "partition", "offset", "_topic"]
    ranked_df = with_preceding_aggregates(
        keyed_df, ["_all"], order_by, ahead=(F.sum, F.lit(1))
    )
    return ranked_df.select(
        *batch_df.columns, F.expr(f"coalesce(ahead, 0) div {chunk_size}").alias("piece")
    )


def _proportional_share(max_offsets: Column, total_backlog: Column) -> Column:
    """Return a partition's share of ``max_offsets``, in proportion to its ``backlog``.

    The share is rounded down using exact arithmetic, with a minimum of one to avoid starvation.
    """
    share = F.call_function(
        "div", max_offsets.cast("decimal(19, 0)") * F.col("backlog"), total_backlog
    )
    return F.least(F.greatest(share, F.lit(1)), "backlog")
