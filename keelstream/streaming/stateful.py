"""A stateful operator that emits only changed rows. It requires the 'update' output mode.

It uses streaming aggregation, which partially aggregates before the shuffle, so a hot key costs
one row per task. ``dropDuplicates`` would shuffle all of that key's rows to a single task.
In a streaming query, ``current_timestamp`` is fixed per micro-batch and stable across replays, so
it identifies the batch in which a row arrived.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def emit_max_row_updates(
    stream: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's maximum row by ``order_cols``, only when a batch contains a new maximum."""
    value_cols = [name for name in stream.columns if name not in (key, *order_cols)]
    # Negate the batch timestamp so that the row in state wins ties against later duplicates.
    tiebreaker = -F.unix_micros(F.current_timestamp())
    return (
        stream.withColumn("_seniority", tiebreaker)
        .groupBy(key)
        .agg(F.max(F.struct(*order_cols, "_seniority", *value_cols)).alias("_leader"))
        .filter(F.col("_leader._seniority") == tiebreaker)
        .select(key, "_leader.*")
        .drop("_seniority")
    )
