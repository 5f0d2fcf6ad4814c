"""Joins that tolerate heavy key skew, such as one key holding a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.workspace import shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.keelstream.llm.broadcastRows"
_BROADCAST_ROWS = 200_000
_SALTED_KEYS = 1000
# Salts hash to arbitrary partitions, so balancing the load takes many salts per task.
_SALTS_PER_TASK = 32


def quoted(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table of narrow rows is small enough to broadcast."""
    max_rows = df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    return df.count() <= int(max_rows)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, weight_column: str, salt_by: Column
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` table that has one narrow row per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, and the top 1,000 keys by
    ``weight_column`` (their row count) are salted with the hash of ``salt_by``, as are rows with a
    null key. No other key in the lookup table can account for more than 0.1% of the rows.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")

    total_weight = lookup.agg(F.sum(weight_column)).first()[0] or 1
    tasks_per_key = (
        F.col(weight_column) * shuffle_partitions(df.sparkSession) / total_weight
    )
    hot_keys = lookup.orderBy(F.desc(weight_column), key).limit(_SALTED_KEYS)
    salt_counts = F.broadcast(
        hot_keys.select(key, F.ceil(_SALTS_PER_TASK * tasks_per_key).alias("_salts"))
    )
    num_salts = F.greatest("_salts", F.lit(1))
    salt = F.when(F.isnull(key), F.xxhash64(salt_by)).otherwise(
        F.pmod(F.xxhash64(salt_by), num_salts)
    )
    left = df.join(salt_counts, key, "left").withColumn("_salt", salt)
    right = lookup.join(salt_counts, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )
