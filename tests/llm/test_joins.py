"""Test that lookup joins spread hot and null keys across partitions without changing results."""

from pyspark.sql import functions as F

from keelstream.llm.joins import lookup_join
from tests.llm.support import nothing_fits_a_broadcast
from tests.support import to_multiset, collect_tuples

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def test_hot_and_null_keys_are_spread_across_partitions(spark):
    skewed_df = spark.sql(
        "SELECT id, CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key FROM range(9000)"
    )
    lookup_df = skewed_df.dropna().groupBy("key").count()
    expected = to_multiset(
        lookup_join(skewed_df, lookup_df, "key", "count", F.col("id"))
    )
    spark.conf.set(COALESCE_PARTITIONS_SETTING, "false")
    try:
        with nothing_fits_a_broadcast(spark):
            joined_df = lookup_join(skewed_df, lookup_df, "key", "count", F.col("id"))
            actual = collect_tuples(
                joined_df.withColumn("task", F.spark_partition_id())
            )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_SETTING)
    assert to_multiset([row[:-1] for row in actual]) == expected
    assert max(to_multiset([row[-1] for row in actual]).values()) < 9000 / 5
