"""Tests that Bloom filters have no false negatives and a bounded false positive rate."""

import pytest
from pyspark.sql import functions as F

from keelstream.functions import bloom

NUM_PROBES = 200_000


def items(prefix, count):
    return F.expr(
        f"transform(array_repeat('{prefix}', {count}), (text, n) -> text || n)"
    )


def keys(spark, count):
    return spark.range(count).select(F.col("id").cast("string").alias("key"))


def compute_positive_rate(filters_df, probes):
    positives = F.filter(
        probes, lambda item: bloom.might_contain(F.col("filter"), F.col("key"), item)
    )
    return filters_df.agg(F.sum(F.size(positives)) / F.sum(F.size(probes))).first()[0]


@pytest.mark.parametrize("size", [1, 5, 6, 11, 100, 5000])
def test_new_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    filters_df = keys(spark, 100).withColumn(
        "filter", bloom.build(F.col("key"), items("in", size))
    )
    assert compute_positive_rate(filters_df, items("in", size)) == 1
    assert compute_positive_rate(filters_df, items("out", NUM_PROBES // 100)) <= 0.006


def test_respects_stricter_error_rate(spark):
    strict_filter = bloom.build(F.col("key"), items("in", 200), error_rate=0.001)
    filters_df = keys(spark, 100).withColumn("filter", strict_filter)
    assert compute_positive_rate(filters_df, items("out", NUM_PROBES // 100)) <= 0.001


def test_growing_filter_preserves_members_and_error_rate(spark, folder):
    key = F.col("key")
    filters_df = keys(spark, 200).withColumn("filter", bloom.build(key, items("in", 0)))
    for size in [1, 2, 5, 16, 38, 86, 180, 370, 750, 1500]:
        updated_df = filters_df.withColumn(
            "filter", bloom.add(F.col("filter"), key, items("in", size))
        )
        filters_df = (folder / str(size)).write(updated_df)
        assert compute_positive_rate(filters_df, items("in", size)) == 1
    assert (
        compute_positive_rate(filters_df, items("out", NUM_PROBES // 200))
        <= bloom.ERROR_RATE
    )
    assert filters_df.agg(F.max(F.size("filter"))).first()[0] <= 9

    filter_after_reinsert = bloom.add(F.col("filter"), key, items("in", 1500))
    assert filters_df.filter(filter_after_reinsert != F.col("filter")).isEmpty()


def test_empty_and_null_filters_match_nothing(spark):
    empty_filters_df = keys(spark, 10).withColumn(
        "filter", bloom.build(F.col("key"), items("in", 0))
    )
    null_filters_df = empty_filters_df.withColumn(
        "filter", F.lit(None).cast(bloom.FILTER_TYPE)
    )
    assert compute_positive_rate(empty_filters_df, items("out", 100)) == 0
    assert compute_positive_rate(null_filters_df, items("out", 100)) == 0


def test_same_members_produce_distinct_filters_per_key(spark):
    filters_df = keys(spark, 50).select(bloom.build(F.col("key"), items("in", 3)))
    assert filters_df.distinct().count() == 50
