"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelstream.operators.skew import (
    salted_join,
    repartition_with_salt,
    with_preceding_aggregates,
)
from tests.support import to_multiset

NUM_ROWS = 12_000


@pytest.fixture
def session(spark):
    """Return a session that runs one task per shuffle partition, as it would for a large input."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.enabled", "false")
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_session


@pytest.fixture
def rows(session):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 997) END AS key"
    order_expr = f"id * 7919 % {NUM_ROWS} - 500"
    return session.range(NUM_ROWS).selectExpr(
        key_expr,
        f"({order_expr}) div 3000 AS phase",
        f"{order_expr} AS turn",
        "nullif(hash(id) % 4, 0) AS amount",
    )


def max_task_row_fraction(df):
    partition_rows = to_multiset(df.select(F.spark_partition_id(), F.hash(*df.columns)))
    return (
        max(
            to_multiset(
                [partition_id for partition_id, _ in partition_rows.elements()]
            ).values()
        )
        / NUM_ROWS
    )


def test_preceding_aggregates_match_plain_window(rows):
    aggregates = {
        "total": (F.sum, "amount"),
        "lowest": (F.min, F.hash("turn")),
        "previous": (F.max, F.struct("turn", "amount")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    plain_df = rows.withColumns(
        {name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()}
    )
    sliced_df = with_preceding_aggregates(
        rows, ["key"], ["phase", "turn"], **aggregates
    )

    columns = ["key", "turn", "total", "lowest", "previous.amount"]
    assert to_multiset(sliced_df.select(columns)) == to_multiset(
        plain_df.select(columns)
    )
    assert max_task_row_fraction(plain_df) > 0.5
    assert max_task_row_fraction(sliced_df) < 0.3


def test_unrepresentative_sample_does_not_change_result(rows):
    def compute_totals(sample_df):
        return to_multiset(
            with_preceding_aggregates(
                rows, ["key"], ["turn"], like=sample_df, total=(F.sum, "amount")
            )
        )

    assert (
        compute_totals(rows.withColumn("key", F.lit("3")))
        == compute_totals(rows.limit(0))
        == compute_totals(None)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(rows, how):
    lookup_df = (
        rows.select("key")
        .distinct()
        .filter("key NOT LIKE '1%'")
        .withColumn("n", F.lit(1))
    )
    plain_df = rows.join(lookup_df, "key", how)
    salted_df = salted_join(rows, lookup_df, ["key"], how)
    assert to_multiset(salted_df) == to_multiset(plain_df)
    assert max_task_row_fraction(plain_df) > 0.5
    assert max_task_row_fraction(salted_df) < 0.3


def test_salted_repartition_splits_only_hot_keys(rows):
    result_df = repartition_with_salt(rows, ["key"])
    partition_counts_df = (
        result_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert to_multiset(result_df) == to_multiset(rows)
    assert {key for key, count in partition_counts_df.collect() if count > 1} == {
        "hot",
        None,
    }
    assert max_task_row_fraction(result_df) < 0.3
