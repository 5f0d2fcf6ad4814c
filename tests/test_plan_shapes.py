"""Tests for the scans and shuffles in the core plans, which determine their cost on large tables."""

import re

import pytest

from keelstream.operators.continuity import advance_offsets
from keelstream.plans.catalog import discover_plans
from keelstream.sources.tables import load
from keelstream.streaming.consumer import Batch
from tests.support import get_physical_plan, require_sample_tables


@pytest.fixture
def data_dir():
    return require_sample_tables("sf0.001")


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(discover_plans()[name](spark, data_dir))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("decode_records", 0),
        ("batch_offset_ranges", 1),
        ("reply_classes", 1),
        ("offset_gaps_and_overlaps", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, expected):
    assert count_shuffles(plan_of(name)) == expected


def test_micro_batch_shuffles_only_offsets(spark, data_dir):
    records_df = load(spark, data_dir, "topic_records")
    assert (
        count_shuffles(get_physical_plan(Batch(0, "name", records_df).messages())) == 0
    )
    offsets_plan = get_physical_plan(
        advance_offsets(load(spark, data_dir, "saved_offsets"), records_df)
    )
    assert count_shuffles(offsets_plan) == 1
    assert "value" not in re.search(r"\) Exchange\nInput .*", offsets_plan)[0]


@pytest.mark.parametrize(
    "name", ["install_outcomes", "install_outcome_tallies", "lookup_as_of"]
)
def test_all_branches_share_one_postback_scan(spark, data_dir, name):
    result_df = discover_plans()[name](spark, data_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "_carried_to" in final_plan
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*advertiser_app_store_id", final_plan))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["offset_holes", "missing_partitions", "redelivered_records"]
)
def test_offset_audit_prunes_payload_column(plan_of, name):
    assert "value:binary" not in plan_of(name)


def test_time_range_and_null_filters_are_pushed_down(plan_of):
    scans = re.findall(r"PushedFilters: .*dev_id.*", plan_of("install_outcome_tallies"))
    assert scans
    for pushed_filters in scans:
        assert "GreaterThanOrEqual(timestamp" in pushed_filters
        assert "LessThan(timestamp" in pushed_filters
        assert "IsNotNull(advertiser_app_store_id)" in pushed_filters
