"""Tests comparing every plan with reference SQL on sample, edge-case and empty tables."""

import math
import re
from collections import defaultdict
from itertools import groupby
from pathlib import Path

import pytest
from keelstream.plans.catalog import discover_plans
from tests.awkward_tables import generate_edge_case_tables
from tests.support import require_sample_tables, write_tables

PLANS = discover_plans()
MAX_CONCURRENT_PLANS = 6


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory):
    generated_dirs = {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda dataset: generated_dirs.get(dataset) or require_sample_tables(
        "sf0.01"
    )


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in guide] == []


def assert_reach_within_tolerance(actual, expected):
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    for (_, _, estimate), (_, _, device_count) in zip(sorted(actual), sorted(expected)):
        assert abs(estimate - device_count) <= max(2, 0.05 * device_count)


def assert_filters_small_and_complete(actual, expected):
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for _, app_count, members_found, filter_bytes in actual:
        assert members_found == app_count
        assert 0 < filter_bytes <= 20 + 1.5 * app_count


def assert_only_false_positives(actual, expected):
    found_by_lookup_id = dict(actual)
    assert len(actual) == len(expected)
    non_member_answers = defaultdict(set)
    for lookup_id, key, app, was_probed, is_member in expected:
        if is_member or not was_probed:
            assert found_by_lookup_id[lookup_id] is is_member
        else:
            non_member_answers[key, app].add(found_by_lookup_id[lookup_id])
    assert all(len(answers) == 1 for answers in non_member_answers.values())
    assert (
        sum(True in answers for answers in non_member_answers.values())
        <= 0.01 * len(non_member_answers) + 5
    )


def assert_audit_errors_bounded(actual, expected):
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for _, _, non_members, false_negatives, false_positives in actual:
        assert false_negatives == 0
        assert false_positives <= 0.01 * non_members + 5


def assert_lists_contain_all_members(actual, expected):
    members = {(app, key) for app, key, is_member in expected if is_member}
    non_members = {(app, key) for app, key, is_member in expected if not is_member}
    assert len(actual) == len(set(actual))
    assert members <= set(actual) <= members | non_members
    assert len(actual) - len(members) <= 0.01 * len(non_members) + 5


def assert_quantile_ranks_within_tolerance(actual, expected):
    assert sorted(row[0] for row in actual) == sorted(row[0] for row in expected)
    durations_by_minute = dict(expected)
    for minute, count, *estimates, max_duration in actual:
        sorted_durations = durations_by_minute[minute]
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * count)
                ]
            )


def assert_export_matches_store(actual, store_rows):
    exported = {}
    for key, calls in groupby(sorted(actual), lambda call: call[0]):
        calls = list(calls)
        exported[key] = (sum(call[2] for call in calls), {call[3] for call in calls})
    assert exported == {
        key: (app_count, {expiry})
        for key, app_count, _, expiry in store_rows
        if app_count
    }
