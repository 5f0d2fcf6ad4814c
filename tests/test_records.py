"""Tests for contiguous and missing offset ranges, checked against Python sets of offsets."""

import random
from itertools import pairwise

import pytest

from keelstream.operators.continuity import offset_holes
from keelstream.operators.records import compute_contiguous_offset_ranges
from tests.support import to_multiset, make_log_df, make_record, collect_tuples


@pytest.fixture(scope="module")
def deliveries():
    """Return (batch, offset) pairs covering full bitmap words and isolated, negative and huge offsets."""
    rng = random.Random(3)
    pairs = {(0, offset) for offset in range(-130, 200)}
    for base_offset in (-300, 150, 2**62):
        pairs |= {
            (rng.randrange(3), base_offset + rng.randrange(400)) for _ in range(500)
        }
    return pairs


@pytest.fixture
def rows(spark, deliveries):
    return make_log_df(
        spark, [make_record("t", 0, offset, batch) for batch, offset in deliveries] * 2
    )


def test_contiguous_ranges_cover_exactly_the_delivered_offsets(rows, deliveries):
    ranges = collect_tuples(
        compute_contiguous_offset_ranges(rows).select("batch_no", "first", "last")
    )
    expanded = [
        (batch, offset)
        for batch, first, last in ranges
        for offset in range(first, last + 1)
    ]
    assert sorted(expanded) == sorted(deliveries)
    assert (0, 0, 63) in ranges


def test_missing_ranges_are_bounded_by_first_deliveries_of_adjacent_offsets(
    rows, deliveries
):
    first_batch = {offset: batch for batch, offset in sorted(deliveries, reverse=True)}
    expected = [
        (
            "t",
            0,
            left + 1,
            right - 1,
            right - left - 1,
            first_batch[left] == first_batch[right],
        )
        for left, right in pairwise(sorted(first_batch))
        if right > left + 1
    ]
    assert to_multiset(offset_holes(rows)) == to_multiset(expected)
