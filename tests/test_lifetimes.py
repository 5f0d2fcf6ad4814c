"""Tests that key lifetimes match for normal and hot keys, with little shuffling for either."""

import pytest

from keelstream.operators.devices import compute_key_lifetimes
from keelstream.operators.skew import MIN_SLICE_ROWS_SETTING
from keelstream.schemas import INSTALL_POSTBACKS
from tests.support import (
    HORIZON,
    NOW,
    SECOND,
    to_multiset,
    make_df,
    collect_shuffle_stats,
)

NORMAL_ROWS = [(f"d{n // 2}", f"a{n % 3}", NOW + n * SECOND, n) for n in range(4_000)]
HOT_KEY_ROWS = [("flood", f"a{n % 3}", NOW + n * SECOND, -n) for n in range(2_000)]


def test_normal_key_rows_are_shuffled_once(spark):
    [shuffle] = collect_shuffle_stats(
        compute_key_lifetimes(make_df(spark, INSTALL_POSTBACKS, NORMAL_ROWS))
    )
    assert shuffle.rows == len(NORMAL_ROWS)
    assert "expires_at" not in shuffle.columns


def test_hot_key_is_pre_aggregated_before_shuffling_to_one_task(spark):
    lifetimes_df = compute_key_lifetimes(
        make_df(spark, INSTALL_POSTBACKS, NORMAL_ROWS + HOT_KEY_ROWS)
    )
    [merge_shuffle] = [
        shuffle
        for shuffle in collect_shuffle_stats(lifetimes_df)
        if "started_at" in shuffle.columns
    ]
    assert merge_shuffle.rows == 3
    assert (
        to_multiset(lifetimes_df)[
            "sp:1:flood", 1, NOW, NOW + 1_999 * SECOND + HORIZON, 2_000, 3
        ]
        == 1
    )


@pytest.mark.parametrize("min_slice_rows", [1, 1_000], ids=["flooded", "ordinary"])
def test_hot_and_normal_keys_handle_nulls_empty_ids_and_duplicates_identically(
    spark, min_slice_rows
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, min_slice_rows)
    rows = [
        *[("", "", NOW, 1)] * 2,
        *[("", "a", NOW, 1), ("", "a", NOW + SECOND, 1), ("d", "a", NOW, 1)],
        *[("", "a", NOW + SECOND + HORIZON, None)] * 2,
        *[(None, "a", NOW, 2), ("", None, NOW, 3), ("", "a", None, 4)],
    ]
    assert to_multiset(
        compute_key_lifetimes(make_df(session, INSTALL_POSTBACKS, rows))
    ) == to_multiset(
        [
            ("sp:1:", 1, NOW, NOW + SECOND + HORIZON, 3, 2),
            ("sp:1:", 2, NOW + SECOND + HORIZON, NOW + SECOND + 2 * HORIZON, 1, 1),
            ("sp:1:d", 1, NOW, NOW + HORIZON, 1, 1),
        ]
    )
