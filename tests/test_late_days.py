"""Tests for detecting postbacks and device-app pairs missed by daily loads, and the shuffle cost."""

from keelstream.operators.postbacks import find_days_with_late_arrivals
from keelstream.schemas import INSTALL_POSTBACKS
from tests.support import (
    DAY,
    NOW,
    SECOND,
    make_df,
    collect_shuffle_stats,
    collect_tuples,
)

LATE_TIME = NOW + 5 * DAY


def compute_late_days(spark, rows):
    return find_days_with_late_arrivals(make_df(spark, INSTALL_POSTBACKS, rows))


def count_shuffled_app_id_rows(df):
    return sum(
        shuffle.rows
        for shuffle in collect_shuffle_stats(df)
        if "app_id" in shuffle.columns
    )


def test_on_time_postback_ids_are_shuffled_once(spark):
    rows = [(f"d{n}", "a", NOW, n, LATE_TIME if n < 10 else NOW) for n in range(1_000)]
    result_df = compute_late_days(spark, rows)
    assert 1_000 <= count_shuffled_app_id_rows(result_df) <= 1_030
    assert collect_tuples(result_df) == [(NOW.date(), 1_000, 10, 10, LATE_TIME)]


def test_hot_pair_is_pre_aggregated_before_ids_are_shuffled(spark):
    postbacks_df = make_df(
        spark, INSTALL_POSTBACKS, [("d", "a", NOW, n, LATE_TIME) for n in range(1_000)]
    )
    result_df = find_days_with_late_arrivals(postbacks_df.coalesce(2))
    assert count_shuffled_app_id_rows(result_df) <= 6
    assert collect_tuples(result_df) == [(NOW.date(), 1_000, 1_000, 1, LATE_TIME)]


def test_missed_pair_is_counted_once_per_day(spark):
    install_times = [NOW - DAY, NOW, NOW, NOW + DAY]
    rows = [
        ("d", app, ts, n, LATE_TIME)
        for n, ts in enumerate(install_times)
        for app in ("lost", "seen")
    ]
    rows.append(("d", "seen", NOW - 2 * DAY, 9, NOW - 2 * DAY))
    assert sorted(collect_tuples(compute_late_days(spark, rows))) == [
        ((NOW - DAY).date(), 2, 2, 1, LATE_TIME),
        (NOW.date(), 4, 4, 1, LATE_TIME),
        ((NOW + DAY).date(), 2, 2, 1, LATE_TIME),
    ]


def test_rows_sharing_a_postback_id_are_deduplicated_only_if_identical(spark):
    rows = [
        *[("d", "a", NOW, 1, NOW)] * 2,
        *[("e", "a", NOW, 1, NOW), ("d", "b", NOW, 1, NOW), ("da", "", NOW, 1, NOW)],
        *[("d", "a", NOW + SECOND, 1, NOW), ("d", "a", NOW, 1, NOW + SECOND)],
        ("d", "a", NOW, 1, LATE_TIME),
    ]
    assert collect_tuples(compute_late_days(spark, rows)) == [
        (NOW.date(), 7, 1, 0, LATE_TIME)
    ]


def test_empty_ids_are_counted_and_null_arrival_time_is_not_late(spark):
    rows = [
        *[("", "", NOW, None, LATE_TIME)] * 2,
        *[("d", "a", NOW, 1, None), ("d", "a", NOW, 2, LATE_TIME)],
        *[
            (None, "a", NOW, 3, LATE_TIME),
            ("d", None, NOW, 4, LATE_TIME),
            ("", "", None, 5, NOW),
        ],
    ]
    assert collect_tuples(compute_late_days(spark, rows)) == [
        (NOW.date(), 3, 2, 1, LATE_TIME)
    ]
