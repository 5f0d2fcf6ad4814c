"""Tests for the output that the postback, quarantine and filter jobs write to storage."""

import json

from pyspark.sql import functions as F

from keelstream.jobs import filters, postbacks
from keelstream.operators.postbacks import extract_installs
from keelstream.schemas import (
    COUNTRY_CODES,
    DEVICE_HISTORY,
    INSTALL_POSTBACKS,
    INSTALLS,
)
from tests.support import (
    DAY,
    HORIZON,
    NOW,
    to_multiset,
    make_df,
    make_log_df,
    make_record,
    status,
    collect_tuples,
)


def test_only_incomplete_postbacks_are_quarantined(spark, folder):
    rows = [
        ("d", "a", NOW - DAY),
        ("d", "a", None),
        (None, None, NOW - DAY),
        (None, "a", NOW),
    ]
    source_df = make_df(
        spark, INSTALL_POSTBACKS, [(*row, n, NOW) for n, row in enumerate(rows)]
    )
    postbacks.validate(source_df, NOW - DAY, NOW, folder / "quarantine")
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select(
        "postback_id", "verdict"
    )
    assert sorted(collect_tuples(quarantined_df)) == [
        (1, "no_timestamp"),
        (2, "no_device"),
    ]


def test_rejected_event_is_stored_with_error_and_raw_payload(spark, folder):
    event = {
        "dev_id": "d",
        "advertiser_app_store_id": "a",
        "timestamp": "2024-02-01T00:00:00Z",
    }
    payloads = [
        json.dumps(event | {"country": "xaa"}),
        json.dumps(event | {"dev_id": 7}),
    ]
    records_df = make_log_df(
        spark,
        [
            make_record("t", 0, n, 0, payload.encode())
            for n, payload in enumerate(payloads)
        ],
    )
    postbacks.store_events(
        records_df, folder / "events", make_df(spark, COUNTRY_CODES, [("XAA", "XA")])
    )

    accepted_df = spark.read.parquet(f"{folder}/events/accepted=true")
    assert collect_tuples(accepted_df.select("dev_id", "timestamp", "country")) == [
        ("d", NOW, "XA")
    ]
    rejected_row = spark.read.parquet(f"{folder}/events/accepted=false").first()
    assert (rejected_row.error, rejected_row.rejected_text) == (
        "dev_id is not a string",
        payloads[1],
    )


def test_reach_summaries_accumulate_across_runs(spark, folder):
    def make_installs_df(start_id, end_id):
        return spark.range(start_id, end_id).select(
            F.col("id").cast("string").alias("dev_id"),
            F.lit("a").alias("advertiser_app_store_id"),
            F.lit(NOW).alias("timestamp"),
        )

    runs = [
        ("first", 0, 60_000),
        ("second", 40_000, 100_000),
        ("second", 40_000, 100_000),
    ]
    for run_name, start_id, end_id in runs:
        postbacks.add_reach_summaries(
            extract_installs(make_installs_df(start_id, end_id)), folder, run_name
        )
    [(_, row_count, estimate)] = collect_tuples(postbacks.estimate_reach(folder, NOW))
    assert row_count == 120_000
    assert abs(estimate - 100_000) <= 3_000


def test_reach_excludes_month_once_its_last_install_expires(spark, folder):
    rows = [
        ("old", "a", NOW - 800 * DAY),
        ("edge", "a", NOW - HORIZON),
        ("new", "a", NOW - DAY),
    ]
    postbacks.add_reach_summaries(
        extract_installs(make_df(spark, INSTALLS, rows)), folder, "all"
    )
    assert collect_tuples(postbacks.estimate_reach(folder, NOW - DAY)) == [("a", 2, 2)]
    assert collect_tuples(postbacks.estimate_reach(folder, NOW)) == [("a", 1, 1)]


def test_events_use_iso_country_codes_by_default(spark, folder):
    event = {
        "dev_id": "d",
        "advertiser_app_store_id": "a",
        "timestamp": "2024-02-01T00:00:00Z",
    }
    records_df = make_log_df(
        spark,
        [make_record("t", 0, 0, 0, json.dumps(event | {"country": "nzl"}).encode())],
    )
    assert postbacks.store_events(records_df, folder / "events").first().country == "NZ"


def test_updated_filters_produce_one_suppression_list_per_app(spark, folder, tmp_path):
    table = filters.build(
        make_df(spark, DEVICE_HISTORY, [("sp:1:d", ["a"], None)]), folder / "table"
    )
    new_installs_df = make_df(spark, INSTALLS, [("d", "b", NOW), ("e", "b", NOW)])
    filters.add_installs(table, extract_installs(new_installs_df))

    suppression_df = filters.write_suppression_lists(
        table, ["a", "b"], folder / "lists"
    )
    assert to_multiset(suppression_df) == to_multiset(
        [("a", "sp:1:d"), ("b", "sp:1:d"), ("b", "sp:1:e")]
    )
    assert sorted(entry.name for entry in tmp_path.glob("lists/app*")) == [
        "app_id=a",
        "app_id=b",
    ]
