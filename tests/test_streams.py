"""Tests for the replay sources and for stateful jobs across restarts and replayed batches."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keelstream.jobs import feeds, monitors
from keelstream.jobs.archive import archive_by_day
from keelstream.operators import lookups, ordering
from keelstream.schemas import (
    DEVICE_HISTORY,
    HISTORY_LOOKUPS,
    INSTALLS,
    OFFSET_COMMITS,
    STORE_REPLIES,
    TOPIC_RECORDS,
    USER_FOLLOWERS,
)
from keelstream.sinks.daily_archive import DailyArchive
from keelstream.sinks.keyed_table import KeyedTable, TableLayout, upsert_strategy
from keelstream.sources.replay import BATCH_BYTES_SETTING, BacklogReplay, BatchReplay
from keelstream.streaming.runner import get_checkpoint_folder, run_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    DAY,
    NOW,
    SECOND,
    to_multiset,
    get_physical_plan,
    make_df,
    make_record,
    make_record_range,
    status,
    collect_tuples,
)


@pytest.fixture
def run_twice_each(spark, folder, tmp_path):
    """Return a runner that starts a job per batch, then reruns it after a simulated pre-commit crash."""

    def run(job, schema, *batches):
        for rows in batches:
            make_df(spark, schema, rows).write.mode("append").parquet(
                (folder / "inbox").path
            )
            stream = spark.readStream.schema(schema).parquet((folder / "inbox").path)
            job(stream)
            latest_commit = max(tmp_path.rglob("commits/[0-9]"))
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
            job(stream)

    return run


def test_replay_preserves_batch_boundaries_and_order_and_parallelizes_large_batches(
    spark, folder
):
    batch_expr = "CASE WHEN id < 3 THEN 10 WHEN id < 5 THEN -1 ELSE 9 END AS batch"
    replay = BatchReplay(
        spark.range(60_000).selectExpr("id", batch_expr),
        F.col("batch"),
        folder / "replay",
    )
    observed, partition_counts = [], []

    def record_batch(batch_df, _):
        observed.append(collect_tuples(batch_df.groupBy("batch").count()))
        partition_counts.append(
            batch_df.select(F.spark_partition_id()).distinct().count()
        )

    for stream in replay.in_two_parts():
        run_stream(stream, record_batch, folder / "checkpoint")
        observed.append("stop")
    assert observed == [[(-1, 2)], [(9, 59_995)], "stop", [(10, 3)], "stop"]
    assert partition_counts[1] > 1 or spark.sparkContext.defaultParallelism == 1


def test_backlog_replay_limits_batch_size_and_leaves_session_config_unchanged(
    spark, folder
):
    backlog = BacklogReplay(
        spark.range(80_000, numPartitions=8), "id", folder / "backlog"
    )
    batch_sizes, state_store_providers = [], []

    def record_batch(batch_df, _):
        batch_sizes.append(batch_df.count())
        state_store_providers.append(
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        )

    spark.conf.set(BATCH_BYTES_SETTING, 100_000)
    try:
        for stream in backlog.in_two_parts():
            run_stream(stream, record_batch, folder / "checkpoint")
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert sum(batch_sizes) == 80_000
    assert max(batch_sizes) <= 25_000
    assert set(state_store_providers) == {None}


def test_lateness_stats_match_rows_dropped_by_watermark(spark, folder):
    rng = random.Random(0)
    input_path = f"{folder}/inbox"
    for batch in range(6):
        delays = [
            timedelta(seconds=10 * rng.randrange(30), microseconds=n % 3)
            for n in range(60)
        ]
        start = NOW + 50 * batch * SECOND
        rows = [
            make_record("t", 0, 100 * batch + n, batch, at=start - d)
            for n, d in enumerate(delays)
        ]
        make_df(spark, TOPIC_RECORDS, rows).coalesce(1).write.mode("append").parquet(
            input_path
        )
    stream = (
        spark.readStream.schema(TOPIC_RECORDS)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_path)
    )
    query = (
        stream.withWatermark("timestamp", "1 minute")
        .dropDuplicates(["offset", "timestamp"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{folder}/checkpoint")
    )
    query.awaitTermination()
    dropped_count = sum(
        progress.stateOperators[0].numRowsDroppedByWatermark
        for progress in query.recentProgress
    )
    assert dropped_count > 0
    assert (
        ordering.compute_lateness_stats(spark.read.parquet(input_path))
        .first()
        .over_1_minute
        == dropped_count
    )


def test_daily_archive_keeps_first_deliveries_and_late_records(folder, run_twice_each):
    late = make_record("t", 0, 2, 1, b"late", NOW - DAY)
    changed = make_record("t", 0, 1, 1, b"changed")
    batches = [
        make_record_range("t", 0, 0, 1, 0) + make_record_range("t", 0, 3, 3, 0),
        [late, late, changed],
        [late],
    ]
    run_twice_each(
        lambda stream: archive_by_day(stream, folder / "a"), TOPIC_RECORDS, *batches
    )
    assert sorted(
        collect_tuples(
            DailyArchive(folder / "a").read().select("offset", "value", "day")
        )
    ) == [
        (0, b"t/0/0", NOW.date()),
        (1, b"t/0/1", NOW.date()),
        (2, b"late", (NOW - DAY).date()),
        (3, b"t/0/3", NOW.date()),
    ]


def has_checkpoint_state(output_folder):
    return (get_checkpoint_folder(output_folder) / "state").exists()


def make_device_table(folder, rows, layout=TableLayout()):
    table = KeyedTable(
        folder / "devices", DEVICE_HISTORY, upsert_strategy("store_key"), layout
    )
    table.replace(make_df(folder.spark, DEVICE_HISTORY, rows))
    return table


def test_install_is_published_exactly_once(spark, folder, run_twice_each):
    device_table = make_device_table(folder, [("sp:1:d", ["known", None], NOW - DAY)])
    run_twice_each(
        lambda stream: feeds.publish_first_installs(
            stream, device_table, folder / "feed"
        ),
        INSTALLS,
        [("d", "known", NOW), ("d", "a", NOW), ("d", "a", NOW)],
        [("d", "a", NOW - 400 * DAY), ("e", "a", NOW)],
    )
    feed_df = (folder / "feed").read(feeds.FIRST_INSTALLS_SCHEMA)
    assert sorted(collect_tuples(feed_df)) == [("sp:1:d", "a"), ("sp:1:e", "a")]
    assert not has_checkpoint_state(folder / "feed")


def test_lookup_results_are_unchanged_when_batch_is_too_large_to_broadcast(
    spark, folder
):
    tables = generate_edge_case_tables()
    lookups_df = lookups.with_store_key(
        make_df(spark, HISTORY_LOOKUPS, tables["history_lookups"])
    ).distinct()

    def run_lookups(max_broadcast_keys):
        layout = TableLayout(
            bucket_bytes=500, small_bytes=0, small_keys=max_broadcast_keys
        )
        device_table = make_device_table(
            folder / str(max_broadcast_keys), tables["device_history"], layout
        )
        return lookups.answers(lookups_df, device_table.covering(lookups_df))

    pruned_df = run_lookups(100_000)
    unpruned_df = run_lookups(1)
    assert ["LeftSemi" in get_physical_plan(df) for df in (pruned_df, unpruned_df)] == [
        True,
        False,
    ]
    assert to_multiset(unpruned_df) == to_multiset(pruned_df)


def test_lookup_is_answered_exactly_once(spark, folder, run_twice_each):
    device_table = make_device_table(folder, [("sp:1:d", ["a"], NOW)])
    pre_expiry_lookup = (1, "d", "a", NOW - SECOND)
    run_twice_each(
        lambda stream: feeds.answer_lookups(stream, device_table, folder / "feed"),
        HISTORY_LOOKUPS,
        [pre_expiry_lookup, pre_expiry_lookup],
        [pre_expiry_lookup, (2, "d", "a", NOW)],
    )
    assert sorted(collect_tuples((folder / "feed").read(feeds.ANSWERS_SCHEMA))) == [
        (1, "hit"),
        (2, "expired"),
    ]
    assert not has_checkpoint_state(folder / "feed")


def test_reply_is_counted_exactly_once(folder, run_twice_each):
    table = monitors.reply_counter_table(folder / "table")
    failed_attempt, failed_retry = (
        {"call_id": 1, "attempt": n, "started_at": NOW + SECOND} for n in (1, 2)
    )
    run_twice_each(
        lambda stream: monitors.monitor_replies(stream, table),
        STORE_REPLIES,
        [failed_attempt, failed_attempt],
        [failed_attempt, failed_retry],
    )
    assert collect_tuples(table.read()) == [(NOW, "result_array.failed", 2)]
    assert not has_checkpoint_state(table.folder)


def test_late_commit_can_mark_consumer_as_stalled(folder, run_twice_each):
    table = monitors.consumer_status_table(folder / "table")
    earlier_commit_time = NOW - 180 * SECOND
    run_twice_each(
        lambda stream: monitors.monitor_consumers(stream, table),
        OFFSET_COMMITS,
        [("g", "t", 0, 5, 2, NOW)],
        [("g", "t", 0, 5, 1, earlier_commit_time)],
    )
    assert to_multiset(table.read()) == to_multiset(
        [("g", "t", 0, 5, earlier_commit_time, NOW, True)]
    )
    assert has_checkpoint_state(table.folder)
