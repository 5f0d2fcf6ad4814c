"""Plans that load, update and reconcile the per-device install history."""

from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.functions.times import parse_utc
from keelstream.jobs import feeds, install_history
from keelstream.jobs.install_history import RunReport, merge_range
from keelstream.operators import devices, outcomes, postbacks
from keelstream.plans.settings import (
    HISTORY_SNAPSHOT_AT,
    INSTALLS_TOPIC,
    MONTH_START,
    NOW,
    build_ordered_backlog,
    build_consumer_options,
    seed_device_store,
    build_device_table,
)
from keelstream.session import new_run_folder
from keelstream.sinks import key_value
from keelstream.sinks.device_store import DeviceStore
from keelstream.sources.log import RecordedLog
from keelstream.sources.tables import load
from keelstream.streaming.drills import InjectedFailure

FIRST_WEEK_START = parse_utc("2024-01-04")
WEEK = timedelta(days=7)


def install_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge January's postbacks into the device store and return each key's apps and expiry."""
    store = seed_device_store(new_run_folder(spark, "install-history"), data_dir)
    install_history.load_install_history(
        load(spark, data_dir, "install_postbacks"),
        {
            "start": MONTH_START,
            "end": NOW,
            "now": NOW,
            "store": store.folder,
            "countStore": False,
        },
    )
    app_list = F.array_join(F.sort_array("apps"), ",").alias("app_list")
    return store.read().select("store_key", devices.app_count(), app_list, "expires_at")


def install_history_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four weekly incremental merges into the store. The third fails once and is retried."""
    store = seed_device_store(new_run_folder(spark, "weekly-runs"), data_dir)
    postbacks_df = load(spark, data_dir, "install_postbacks")

    def inject_failure(report: RunReport) -> None:
        raise InjectedFailure(
            f"planned crash before the run up to {report.end} takes effect"
        )

    for week_number in range(1, 5):
        end = FIRST_WEEK_START + week_number * WEEK
        run_week = partial(
            merge_range,
            postbacks_df,
            store,
            end - WEEK,
            end,
            now=end,
            count_store=False,
        )
        if week_number == 3:
            with suppress(InjectedFailure):
                run_week(approve=inject_failure)
        run_week()
    return store.read().select("store_key", devices.app_count(), "expires_at")


def install_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from all past installs. Keys with only expired installs get no expiry."""
    store = DeviceStore(new_run_folder(spark, "history-backfill") / "devices")
    merge_range(load(spark, data_dir, "install_postbacks"), store, None, NOW, now=NOW)
    return store.read().select(
        "store_key", devices.app_count(), devices.ttl_seconds(NOW), "expires_at"
    )


def install_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the device store directly from the stream of JSON install events."""
    run_dir = new_run_folder(spark, "history-stream")
    store = seed_device_store(run_dir, data_dir)
    source = RecordedLog(load(spark, data_dir, "topic_records"))
    options = build_consumer_options(run_dir, "history", INSTALLS_TOPIC)
    options |= {"store": store.folder, "now": NOW, "coldStart": "earliest"}
    install_history.stream_install_history(spark, source, options)
    return store.read().select("store_key", devices.app_count(), "expires_at")


def install_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each January install created its key, added an app and extended the expiry."""
    return outcomes.compute_call_outcomes(
        *_load_january_installs_and_store(spark, data_dir)
    )


def install_outcome_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January's created keys, new and duplicate apps, and extended and unchanged expiries."""
    return outcomes.count_call_outcomes(
        *_load_january_installs_and_store(spark, data_dir)
    )


def first_installs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each install that is not already in the store exactly once, even across a restart."""
    run_dir = new_run_folder(spark, "first-installs")
    feed_dir = run_dir / "feed"
    device_table = build_device_table(run_dir, data_dir)
    postbacks_df = load(spark, data_dir, "install_postbacks").drop(
        "country", "device_time", "click_time"
    )
    for stream in build_ordered_backlog(
        postbacks_df, "received_at", run_dir
    ).in_two_parts():
        feeds.publish_first_installs(stream, device_table, feed_dir)
    return feed_dir.read(feeds.FIRST_INSTALLS_SCHEMA)


def expiry_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict expired keys from the store and report the TTL of the remaining keys."""
    store = seed_device_store(new_run_folder(spark, "expiry-sweep"), data_dir)
    return install_history.evict_expired_keys(store, NOW)


def expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and apps that expire on each future day, for memory capacity planning."""
    return devices.forecast_expirations(load(spark, data_dir, "device_history"), NOW)


def key_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device key's lifetimes, given that a key expires a year after its last install."""
    return devices.compute_key_lifetimes(load(spark, data_dir, "install_postbacks"))


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the warehouse and list keys whose apps or expiry need repair."""
    return devices.find_keys_to_repair(
        load(spark, data_dir, "install_postbacks"),
        load(spark, data_dir, "device_history"),
        HISTORY_SNAPSHOT_AT,
    ).drop("due_apps")


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing warehouse data into the store and return the repaired keys as stored."""
    store = seed_device_store(new_run_folder(spark, "history-repair"), data_dir)
    install_history.repair(
        load(spark, data_dir, "install_postbacks"), store, HISTORY_SNAPSHOT_AT
    )
    repaired_df = store.read(only=store.last_update().select("store_key"))
    return repaired_df.select("store_key", devices.app_count(), "expires_at")


def store_filter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store after January's run as bulk-load files for a key-value server.

    Returns each call with its commands. No server is contacted: the files are loaded with the
    server's own client, or the same calls are sent by the ``export`` job.
    """
    run_dir = new_run_folder(spark, "store-export")
    installs_df, stored_df = _load_january_installs_and_store(spark, data_dir)
    merged_df = devices.merge_updates(
        stored_df, devices.aggregate_by_device(installs_df), NOW
    )
    calls_df = (run_dir / "calls").write(key_value.build_store_commands(merged_df))
    key_value.write_bulk_files(calls_df, run_dir / "bulk-load")
    return calls_df.withColumn("commands", F.to_json("commands"))


def _load_january_installs_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    january_df = postbacks.filter_time_range(
        load(spark, data_dir, "install_postbacks"), MONTH_START, NOW
    )
    stored_df = load(spark, data_dir, "device_history").filter(devices.is_live(NOW))
    return postbacks.extract_installs(january_df), stored_df
