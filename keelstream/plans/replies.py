"""Plans that report on the key-value store's replies and redrive failed calls."""

from pyspark.sql import DataFrame, SparkSession

from keelstream.jobs.install_history import deliver_range, redrive
from keelstream.jobs.monitors import reply_counter_table, monitor_replies
from keelstream.operators import devices, replies
from keelstream.plans.settings import (
    MONTH_START,
    NOW,
    build_ordered_backlog,
    seed_device_store,
)
from keelstream.session import new_run_folder
from keelstream.sinks.delivery import ATTEMPTS_SCHEMA
from keelstream.sinks.rehearsal_store import SimulatedStore
from keelstream.sources.tables import load


def store_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send January's installs to a simulated store with retries and count outcomes per key."""
    attempts_folder = new_run_folder(spark, "store-delivery") / "attempts"
    live_devices_df = load(spark, data_dir, "device_history").filter(
        devices.is_live(NOW)
    )
    deliver_range(
        load(spark, data_dir, "install_postbacks"),
        SimulatedStore(
            live_devices_df.select("store_key", "apps", devices.ttl_seconds(NOW))
        ),
        {"start": MONTH_START, "end": NOW, "now": NOW, "attempts": attempts_folder},
    )
    return replies.aggregate_outcomes_by_key(attempts_folder.read(ATTEMPTS_SCHEMA))


def reply_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt's raw reply into reserve, insert and TTL outcomes."""
    return replies.classify_distinct_attempts(load(spark, data_dir, "store_replies"))


def reply_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream replies into per-minute counters without double counting after a restart."""
    run_folder = new_run_folder(spark, "reply-metrics")
    counter_table = reply_counter_table(run_folder / "counters")
    attempts_df = load(spark, data_dir, "store_replies")
    for stream in build_ordered_backlog(
        attempts_df, "started_at", run_folder
    ).in_two_parts():
        monitor_replies(stream, counter_table)
    return counter_table.read()


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls in a run that succeeded, failed permanently or recovered on retry."""
    return replies.compute_delivery_totals(load(spark, data_dir, "store_replies"))


def failed_calls_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive installs whose calls failed on every attempt into the device store."""
    run_folder = new_run_folder(spark, "failed-calls")
    store = seed_device_store(run_folder, data_dir)
    return redrive(
        load(spark, data_dir, "store_replies"), store, run_folder / "failed-calls"
    )


def call_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail store latency per minute, for tuning rate limits and timeouts."""
    return replies.compute_latency_quantiles(load(spark, data_dir, "store_replies"))


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which at least half of all attempts got no reply from the store."""
    return replies.detect_outages(load(spark, data_dir, "store_replies"))
