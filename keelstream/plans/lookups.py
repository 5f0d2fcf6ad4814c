"""Plans that check whether a device has installed an app, exactly or with Bloom filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.jobs import feeds
from keelstream.jobs import filters as jobs
from keelstream.operators import devices, filters, lookups, postbacks
from keelstream.plans.settings import (
    MONTH_START,
    NOW,
    build_ordered_backlog,
    seed_device_store,
    build_device_table,
)
from keelstream.session import new_run_folder
from keelstream.sinks.keyed_table import KeyedTable
from keelstream.sources.tables import load

SUPPRESSED_APP_COUNT = 10


def device_filters_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of installed apps per device and return its size and members found."""
    run_dir = new_run_folder(spark, "device-filters")
    installs_df = postbacks.extract_installs(load(spark, data_dir, "install_postbacks"))
    apps_df = (run_dir / "apps").write(
        devices.aggregate_by_device(installs_df).select("store_key", "apps")
    )
    return filters.check_filter_membership(
        jobs.build(apps_df, run_dir / "filters").read(), apps_df
    )


def membership_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all lookups in bulk from the Bloom filters of unexpired keys, without the app lists."""
    filter_table = _build_live_filters(
        new_run_folder(spark, "membership-probe"), data_dir
    )
    return filters.probe_filters(
        load(spark, data_dir, "history_lookups"), filter_table.read()
    )


def filter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add installs to the stored Bloom filters in two incremental runs, then answer the lookups."""
    run_dir = new_run_folder(spark, "filter-growth")
    installs_df = postbacks.extract_installs(load(spark, data_dir, "install_postbacks"))
    is_before_month_start = F.col("timestamp") < F.lit(MONTH_START)
    filter_table = jobs.build(
        load(spark, data_dir, "device_history"), run_dir / "filters"
    )
    jobs.add_installs(filter_table, installs_df.filter(is_before_month_start))
    jobs.add_installs(filter_table, installs_df.filter(~is_before_month_start))
    return filters.probe_filters(
        load(spark, data_dir, "history_lookups"), filter_table.read()
    )


def filter_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stored Bloom filters' errors against the exact app sets, by filter size."""
    store = seed_device_store(new_run_folder(spark, "filter-audit"), data_dir)
    return filters.audit_filter_errors(
        load(spark, data_dir, "history_lookups"), store.read()
    )


def filter_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity and memory that Bloom filters need when scaling up from one app."""
    return filters.plan_filter_capacity(load(spark, data_dir, "device_history"))


def suppression_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten most requested apps, list the devices whose Bloom filter matches it."""
    run_dir = new_run_folder(spark, "suppression-lists")
    top_apps = lookups.get_most_requested_apps(
        load(spark, data_dir, "history_lookups"), SUPPRESSED_APP_COUNT
    )
    return jobs.write_suppression_lists(
        _build_live_filters(run_dir, data_dir), top_apps, run_dir / "lists"
    )


def lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one exact answer for each lookup in a stream, even across a restart."""
    run_dir = new_run_folder(spark, "lookup-stream")
    feed_dir = run_dir / "answers"
    device_table = build_device_table(run_dir, data_dir)
    lookups_df = load(spark, data_dir, "history_lookups")
    for stream in build_ordered_backlog(lookups_df, "asked_at", run_dir).in_two_parts():
        feeds.answer_lookups(stream, device_table, feed_dir)
    return feed_dir.read(feeds.ANSWERS_SCHEMA)


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the install history as of the lookup time, excluding later arrivals."""
    return lookups.join_history_as_of(
        load(spark, data_dir, "history_lookups"),
        load(spark, data_dir, "install_postbacks"),
    )


def _build_live_filters(run_dir: Folder, data_dir: str) -> KeyedTable:
    live_devices_df = load(run_dir.spark, data_dir, "device_history").filter(
        devices.is_live(NOW)
    )
    return jobs.build(live_devices_df, run_dir / "filters")
