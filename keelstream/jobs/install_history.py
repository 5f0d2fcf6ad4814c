"""Jobs that build and maintain the per-device install history."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators import devices, postbacks, replies
from keelstream.options import OptionError, Options
from keelstream.schemas import INSTALLS, enforce_schema
from keelstream.session import cached
from keelstream.sinks import delivery, key_value
from keelstream.sinks.device_store import DeviceStore
from keelstream.sources.log import LogSource
from keelstream.streaming.consumer import Batch, Consumer, ContinuityPolicy

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "60 seconds"


@dataclass(frozen=True)
class RunReport:
    """Metrics for one merge of a time range into the store.

    ``succeeded`` counts merged rows, each of which added a new app to its key or repeated an
    existing one. ``failed`` counts rows in the range with no device or no app. The remaining
    metrics count keys; the last two cover the whole store and are None unless the run was
    configured to count it.
    """

    start: datetime | None
    end: datetime
    succeeded: int
    failed: int
    new_apps: int
    repeated_apps: int
    created_keys: int
    raised_expiries: int
    stored_keys: int | None
    keys_without_expiry: int | None


def log_report(report: RunReport) -> None:
    """Log the report. As the default approval callback, this accepts every run."""
    log.info("merged: %s", _format_report(report))


def _format_report(report: object) -> str:
    return ", ".join(f"{name} {value}" for name, value in asdict(report).items())


def load_install_history(source: DataFrame, options: Mapping[str, Any]) -> RunReport:
    """Merge the postbacks from ``start`` up to ``end`` into the ``store`` folder, as of ``now``.

    All four options are required so that reruns are deterministic. Setting ``countStore=false``
    omits the store-wide metrics from the report, which avoids a full scan of the store.
    """
    options = Options(options).require("start", "end", "now", "store")
    start, end, now = map(options.instant, ("start", "end", "now"))
    if end < start:
        raise OptionError("end lies before start")
    store = DeviceStore(Folder(source.sparkSession, options["store"]))
    count_store = options.flag("countStore", default=True)
    return merge_range(source, store, start, end, now, count_store=count_store)


def merge_range(
    source: DataFrame,
    store: DeviceStore,
    start: datetime | None,
    end: datetime,
    now: datetime,
    approve: Callable[[RunReport], None] = log_report,
    count_store: bool = True,
) -> RunReport:
    """Evict expired keys and merge a time range of postbacks into the store.

    If ``start`` is None, all postbacks up to ``end`` are merged. Only updated keys are written,
    and their metrics are collected in the same pass. The write is committed only after ``approve``
    accepts the report; if it raises or the run fails, the store is left unchanged. Reports of
    committed runs are saved in the store's ``runs`` subfolder.
    """
    range_df = postbacks.filter_time_range(enforce_schema(source, INSTALLS), start, end)
    version = store.version()
    key_count = no_expiry_count = None
    if count_store:
        live_df = store.read().filter(devices.is_live(now))
        key_count, no_expiry_count = live_df.agg(
            F.count("*"), F.count_if(F.col("expires_at").isNull())
        ).first()
    reject_metrics = Observation()
    run_metrics = Observation()
    has_key = F.col("store_key").isNotNull()
    # Incomplete rows are aggregated under a null key so that the source is scanned only once.
    with cached(
        devices.aggregate_by_device(postbacks.with_install_columns(range_df))
    ) as updates_df:
        merged_df = (
            devices.merge_updated_keys(store.covering(updates_df), updates_df, now)
            .observe(
                reject_metrics,
                _sum_or_zero(F.when(~has_key, F.col("calls"))).alias("failed"),
            )
            .filter(has_key)
            .observe(
                run_metrics,
                *_run_counters(now, F.lit(key_count), F.lit(no_expiry_count)),
            )
            .withColumn("filter", F.when(F.col("new_apps") == 0, F.col("filter")))
        )
        with store.overwriting(merged_df, version, now):
            report = RunReport(start, end, **reject_metrics.get, **run_metrics.get)
            approve(report)
    _save_report(report, store.folder / "runs", version + 1)
    return report


def _run_counters(
    now: datetime, keys_before: Column, no_expiry_before: Column
) -> list[Column]:
    calls = _sum_or_zero(F.col("calls"))
    new_apps = _sum_or_zero(F.col("new_apps"))
    is_new = F.col("key_missing")
    is_live = devices.is_live(now)
    old_no_expiry = F.count_if(~is_new & F.col("stored_expiry").isNull())
    new_no_expiry = F.count_if(F.col("expires_at").isNull())
    return [
        calls.alias("succeeded"),
        new_apps.alias("new_apps"),
        (calls - new_apps).alias("repeated_apps"),
        F.count_if(is_new & is_live).alias("created_keys"),
        F.count_if(F.col("expiry_raised") & is_live).alias("raised_expiries"),
        (keys_before + F.count_if(is_new) - F.count_if(~is_live)).alias("stored_keys"),
        (no_expiry_before - old_no_expiry + new_no_expiry).alias("keys_without_expiry"),
    ]


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _save_report(report: RunReport, runs_folder: Folder, version: int) -> None:
    columns = [
        F.lit(value).cast("long" if isinstance(value, int) else "timestamp").alias(name)
        for name, value in asdict(report).items()
    ]
    runs_folder.add_once(
        f"version={version}",
        runs_folder.spark.range(1, numPartitions=1).select(*columns),
    )


def stream_install_history(
    spark: SparkSession, source: LogSource, options: Mapping[str, Any]
) -> None:
    """Merge a stream of JSON install events into the ``store`` folder, skipping expired events.

    ``now`` overrides the system clock with a fixed time. The merge is idempotent, so continuity
    checks are disabled by default. An expired key loses its apps even if a new event recreates it.
    """
    options = Options(
        {"continuity": ContinuityPolicy.UNCHECKED.value, **options}
    ).require("store")
    store = DeviceStore(Folder(spark, options["store"]))
    fixed_now = options.instant("now") if "now" in options else None

    def get_current_time() -> datetime:
        return fixed_now or datetime.now().astimezone()

    def process_batch(batch: Batch) -> None:
        events_df = postbacks.extract_installs(postbacks.parse_events(batch.rows))
        now = get_current_time()
        store.update(
            devices.aggregate_by_device(events_df.filter(devices.is_live(now))), now=now
        )

    consumer = Consumer.from_options(spark, options, TRIGGER_INTERVAL)
    store.advance_clock(get_current_time())
    consumer.run(source, process_batch)


def evict_expired_keys(store: DeviceStore, now: datetime) -> DataFrame:
    """Delete keys expired as of ``now`` and return every key's expiry status before eviction."""
    version, before_df = store.version(), store.read()
    with store.replacing(before_df.filter(devices.is_live(now)), version):
        return devices.classify_expiry(before_df, now)


def repair(source: DataFrame, store: DeviceStore, as_of: datetime) -> None:
    """Backfill the store's missing apps and expiries from postbacks received by ``as_of``."""
    repairs_df = devices.find_keys_to_repair(source, store.read(), as_of)
    store.update(
        repairs_df.withColumnsRenamed({"due_apps": "apps", "due_expiry": "expires_at"})
    )


def redrive(
    attempts_df: DataFrame, store: DeviceStore, failed_calls_folder: Folder
) -> DataFrame:
    """Write the calls that failed on every attempt to ``failed_calls_folder``, then apply them.

    Returns each updated key with its call count, newly added apps and expiry.
    """
    updates_df = devices.aggregate_by_device(
        failed_calls_folder.write(replies.find_failed_calls(attempts_df))
    )
    changes_df = devices.join_stored_state(updates_df, store.covering(updates_df))
    store.update(updates_df)
    return changes_df.select(
        "store_key",
        "calls",
        F.col("new_apps").alias("added_apps"),
        F.greatest("expires_at", "stored_expiry").alias("expires_at"),
    )


@dataclass(frozen=True)
class DeliveryReport:
    """Counts of the calls in a time range that eventually succeeded or failed on every attempt."""

    start: datetime
    end: datetime
    succeeded: int
    failed: int


def deliver_range(
    source: DataFrame, store: delivery.Store, options: Mapping[str, Any]
) -> DeliveryReport:
    """Make one store call per postback from ``start`` up to ``end``, as of ``now``.

    Every attempt is written with its reply and duration to the new ``attempts`` folder, for use
    by the reply reports and :func:`redrive`. ``maxAttempts``, ``retryPauseMillis`` and
    ``callsPerSecond`` are optional; by default there is no retry delay or rate limit.
    """
    options = Options(options).require("start", "end", "now", "attempts")
    start, end, now = map(options.instant, ("start", "end", "now"))
    attempts_df = delivery.deliver(
        postbacks.build_store_calls(
            postbacks.filter_time_range(source, start, end), now
        ),
        store,
        max_attempts=options.positive("maxAttempts") or key_value.MAX_ATTEMPTS,
        retry_pause_seconds=(options.positive("retryPauseMillis") or 0) / 1000,
        calls_per_second=options.positive("callsPerSecond"),
    )
    classified_df = replies.classify_replies(
        Folder(source.sparkSession, options["attempts"]).write(attempts_df)
    )
    call_count, succeeded = classified_df.agg(
        F.count_if(F.col("attempt") == 1), F.count_if("ok")
    ).first()
    report = DeliveryReport(start, end, succeeded, call_count - succeeded)
    log.info("delivered: %s", _format_report(report))
    return report


def export_range(source: DataFrame, options: Mapping[str, Any]) -> dict[str, int]:
    """:func:`export` the postbacks from ``start`` up to ``end``, without maintaining a store.

    The server merges them into its existing data. A device whose installs have all expired by
    ``now`` is sent without an expiry.
    """
    options = Options(options).require("start", "end", "now")
    start, end, now = map(options.instant, ("start", "end", "now"))
    installs_df = postbacks.extract_installs(
        postbacks.filter_time_range(enforce_schema(source, INSTALLS), start, end)
    )
    future_expiry = F.when(devices.is_live(now), F.col("expires_at"))
    return export(
        devices.aggregate_by_device(installs_df).withColumn(
            "expires_at", future_expiry
        ),
        options,
    )


def export(devices_df: DataFrame, options: Mapping[str, Any]) -> dict[str, int]:
    """Send devices to the key-value server at ``url`` and return success and failure counts.

    The outcome of every call is written to the new ``outcomes`` folder. ``connections``,
    ``callsPerSecond`` and ``maxAttempts`` are optional.
    """
    options = Options(options).require("url", "outcomes")
    outcomes_df = key_value.send_calls(
        key_value.build_store_commands(devices_df),
        key_value.connector(options["url"]),
        connections=options.positive("connections") or key_value.CONNECTIONS,
        calls_per_second=options.positive("callsPerSecond"),
        max_attempts=options.positive("maxAttempts") or key_value.MAX_ATTEMPTS,
    )
    written_df = Folder(outcomes_df.sparkSession, options["outcomes"]).write(
        outcomes_df
    )
    succeeded = F.count_if(F.col("error").isNull()).alias("succeeded")
    return written_df.agg(succeeded, F.count("error").alias("failed")).first().asDict()
