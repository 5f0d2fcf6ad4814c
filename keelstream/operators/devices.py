"""Per-device state: the distinct apps seen for a key, and the key's expiry time.

Merging takes a set union and a maximum, so it is order-independent and idempotent. Installs are
pre-aggregated by (key, app), which spreads a hot key across all tasks; the final aggregation
then collects at most one entry per app for each key.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.arrays import count_distinct_values, distinct_values
from keelstream.functions.times import MICROS_PER_SECOND, to_utc_date
from keelstream.operators.postbacks import (
    RETENTION_SECONDS,
    extract_installs,
    deduplicate_postbacks,
    store_key,
)
from keelstream.operators.skew import compute_max_salt


def is_live(now: datetime) -> Column:
    """Return whether a key or an install is unexpired. A null expiry means it never expires."""
    return F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(now))


def ttl_seconds(now: datetime) -> Column:
    """Return a key's remaining TTL in whole seconds, or null if it is expired or has no expiry."""
    micros = F.unix_micros("expires_at") - F.unix_micros(F.lit(now))
    seconds = F.call_function("div", micros, F.lit(MICROS_PER_SECOND))
    return F.when(micros > 0, seconds).alias("ttl_seconds")


def app_count() -> Column:
    """Return the number of distinct non-null apps for a key."""
    return count_distinct_values(F.col("apps")).alias("app_count")


def explode_device_apps(devices: DataFrame) -> DataFrame:
    """Return one (store_key, app_id) row for each distinct app of a key."""
    return devices.select(
        "store_key", F.explode(distinct_values(F.col("apps"))).alias("app_id")
    )


def aggregate_by_device(installs: DataFrame) -> DataFrame:
    """Aggregate (store_key, app_id, expires_at) rows into each key's apps, expiry and call count."""
    return (
        installs.groupBy("store_key", "app_id")
        .agg(F.max("expires_at").alias("expires_at"), F.count("*").alias("calls"))
        .groupBy("store_key")
        .agg(
            F.collect_list("app_id").alias("apps"),
            F.max("expires_at").alias("expires_at"),
            F.sum("calls").alias("calls"),
        )
    )


def join_stored_state(
    updates: DataFrame, stored: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each key's update from :func:`aggregate_by_device` with its stored state.

    Adds ``stored_apps``, ``stored_expiry``, ``key_missing`` and the count of ``new_apps``.
    """
    previous_state = stored.withColumnsRenamed(
        {"apps": "stored_apps", "expires_at": "stored_expiry"}
    )
    new_apps = F.array_except(
        _coalesce_to_empty_array("apps"), _coalesce_to_empty_array("stored_apps")
    )
    return updates.join(previous_state, "store_key", how).withColumns(
        {
            "key_missing": F.col("stored_apps").isNull(),
            "new_apps": F.size(new_apps).cast("long"),
        }
    )


def merge_updates(stored: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Upsert the updates and return all live keys in the store; see :func:`merge_updated_keys`."""
    return _join_and_merge(stored, updates, now, "full").filter(is_live(now))


def merge_updated_keys(
    stored: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the updates and return only the updated keys.

    The result has the columns of :func:`join_stored_state` plus ``expiry_raised``.

    Keys that have expired by ``now`` are evicted first, along with their apps. The expiry then
    follows key-value store TTL semantics: an update's expiry applies only if it is not in the past.
    If it is, the apps are still added and the key's expiry remains unchanged, or unset. If it
    equals ``now``, a key that had no expiry takes it and expires immediately.
    """
    return _join_and_merge(stored, updates, now, "left")


def _join_and_merge(
    stored: DataFrame, updates: DataFrame, now: datetime, how: str
) -> DataFrame:
    update_expiry = F.col("expires_at")
    stored_expiry = F.col("stored_expiry")
    merged_expiry = F.greatest(
        stored_expiry, F.when(update_expiry >= F.lit(now), update_expiry)
    )
    return join_stored_state(updates, stored.filter(is_live(now)), how).withColumns(
        {
            "apps": F.array_compact(
                F.array_union(
                    _coalesce_to_empty_array("stored_apps"),
                    _coalesce_to_empty_array("apps"),
                )
            ),
            "expiry_raised": ~merged_expiry.eqNullSafe(stored_expiry),
            "expires_at": merged_expiry,
        }
    )


def classify_expiry(devices: DataFrame, now: datetime) -> DataFrame:
    """Classify each key as 'persistent', 'live' or 'evicted' at ``now``, and report its TTL."""
    state = F.when(F.col("expires_at").isNull(), "persistent").when(
        is_live(now), "live"
    )
    return devices.select(
        "store_key",
        state.otherwise("evicted").alias("state"),
        ttl_seconds(now),
        app_count(),
    )


def forecast_expirations(devices: DataFrame, now: datetime) -> DataFrame:
    """Count the keys and apps due to expire per UTC day, assuming no new installs extend them."""
    return (
        devices.filter(F.col("expires_at") > F.lit(now))
        .select(to_utc_date(F.col("expires_at")).alias("day"), app_count())
        .groupBy("day")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("app_count").alias("app_total"),
            F.max("app_count").alias("largest_key"),
        )
    )


def find_keys_to_repair(
    postbacks: DataFrame, stored: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the keys with missing apps or a missing or early expiry in a snapshot at ``as_of``.

    ``due_apps`` and ``due_expiry`` are the expected values, given the postbacks received by then.
    """
    expected_installs = extract_installs(postbacks).filter(
        (F.col("received_at") < F.lit(as_of)) & is_live(as_of)
    )
    expiry_wrong = F.coalesce(F.col("stored_expiry") < F.col("expires_at"), F.lit(True))
    return (
        join_stored_state(aggregate_by_device(expected_installs), stored)
        .filter((F.col("new_apps") > 0) | expiry_wrong)
        .select(
            "store_key",
            "key_missing",
            F.col("new_apps").alias("missing_apps"),
            F.col("expires_at").alias("due_expiry"),
            expiry_wrong.alias("expiry_wrong"),
            F.col("apps").alias("due_apps"),
        )
    )


def compute_key_lifetimes(postbacks: DataFrame) -> DataFrame:
    """Compute the periods in which each key was live. An install after expiry starts a new one.

    A typical device has too few installs to benefit from pre-aggregation, so they are shuffled
    once, to the task that scans its key. A hot key would overload that task, so hot keys are
    detected by sampling and their installs are first pre-aggregated into intervals by all tasks.
    """
    max_salt = compute_max_salt(
        postbacks.filter(F.col("dev_id").isNotNull()), ["dev_id"]
    )
    is_hot_key = F.lit(False) if max_salt is None else max_salt > 0
    regular_installs = extract_installs(
        postbacks.filter(~is_hot_key).repartition(store_key())
    )
    hot_key_installs = extract_installs(postbacks.filter(is_hot_key))
    columns = ["store_key", "timestamp", "app_id", "expires_at"]
    regular_intervals = deduplicate_postbacks(
        regular_installs, *columns, by_sorting=True
    ).withColumns({"started_at": F.col("timestamp"), "postbacks": F.lit(1)})
    return _merge_overlapping_intervals(regular_intervals).union(
        _merge_overlapping_intervals(
            _build_install_intervals(deduplicate_postbacks(hot_key_installs, *columns))
        )
    )


def _build_install_intervals(installs: DataFrame) -> DataFrame:
    """Aggregate installs into one interval per key, app and time bucket.

    A bucket spans half the retention period, so a key cannot expire between installs in the same
    bucket. This leaves a few rows per app, however many installs the device reported.
    """
    time_bucket = F.floor(F.unix_seconds("timestamp") / (RETENTION_SECONDS // 2))
    return installs.groupBy("store_key", "app_id", time_bucket).agg(
        F.min("timestamp").alias("started_at"),
        F.max("expires_at").alias("expires_at"),
        F.count("*").alias("postbacks"),
    )


def _merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each key's overlapping intervals into numbered lifetimes.

    A lifetime's totals are the running totals at its last row. A grouped distinct count would need
    more memory, for hash tables of all the (key, app) pairs in a task.
    """
    key_window = Window.partitionBy("store_key").orderBy("started_at")
    previous_expiry = F.max("expires_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lifetime_window = Window.partitionBy("store_key", "life_no").orderBy("app_id")
    return (
        intervals.withColumn(
            "born", F.coalesce(F.col("started_at") >= previous_expiry, F.lit(True))
        )
        .withColumn("life_no", F.count_if("born").over(key_window))
        .select(
            "store_key",
            "life_no",
            F.min("started_at").over(lifetime_window).alias("started_at"),
            F.max("expires_at").over(lifetime_window).alias("expires_at"),
            F.sum("postbacks").over(lifetime_window).alias("postbacks"),
            F.dense_rank().over(lifetime_window).cast("long").alias("app_count"),
            F.lead("app_id").over(lifetime_window).isNull().alias("is_last"),
        )
        .filter("is_last")
        .drop("is_last")
    )


def _coalesce_to_empty_array(col_name: str) -> Column:
    return F.coalesce(col_name, F.array())
