"""Exact lookups of whether a device has installed an app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.functions.arrays import force_shuffle_reuse
from keelstream.operators.devices import explode_device_apps
from keelstream.operators.postbacks import extract_installs, store_key
from keelstream.operators.skew import salted_join, with_preceding_aggregates

DEVICE_APP_KEY = ["store_key", "app_id"]


def with_store_key(lookups: DataFrame) -> DataFrame:
    """Return lookups with their ``store_key``, which is null if the lookup has no device."""
    return lookups.select(
        "lookup_id", store_key().alias("store_key"), "app_id", "asked_at"
    )


def get_most_requested_apps(lookups: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` apps by distinct lookup count, breaking ties by lowest app ID."""
    ranking = (
        lookups.filter(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(F.count_distinct("lookup_id").alias("requests"))
        .orderBy(F.desc("requests"), "app_id")
    )
    return [row.app_id for row in ranking.take(limit)]


def answers(keyed_lookups: DataFrame, devices: DataFrame) -> DataFrame:
    """Answer distinct lookups from :func:`with_store_key`, checking key expiry at lookup time.

    Apps are matched with a join. The most requested keys also have the longest app lists, so
    scanning the array for each lookup would cost the lookup count times the list length.
    """
    keys = devices.select("store_key", "expires_at", F.lit(True).alias("has_key"))
    device_apps = explode_device_apps(devices).withColumn("has_app", F.lit(True))
    joined = salted_join(
        salted_join(keyed_lookups, keys, ["store_key"]),
        device_apps,
        DEVICE_APP_KEY,
        like=keyed_lookups,
    )
    answer = (
        F.when(F.col("store_key").isNull() | F.col("app_id").isNull(), "invalid")
        .when(F.col("has_key").isNull(), "no_key")
        .when(F.col("expires_at") <= F.col("asked_at"), "expired")
        .when(F.col("has_app"), "hit")
        .otherwise("miss")
    )
    return joined.select("lookup_id", answer.alias("answer"))


def find_unknown_pairs(pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Filter distinct (store_key, app_id) pairs to those absent from the store, ignoring expiry."""
    return pairs.join(explode_device_apps(devices), DEVICE_APP_KEY, "left_anti")


def join_history_as_of(lookups: DataFrame, postbacks: DataFrame) -> DataFrame:
    """Return each lookup's point-in-time device state, excluding postbacks that arrived later.

    Arrivals and lookups are unioned into one timeline per device and scanned once, which avoids
    joining each lookup to all of its device's postbacks.
    """
    # An arrival sorts before a lookup with the same timestamp.
    order_cols = ["at", "is_lookup", "lookup_id"]
    arrival_sort_cols = {"is_lookup": F.lit(0), "lookup_id": F.lit(0)}
    arrivals = extract_installs(postbacks).select(
        *DEVICE_APP_KEY,
        F.unix_micros("received_at").alias("at"),
        F.col("expires_at").alias("expiry")
    )
    lookup_events = with_store_key(lookups).select(
        *DEVICE_APP_KEY,
        F.unix_micros("asked_at").alias("at"),
        F.lit(1).alias("is_lookup"),
        "lookup_id"
    )
    unique_arrivals = force_shuffle_reuse(
        arrivals.groupBy(*DEVICE_APP_KEY, "at").agg(F.max("expiry").alias("expiry"))
    )
    first_arrivals = force_shuffle_reuse(
        unique_arrivals.groupBy(*DEVICE_APP_KEY).agg(F.min("at").alias("at"))
    )
    state_changes = unique_arrivals.unionByName(
        first_arrivals.withColumn("new_app", F.lit(1)), allowMissingColumns=True
    )
    state_changes = state_changes.drop("app_id")
    state_at_lookup = with_preceding_aggregates(
        state_changes.withColumns(arrival_sort_cols).unionByName(
            lookup_events.distinct(), allowMissingColumns=True
        ),
        ["store_key"],
        order_cols,
        like=arrivals.withColumns(arrival_sort_cols).unionByName(
            lookup_events, allowMissingColumns=True
        ),
        known_apps=(F.sum, "new_app"),
        expires_at=(F.max, "expiry"),
    ).filter(F.col("is_lookup") == 1)

    first_seen = first_arrivals.select(
        *DEVICE_APP_KEY, F.col("at").alias("known_since")
    )
    is_installed = (F.col("known_since") <= F.col("at")) & (
        F.unix_micros("expires_at") > F.col("at")
    )
    return salted_join(
        state_at_lookup, first_seen, DEVICE_APP_KEY, like=lookup_events
    ).select(
        "lookup_id",
        F.coalesce("known_apps", F.lit(0)).alias("known_apps"),
        "expires_at",
        F.coalesce(is_installed, F.lit(False)).alias("installed"),
    )
