"""Per-device Bloom filters, which answer membership lookups without the full app lists."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.functions import bloom
from keelstream.functions.arrays import distinct_values
from keelstream.operators.devices import app_count, explode_device_apps
from keelstream.operators.lookups import DEVICE_APP_KEY, with_store_key
from keelstream.operators.skew import salted_join


@cache
def new_filter() -> Column:
    """Build a Bloom filter from the non-null ``apps`` of a row's key."""
    return bloom.build(F.col("store_key"), distinct_values(F.col("apps")))


def build(devices: DataFrame) -> DataFrame:
    """Build one (store_key, filter) row per device."""
    return devices.select("store_key", new_filter().alias("filter"))


def update_filters(filters: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each updated key's filter with its distinct new ``apps`` added, creating it if needed."""
    existing_filter = F.col("filter")
    extended_filter = bloom.add(existing_filter, F.col("store_key"), F.col("apps"))
    updated_filter = F.when(existing_filter.isNull(), new_filter()).otherwise(
        extended_filter
    )
    return updates.join(filters, "store_key", "left").select(
        "store_key", updated_filter.alias("filter")
    )


def probe_filters(lookups: DataFrame, filters: DataFrame) -> DataFrame:
    """Return (lookup_id, found) per lookup. A lookup with no device, app or filter is not found."""
    keyed_lookups = with_store_key(lookups).drop("asked_at")
    joined = salted_join(
        keyed_lookups.distinct(), filters, ["store_key"], like=keyed_lookups
    )
    return joined.select("lookup_id", _filter_contains(F.col("app_id")).alias("found"))


def find_matching_keys(filters: DataFrame, app_ids: Sequence[str]) -> DataFrame:
    """Probe every filter with a small list of apps and return (app_id, store_key) per match."""
    matching_apps = F.filter(
        F.lit(list(app_ids)).cast("array<string>"), _filter_contains
    )
    return filters.select(F.explode(matching_apps).alias("app_id"), "store_key")


def check_filter_membership(filters: DataFrame, devices: DataFrame) -> DataFrame:
    """Report each key's app count, how many of its apps match its filter, and the filter size."""
    members_found = F.size(F.filter(distinct_values(F.col("apps")), _filter_contains))
    return devices.join(filters, "store_key").select(
        "store_key",
        app_count(),
        members_found.cast("long").alias("members_found"),
        bloom.size_in_bytes(F.col("filter")).alias("filter_bytes"),
    )


def audit_filter_errors(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Count false positives and negatives over the distinct requested pairs, by key size class."""
    requested_pairs = with_store_key(lookups).select(*DEVICE_APP_KEY).dropna()
    labeled_pairs = (
        requested_pairs.withColumn("stored", F.lit(False))
        .union(explode_device_apps(store).withColumn("stored", F.lit(True)))
        .groupBy(*DEVICE_APP_KEY)
        .agg(
            F.bool_or("stored").alias("member"),
            F.bool_or(~F.col("stored")).alias("asked"),
        )
        .filter("asked")
    )
    num_apps = F.col("app_count")
    size_class = (
        F.when(num_apps < 5, "small").when(num_apps < 100, "medium").otherwise("large")
    )
    filters_with_counts = store.select("store_key", "filter", app_count())
    probe_results = salted_join(
        labeled_pairs, filters_with_counts, ["store_key"], "inner", like=requested_pairs
    ).select(
        size_class.alias("size_class"),
        "member",
        _filter_contains(F.col("app_id")).alias("accepted"),
    )
    is_member = F.col("member")
    is_accepted = F.col("accepted")
    return probe_results.groupBy("size_class").agg(
        F.count_if(is_member).alias("members"),
        F.count_if(~is_member).alias("non_members"),
        F.count_if(is_member & ~is_accepted).alias("false_negatives"),
        F.count_if(~is_member & is_accepted).alias("false_positives"),
    )


def plan_filter_capacity(devices: DataFrame) -> DataFrame:
    """Total the keys, apps and optimal filter bits per capacity, which starts at one and doubles."""
    num_apps = F.col("app_count")
    exponent = F.when(num_apps > 1, F.length(F.bin(num_apps - 1))).otherwise(0)
    capacity = F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
    return (
        devices.select(app_count())
        .groupBy(capacity.alias("capacity"))
        .agg(
            F.count("*").alias("key_count"),
            F.sum(num_apps).alias("app_total"),
            F.sum(bloom.optimal_num_bits(num_apps)).alias("ideal_bits"),
        )
    )


def _filter_contains(app: Column) -> Column:
    return bloom.might_contain(F.col("filter"), F.col("store_key"), app)
