"""The effect of each install on the store, as if the calls ran sequentially in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.functions.arrays import force_shuffle_reuse
from keelstream.operators.devices import explode_device_apps
from keelstream.operators.replies import KEY_CREATED, KEY_EXISTED
from keelstream.operators.skew import get_shuffle_partitions, with_preceding_aggregates

# Stored state sorts first, followed by the calls in arrival order.
_ORDER_COLUMNS = ["is_call", "arrival", "postback_id"]
_CALL_COLUMNS = ["store_key", *_ORDER_COLUMNS, "expires_at"]
_COPIES_PER_TASK = 100_000


def compute_call_outcomes(installs: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether each install row created its key, added a new app and set the expiry."""
    inserting_calls = _find_calls_adding_apps(installs, stored).withColumn(
        "inserted", F.lit(1)
    )
    first_calls = (
        _compute_key_effects(installs, stored)
        .join(inserting_calls, "postback_id", "left")
        .select("postback_id", "store_key", "created", "inserted", "expiry_set")
    )
    all_calls = first_calls.unionByName(
        _find_duplicate_calls(installs), allowMissingColumns=True
    )
    return all_calls.select(
        "postback_id",
        "store_key",
        F.when(F.col("created"), KEY_CREATED).otherwise(KEY_EXISTED).alias("reserve"),
        _to_indicator(F.col("inserted")).alias("inserted"),
        _to_indicator(F.col("expiry_set")).alias("expiry_set"),
    )


def count_call_outcomes(installs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the totals of :func:`compute_call_outcomes` as (metric, total) rows, including zeros."""
    effects = _compute_key_effects(installs, stored).unionByName(
        _find_calls_adding_apps(installs, stored).withColumn("inserted", F.lit(True)),
        allowMissingColumns=True,
    )
    call_count = F.coalesce(F.sum("copies"), F.lit(0))
    created, inserted, expiry_set = map(
        F.count_if, ["created", "inserted", "expiry_set"]
    )
    # Dashboards depend on these counter names.
    metrics = {
        "tx.attempt": call_count,
        "bf_reserve.succeeded": created,
        "bf_reserve.not_call": call_count - created,
        "bf_insert.succeeded": inserted,
        "bf_insert.dup": call_count - inserted,
        "ttl.succeeded": expiry_set,
        "ttl.bigger_value_set": call_count - expiry_set,
    }
    totals = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    return effects.agg(totals.alias("totals")).select(
        F.explode("totals").alias("metric", "total")
    )


def _with_call_order(installs: DataFrame) -> DataFrame:
    return installs.withColumns(
        {"is_call": F.lit(1), "arrival": F.unix_micros("received_at")}
    )


def _with_initial_state_order(stored: DataFrame) -> DataFrame:
    return stored.withColumns(dict.fromkeys(_ORDER_COLUMNS, F.lit(0)))


def _deduplicate_calls_with_counts(installs: DataFrame) -> DataFrame:
    """Deduplicate postbacks and count their ``copies``. This is the only pass over the postbacks."""
    return force_shuffle_reuse(
        _with_call_order(installs)
        .groupBy(*_CALL_COLUMNS, "app_id")
        .agg(F.count("*").alias("copies"))
    )


def _compute_key_effects(installs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each postback's ``copies`` and whether the first created the key or set its expiry."""
    initial_state = _with_initial_state_order(stored).select(*_CALL_COLUMNS)
    with_prior_state = with_preceding_aggregates(
        _deduplicate_calls_with_counts(installs).unionByName(
            initial_state, allowMissingColumns=True
        ),
        ["store_key"],
        _ORDER_COLUMNS,
        like=_with_call_order(installs),
        existed=(F.max, "is_call"),
        expiry_before=(F.max, "expires_at"),
    )
    return with_prior_state.filter(F.col("is_call") == 1).select(
        "postback_id",
        "store_key",
        "copies",
        F.col("existed").isNull().alias("created"),
        F.coalesce(F.col("expiry_before") < F.col("expires_at"), F.lit(True)).alias(
            "expiry_set"
        ),
    )


def _find_calls_adding_apps(installs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the postbacks that are the first to add their app to their key."""
    columns = ["store_key", "app_id", *_ORDER_COLUMNS]
    return (
        _deduplicate_calls_with_counts(installs)
        .select(*columns)
        .unionByName(_with_initial_state_order(explode_device_apps(stored)))
        .groupBy("store_key", "app_id")
        .agg(F.min(F.struct(*_ORDER_COLUMNS)).alias("first"))
        .filter(F.col("first.is_call") == 1)
        .select("first.postback_id")
    )


def _find_duplicate_calls(installs: DataFrame) -> DataFrame:
    """Return one row for each copy of a postback after the first. These calls are no-ops."""
    duplicate_count = F.col("copies") - 1
    chunk_start = F.col("skipped")
    chunk_starts = F.sequence(F.lit(0), duplicate_count - 1, F.lit(_COPIES_PER_TASK))
    chunk_size = F.least(duplicate_count - chunk_start, F.lit(_COPIES_PER_TASK))
    return (
        _deduplicate_calls_with_counts(installs)
        .filter(duplicate_count > 0)
        .withColumn("skipped", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(installs), "postback_id", chunk_start)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select("postback_id", "store_key")
    )


def _to_indicator(flag: Column) -> Column:
    return F.coalesce(flag.cast("long"), F.lit(0))
