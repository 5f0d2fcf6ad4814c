"""Classify and aggregate the key-value store's replies to install calls (one row per attempt).

A reply has one code for each of three stages: reserving the filter, inserting the app and
setting the expiry. An unrecognized code is not a failure. A missing or unparsable code is, and
the remaining stages are then skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.functions.text import full_match
from keelstream.functions.times import truncate_to_minute, add_seconds

# Reply codes for the reserve stage.
KEY_CREATED = "OK"
KEY_EXISTED = "NOT_CALLED"
# Format of the insert and TTL reply codes.
INTEGER_REPLY_PATTERN = "-?[0-9]{1,18}"

# Maps each class column to the metric prefix that dashboards depend on.
_STAGE_METRIC_NAMES = {
    "reserve_class": "bf_reserve",
    "insert_class": "bf_insert",
    "ttl_class": "ttl",
}
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 10_000


def classify_replies(replies_df: DataFrame) -> DataFrame:
    """Add ``reserve_class``, ``insert_class``, ``ttl_class`` and the ``ok`` success flag."""
    reserve_code = F.btrim(F.get("reply", 0), F.lit(_TRIM_CHARS))
    reserve_class = (
        F.when(reserve_code.isNull(), "failed")
        .when(reserve_code == KEY_CREATED, "succeeded")
        .when(reserve_code == KEY_EXISTED, "not_call")
        .otherwise("other")
    )
    return (
        replies_df.withColumn(
            "reserve_class", F.when(F.col("reply").isNotNull(), reserve_class)
        )
        .withColumn(
            "insert_class",
            _classify_integer_reply(1, after="reserve_class", zero="dup"),
        )
        .withColumn(
            "ttl_class",
            _classify_integer_reply(2, after="insert_class", zero="bigger_value_set"),
        )
        .withColumn("ok", F.coalesce(F.col("ttl_class") != "failed", F.lit(False)))
    )


def classify_distinct_attempts(replies_df: DataFrame) -> DataFrame:
    """Return the stage classes and success flag for each distinct attempt."""
    return (
        classify_replies(replies_df)
        .select("call_id", "attempt", *_STAGE_METRIC_NAMES, "ok")
        .distinct()
    )


def extract_attempt_metrics(replies_df: DataFrame) -> DataFrame:
    """Return each row's attempt, start minute and the names of the counters it increments."""
    reply_status = F.when(F.col("reply").isNotNull(), "succeeded").otherwise("failed")
    stage_metrics = [
        F.concat(F.lit(f"{stage}."), column)
        for column, stage in _STAGE_METRIC_NAMES.items()
    ]
    metrics = F.array_compact(
        F.array(F.concat(F.lit("result_array."), reply_status), *stage_metrics)
    )
    return classify_replies(replies_df).select(
        "call_id",
        "attempt",
        truncate_to_minute(F.col("started_at")).alias("minute_start"),
        metrics.alias("metrics"),
    )


def count_metrics(attempts_df: DataFrame) -> DataFrame:
    """Count each metric per minute, given deduplicated :func:`extract_attempt_metrics` output."""
    return (
        attempts_df.select("minute_start", F.explode("metrics").alias("metric"))
        .groupBy("minute_start", "metric")
        .agg(F.count("*").alias("total"))
    )


def compute_delivery_totals(replies_df: DataFrame) -> DataFrame:
    """Return one row counting calls that succeeded, failed permanently or recovered on retry."""
    calls_df = (
        classify_replies(replies_df)
        .groupBy("call_id")
        .agg(
            F.count_distinct("attempt").alias("attempts"),
            F.bool_or("ok").alias("ok"),
            F.min_by("ok", "attempt").alias("ok_at_once"),
        )
    )
    succeeded = F.col("ok")
    return calls_df.agg(
        F.count("*").alias("calls"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(~succeeded).alias("failed"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.count_if(succeeded & ~F.col("ok_at_once")).alias("recovered"),
    )


def aggregate_outcomes_by_key(attempts_df: DataFrame) -> DataFrame:
    """Count calls, failed calls and reply outcomes per store key, given deduplicated attempts."""
    call_count = F.count_if(F.col("attempt") == 1)
    success_count = F.count_if("ok")

    def count_replies(class_column: str, reply_class: str) -> Column:
        return F.count_if(F.col("ok") & (F.col(class_column) == reply_class))

    return (
        classify_replies(attempts_df)
        .groupBy("store_key")
        .agg(
            call_count.alias("calls"),
            F.count("*").alias("attempts"),
            (call_count - success_count).alias("failed"),
            count_replies("reserve_class", "succeeded").alias("created"),
            count_replies("insert_class", "succeeded").alias("added"),
            count_replies("insert_class", "dup").alias("repeated"),
        )
    )


def find_failed_calls(replies_df: DataFrame) -> DataFrame:
    """Find calls with no successful attempt, returning the arguments of their first attempt.

    ``expires_at`` is the expiry that the call would have set, or null unless its TTL is positive.
    """
    call_args = F.struct("store_key", "app_id", "ttl_seconds", "started_at")
    ttl = F.col("ttl_seconds")
    return (
        classify_replies(replies_df)
        .groupBy("call_id")
        .agg(F.bool_or("ok").alias("ok"), F.min_by(call_args, "attempt").alias("first"))
        .filter(~F.col("ok"))
        .select("call_id", "first.*")
        .withColumn(
            "expires_at", F.when(ttl > 0, add_seconds(F.col("started_at"), ttl))
        )
    )


def compute_latency_quantiles(replies_df: DataFrame) -> DataFrame:
    """Compute the timed attempt count, approximate p50/p95/p99 and exact maximum per minute."""
    quantiles = F.percentile_approx(
        "duration_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        replies_df.filter(F.col("duration_ms").isNotNull())
        .select("call_id", "attempt", "started_at", "duration_ms")
        .distinct()
        .groupBy(truncate_to_minute(F.col("started_at")).alias("minute_start"))
        .agg(
            F.count("*").alias("attempts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def detect_outages(
    replies_df: DataFrame, min_unanswered_ratio: float = 0.5
) -> DataFrame:
    """Find consecutive minutes where at least ``min_unanswered_ratio`` of attempts got no reply."""
    minute = F.col("minute_start")
    return (
        replies_df.select(
            "call_id", "attempt", "started_at", F.col("reply").isNull().alias("lost")
        )
        .distinct()
        .groupBy(truncate_to_minute(F.col("started_at")).alias("minute_start"))
        .agg(F.count("*").alias("attempts"), F.count_if("lost").alias("unanswered"))
        .filter(F.col("unanswered") >= min_unanswered_ratio * F.col("attempts"))
        .groupBy(F.lit(0).alias("store"), F.session_window(minute, "90 seconds"))
        .agg(
            F.min(minute).alias("started_at"),
            add_seconds(F.max(minute), 60).alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("unanswered").alias("unanswered"),
        )
        .drop("store", "session_window")
    )


def _classify_integer_reply(index: int, after: str, zero: str) -> Column:
    """Classify a stage's integer reply code, or return null if an earlier stage failed.

    ``after`` is the previous stage's class column, and ``zero`` is the class for a code of 0.
    """
    raw_code = F.get("reply", index)
    parsed_code = F.when(
        full_match(raw_code, INTEGER_REPLY_PATTERN), raw_code.try_cast("long")
    )
    reply_class = (
        F.when(parsed_code.isNull(), "failed")
        .when(parsed_code == 1, "succeeded")
        .when(parsed_code == 0, zero)
        .otherwise("other")
    )
    return F.when(F.col(after) != "failed", reply_class)
