"""Transforms for app install postbacks, read from warehouse rows or JSON events in the log."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions import json
from keelstream.functions.arrays import evaluate_once
from keelstream.functions.text import decode_utf8
from keelstream.functions.times import (
    SECONDS_PER_DAY,
    parse_rfc3339,
    add_seconds,
    seconds_between,
    to_utc_date,
    in_time_range,
)
from keelstream.operators.records import RECORD_KEY, deduplicate_records

# Key prefix and install retention period (365 days) of the key-value store.
KEY_PREFIX = "sp:1:"
RETENTION_SECONDS = 31_536_000

LOAD_DELAY_SECONDS = 3_600
INCOMPLETE_STATUSES = ["no_timestamp", "no_device", "no_app"]
EVENT_FIELDS = ["dev_id", "advertiser_app_store_id", "timestamp", "country"]


def store_key() -> Column:
    """Build the store key for a row's device. IDs are used verbatim, even if empty."""
    return F.concat(F.lit(KEY_PREFIX), "dev_id")


def has_ids() -> Column:
    """Check that a postback's device ID and app ID are both non-null."""
    return F.col("dev_id").isNotNull() & F.col("advertiser_app_store_id").isNotNull()


def extract_installs(postbacks_df: DataFrame) -> DataFrame:
    """Filter to complete postbacks and add ``store_key``, ``app_id`` and ``expires_at``."""
    return postbacks_df.filter(_is_complete()).withColumns(_install_columns())


def with_install_columns(postbacks_df: DataFrame) -> DataFrame:
    """Add the :func:`extract_installs` columns, leaving them null for incomplete postbacks."""
    is_complete = _is_complete()
    return postbacks_df.withColumns(
        {name: F.when(is_complete, value) for name, value in _install_columns().items()}
    )


def _is_complete() -> Column:
    return has_ids() & F.col("timestamp").isNotNull()


def _install_columns() -> dict[str, Column]:
    return {
        "store_key": store_key(),
        "app_id": F.col("advertiser_app_store_id"),
        "expires_at": add_seconds(F.col("timestamp"), RETENTION_SECONDS),
    }


def filter_time_range(
    postbacks_df: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Filter postbacks to a half-open time range, so adjacent ranges have no overlap or gap."""
    return postbacks_df.filter(in_time_range(F.col("timestamp"), start, end))


def deduplicate_postbacks(
    postbacks_df: DataFrame, *columns: str, by_sorting: bool = False
) -> DataFrame:
    """Select ``postback_id`` and the given columns, dropping duplicate rows.

    ``by_sorting`` avoids a hash table, and a window over the leading columns can reuse its sort.
    """
    selected_df = postbacks_df.select("postback_id", *columns)
    if not by_sorting:
        return selected_df.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*columns, "postback_id").orderBy(F.lit(0))
    )
    return (
        selected_df.withColumn("_copy", row_number)
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def age_seconds(now: datetime) -> Column:
    """Return the install's age at ``now``, measured in second boundaries crossed."""
    return seconds_between(F.col("timestamp"), F.lit(now)).alias("seconds_till_now")


def build_store_calls(postbacks_df: DataFrame, now: datetime) -> DataFrame:
    """Build the store call arguments (key, app ID and TTL) for each complete postback."""
    return (
        extract_installs(postbacks_df)
        .select("postback_id", "store_key", "app_id", age_seconds(now))
        .withColumn("ttl_seconds", RETENTION_SECONDS - F.col("seconds_till_now"))
    )


def with_validation_status(
    postbacks_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Add ``verdict`` for a run over this time range: 'accepted' or the first rejection reason."""
    status = (
        F.when(F.col("timestamp").isNull(), "no_timestamp")
        .when(~in_time_range(F.col("timestamp"), start, end), "out_of_range")
        .when(F.col("dev_id").isNull(), "no_device")
        .when(F.col("advertiser_app_store_id").isNull(), "no_app")
        .otherwise("accepted")
    )
    return postbacks_df.withColumn("verdict", status)


def count_by_validation_status(validated_df: DataFrame) -> DataFrame:
    """Count rows and distinct postbacks per received date and validation status."""
    return validated_df.groupBy(
        to_utc_date(F.col("received_at")).alias("received_day"), "verdict"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("postback_id").alias("postbacks"),
    )


def find_days_with_late_arrivals(
    postbacks_df: DataFrame, load_delay_seconds: int = LOAD_DELAY_SECONDS
) -> DataFrame:
    """Find the days whose daily load ran before all of their postbacks had arrived.

    ``lost_pairs`` counts the day's (device, app) pairs that were not included in any daily load.
    """
    day = to_utc_date(F.col("timestamp"))
    load_cutoff = (
        F.unix_date(day).cast("long") + 1
    ) * SECONDS_PER_DAY + load_delay_seconds
    missed_at = F.when(
        F.unix_seconds("received_at") >= load_cutoff, F.col("received_at")
    )
    # Duplicates are identified by postback ID. The hash distinguishes different rows that share
    # an ID, so the daily counts avoid shuffling the long device and app IDs.
    row_hash = F.xxhash64("dev_id", "app_id", "timestamp", "received_at")
    installs_df = extract_installs(postbacks_df).withColumns(
        {"day": day, "missed_at": missed_at, "digest": row_hash}
    )
    return (
        deduplicate_postbacks(installs_df, "digest", "day", "missed_at")
        .unionByName(_find_lost_pair_days(installs_df), allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count("digest").alias("postbacks"),
            F.count("missed_at").alias("missed"),
            F.count("lost").alias("lost_pairs"),
            # If a day has late postbacks, its last arrival is one of them.
            F.max("missed_at").alias("complete_at"),
        )
        .filter(F.col("missed") > 0)
    )


def _find_lost_pair_days(installs_df: DataFrame) -> DataFrame:
    """Return one (day, lost) row per day for each (device, app) pair with only late postbacks.

    Both sides are aggregated before the shuffle, so a hot pair contributes one row per day.
    They are combined with a window, which holds one sort in memory where a join would hold two.
    """
    pair_key = ["dev_id", "app_id"]
    is_late = F.col("missed_at").isNotNull()
    lost_pairs_df = (
        installs_df.groupBy(*pair_key)
        .agg(F.bool_and(is_late).alias("lost"))
        .filter("lost")
    )
    late_days_df = installs_df.filter(is_late).select(*pair_key, "day").distinct()
    return (
        late_days_df.unionByName(lost_pairs_df, allowMissingColumns=True)
        .select(
            "day", F.bool_or("lost").over(Window.partitionBy(*pair_key)).alias("lost")
        )
        .filter(F.col("lost") & F.col("day").isNotNull())
    )


def find_hot_keys(postbacks_df: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return exact call counts for keys with at least ``1 / share_denominator`` of store calls."""
    installs_df = extract_installs(postbacks_df)
    total_calls = installs_df.select(F.count("*")).scalar()
    key_counts_df = installs_df.groupBy("store_key").agg(F.count("*").alias("calls"))
    return key_counts_df.filter(F.col("calls") * share_denominator >= total_calls)


def to_json_documents(postbacks_df: DataFrame) -> DataFrame:
    """Serialize each distinct postback to JSON, using epoch milliseconds and omitting nulls."""
    id_columns = ["dev_id", "advertiser_app_store_id"]
    document = json.write_object(
        "postback_id",
        *id_columns,
        F.unix_millis("timestamp").alias("timestamp"),
        "country",
    )
    return deduplicate_postbacks(
        postbacks_df, *id_columns, "timestamp", "country"
    ).select("postback_id", document.alias("json"))


def parse_events(log_df: DataFrame) -> DataFrame:
    """Parse log rows as postbacks. Invalid rows get an ``error`` and null event fields."""
    parser, projections = _build_event_columns()
    events_df = parser(log_df.select(*RECORD_KEY, "batch_no", "value"))
    for columns in projections:
        events_df = events_df.withColumns(columns)
    return events_df.drop("value", "event")


@cache
def _build_event_columns() -> tuple[json.ObjectParser, list[dict[str, Column]]]:
    """Build the event parser and its column expressions.

    Cached because building them takes longer than running a small micro-batch.
    """
    text = decode_utf8(F.col("value"))
    schema_ddl = ", ".join(f"{name}: variant" for name in EVENT_FIELDS)
    fields = {name: json.as_string(F.col("event")[name]) for name in EVENT_FIELDS}
    fields["timestamp"] = evaluate_once(parse_rfc3339(fields["timestamp"]))
    error = (
        F.when(F.col("event").isNull(), "not one well-formed JSON object")
        .when(F.col("dev_id").isNull(), "dev_id is not a string")
        .when(
            F.col("advertiser_app_store_id").isNull(),
            "advertiser_app_store_id is not a string",
        )
        .when(F.col("timestamp").isNull(), "timestamp is not a real time with a zone")
    )
    is_valid = F.col("error").isNull()
    output_columns = {name: F.when(is_valid, F.col(name)) for name in EVENT_FIELDS}
    output_columns["rejected_text"] = F.when(~is_valid, text)
    return json.ObjectParser(text, schema_ddl, into="event"), [
        fields,
        {"error": error},
        output_columns,
    ]


def parse_unique_events(log_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Run :func:`parse_events`, deduplicate records and normalize countries to alpha-2 codes."""
    events_df = with_alpha2_country_code(
        deduplicate_records(parse_events(log_df)), countries_df
    )
    return events_df.withColumn("country", F.col("country_code")).drop(
        "country_code", "matched"
    )


def with_alpha2_country_code(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``matched``. An unknown ``country`` passes through unchanged."""
    return (
        df.join(countries_df, F.upper("country") == F.col("alpha3"), "left")
        .withColumns(
            {
                "country_code": F.coalesce("alpha2", "country"),
                "matched": F.col("alpha3").isNotNull(),
            }
        )
        .drop("alpha3", "alpha2")
    )
