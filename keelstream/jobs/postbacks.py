"""Jobs that validate, parse, export and summarise install postbacks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators import devices, postbacks, reach
from keelstream.sources.countries import iso_country_codes


def validate(
    source: DataFrame, start: datetime, end: datetime, quarantine_folder: Folder
) -> DataFrame:
    """Quarantine incomplete postbacks in the range and count all rows by validation status."""
    classified_df = postbacks.with_validation_status(source, start, end)
    quarantine_folder.write(
        classified_df.filter(F.col("verdict").isin(postbacks.INCOMPLETE_STATUSES))
    )
    return postbacks.count_by_validation_status(classified_df)


def store_events(
    log_df: DataFrame, events_folder: Folder, countries_df: DataFrame | None = None
) -> DataFrame:
    """Parse log records into install events in a single pass and return all written rows.

    Valid rows are written to the ``accepted=true`` partition. Invalid rows are quarantined in
    ``accepted=false`` with their ``error`` and the raw input in ``rejected_text``.
    ``countries_df`` defaults to the ISO 3166 country codes.
    """
    if countries_df is None:
        countries_df = iso_country_codes(log_df.sparkSession)
    parsed_df = postbacks.parse_unique_events(log_df, countries_df)
    return events_folder.write(
        parsed_df.withColumn("accepted", F.col("error").isNull()), ["accepted"]
    )


def export_json_lines(source: DataFrame, output_folder: Folder) -> DataFrame:
    """Write the postbacks as JSON Lines and return the written lines with their ids."""
    postbacks.to_json_documents(source).select("json").write.text(output_folder.path)
    postback_id = F.regexp_extract("value", r'^\{"postback_id":(-?\d+)', 1).cast("long")
    return output_folder.spark.read.text(output_folder.path).select(
        postback_id.alias("postback_id"), F.col("value").alias("json")
    )


def add_reach_summaries(
    installs_df: DataFrame, summaries_folder: Folder, run_name: str
) -> None:
    """Append monthly reach summaries for one run's installs. Idempotent per ``run_name``."""
    summaries_folder.add_once(
        f"run={run_name}", reach.build_monthly_summaries(installs_df)
    )


def estimate_reach(summaries_folder: Folder, now: datetime) -> DataFrame:
    """Return row counts and estimated distinct devices per app from summaries live at ``now``.

    A summary cannot be split, so it is counted in full until its last install expires. The month
    containing the retention cutoff can therefore include installs up to a month past retention.
    """
    return reach.estimate(
        summaries_folder.read(reach.SUMMARY_SCHEMA).filter(devices.is_live(now))
    )
