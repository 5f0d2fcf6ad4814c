"""Approximate distinct device counts per app, from summaries that can be merged incrementally.

The summaries are theta sketches, which retain the smallest device hashes. Their union is
independent of insertion order and unaffected by duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.functions.times import to_utc_date
from keelstream.schemas import BYTES, DATE, TIMESTAMP, LONG, STRING, build_schema

# 2^14 hashes: exact up to 16,384 devices, with a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14

SUMMARY_SCHEMA = build_schema(
    app_id=STRING, month=DATE, row_count=LONG, sketch=BYTES, expires_at=TIMESTAMP
)


def build_monthly_summaries(installs_df: DataFrame) -> DataFrame:
    """Aggregate the row count, device sketch and latest expiry per app and UTC month."""
    month = F.trunc(to_utc_date(F.col("timestamp")), "month")
    # Sketches ignore empty strings, so use the store key: unlike the device ID, it is never empty.
    return installs_df.groupBy("app_id", month.alias("month")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("store_key", SKETCH_SIZE_LOG2).alias("sketch"),
        F.max("expires_at").alias("expires_at"),
    )


def estimate(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into an exact row count and an estimated distinct device count per app."""
    return summaries_df.groupBy("app_id").agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)).alias(
            "devices"
        ),
    )
