"""Checks on the reliability of a log's arrival order, which a last-write-wins sink depends on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.functions.arrays import force_shuffle_reuse
from keelstream.functions.text import decode_utf8
from keelstream.operators.records import PARTITION_KEY

# Watermark delays, in seconds, for which dropped rows are counted.
_WATERMARK_DELAY_SECONDS = {
    "late_rows": 0,
    "over_1_minute": 60,
    "over_10_minutes": 600,
    "over_1_hour": 3_600,
}


def find_keys_across_partitions(records: DataFrame) -> DataFrame:
    """Return the keys that span several partitions of a topic and so have no ordering guarantee.

    ``key`` is decoded for display. Keys that are not valid UTF-8 can decode to the same string;
    use ``key_hex`` to tell them apart.
    """
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy(*PARTITION_KEY, "key")
        .count()
        .groupBy("topic", "key")
        .agg(
            F.count("*").alias("partitions"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("stray_rows"),
        )
        .filter(F.col("partitions") > 1)
        .withColumns({"key": decode_utf8(F.col("key")), "key_hex": F.hex("key")})
    )


def compute_lateness_stats(records: DataFrame) -> DataFrame:
    """Report, per topic, the rows that common watermark delays would drop and the max lateness.

    Spark tracks its watermark in whole milliseconds and applies it one batch late. In a stream that
    is never idle, a row is therefore dropped if it is at least the delay behind the latest timestamp
    of its topic's batches before the previous one. Rows are pre-aggregated per millisecond so that
    only the counts are joined.
    """
    batch_key = ["topic", "batch_no"]
    ceil_millis = F.unix_millis(
        F.col("timestamp") + F.expr("INTERVAL 999 MICROSECONDS")
    )
    counts_per_ms = records.groupBy(*batch_key, ceil_millis.alias("moment")).agg(
        F.count("*").alias("count"), F.max(F.unix_millis("timestamp")).alias("newest")
    )
    counts_per_ms = force_shuffle_reuse(counts_per_ms)
    batch_window = Window.partitionBy("topic").orderBy("batch_no")
    watermark = F.max("newest").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -2)
    )
    batch_watermarks = (
        counts_per_ms.groupBy(*batch_key)
        .agg(F.max("newest").alias("newest"))
        .select(*batch_key, watermark.alias("mark"))
    )
    lateness_ms = F.col("mark") - F.col("moment")

    def count_late_rows(delay_seconds: int) -> Column:
        return F.sum(
            F.when(lateness_ms >= 1000 * delay_seconds, F.col("count")).otherwise(0)
        )

    return (
        counts_per_ms.join(batch_watermarks, batch_key)
        .groupBy("topic")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                count_late_rows(delay).alias(name)
                for name, delay in _WATERMARK_DELAY_SECONDS.items()
            ),
            F.floor(F.greatest(F.max(lateness_ms), F.lit(0)) / 1000).alias(
                "max_lateness_seconds"
            ),
        )
    )
