"""Transforms for the records of a partitioned message log.

A *row* is one delivery of a message. A *record* is the message itself, identified by
(topic, partition, offset) and taken from the earliest batch that delivered it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.functions.text import decode_utf8, is_utf8
from keelstream.functions.times import truncate_to_minute

PARTITION_KEY = ["topic", "partition"]
RECORD_KEY = [*PARTITION_KEY, "offset"]


def value_size_bytes() -> Column:
    """Return the payload size in bytes, or null if the payload is null."""
    return F.octet_length("value").cast("long")


def decode(log_df: DataFrame) -> DataFrame:
    """Return each row's record key, decoded payload and a flag for valid UTF-8."""
    payload = F.col("value")
    return log_df.select(
        *RECORD_KEY,
        decode_utf8(payload).alias("value"),
        is_utf8(payload).alias("valid_utf8")
    )


def messages(log_df: DataFrame) -> DataFrame:
    """Select each row's topic and its value decoded as UTF-8."""
    return log_df.select("topic", decode_utf8(F.col("value")).alias("value"))


def deduplicate_records(log_df: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each record. Prune columns first, since all are shuffled."""
    non_key_columns = [name for name in log_df.columns if name not in RECORD_KEY]
    return log_df.groupBy(*RECORD_KEY).agg(
        *(F.min_by(name, "batch_no").alias(name) for name in non_key_columns)
    )


def find_redelivered_records(log_df: DataFrame) -> DataFrame:
    """Find records delivered more than once, with delivery counts and first and last batches."""
    return (
        log_df.groupBy(*RECORD_KEY, "batch_no")
        .count()
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("batches"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .filter(F.col("deliveries") > 1)
    )


def compute_offset_ranges(log_df: DataFrame) -> DataFrame:
    """Compute the inclusive offset range and the next offset per batch and partition."""
    return log_df.groupBy("batch_no", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        F.max("offset").alias("to_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count("*").alias("row_count"),
    )


def compute_contiguous_offset_ranges(log_df: DataFrame) -> DataFrame:
    """Compute contiguous offset ranges, from ``first`` to ``last``, per batch and partition.

    Offsets are packed into 64-bit bitmaps, so up to 64 rows are shuffled as one. As a result,
    ranges are also split at 64-offset boundaries.
    """
    offset = F.col("offset")
    bitmap = F.col("bits")
    bit_index = F.col("place")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    run_starts = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    bit_string = F.bin(F.call_function("shiftrightunsigned", bitmap, bit_index))
    run_length = F.length(bit_string) - F.length(F.rtrim(bit_string, F.lit("1")))
    first_offset = F.col("word_start") + bit_index
    last_offset = first_offset + (run_length - 1)
    return (
        log_df.groupBy(
            "batch_no", *PARTITION_KEY, offset.bitwiseAND(~63).alias("word_start")
        )
        .agg(F.bit_or(bit_mask).alias("bits"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit(run_starts, bit_index) == 1)
        .select(
            "batch_no",
            *PARTITION_KEY,
            first_offset.alias("first"),
            last_offset.alias("last")
        )
    )


def compute_log_bounds(log_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute each partition's start offset, exclusive end offset and any extra aggregates."""
    return log_df.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("log_start"),
        (F.max("offset") + 1).alias("log_end"),
        *extra_aggregates
    )


def with_unread_flag(log_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add ``unread``: true at or past the partition's ``next_offset``, or if none is saved.

    ``offsets_df`` has one row per partition. Spark broadcasts it if its files are small enough;
    otherwise it shuffles the log and splits any skewed partition across tasks.
    """
    return log_df.join(
        offsets_df.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left"
    ).selectExpr(
        "* EXCEPT (next_offset)", "(offset < next_offset) IS NOT TRUE AS unread"
    )


def filter_unread(log_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the rows that a consumer at the given offsets has not yet read."""
    return with_unread_flag(log_df, offsets_df).filter("unread").drop("unread")


def aggregate_partition_traffic(log_df: DataFrame) -> DataFrame:
    """Aggregate row count and payload bytes per partition and minute, for batch or streaming."""
    return log_df.groupBy(
        *PARTITION_KEY, truncate_to_minute(F.col("timestamp")).alias("minute_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.coalesce(value_size_bytes(), F.lit(0))).alias("value_bytes"),
    )


def aggregate_topic_traffic(partition_traffic_df: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_partition_traffic` per topic and minute.

    Also reports the busiest partition, breaking ties by the lowest partition number.
    """
    sort_key = F.struct("row_count", F.bitwise_not("partition"))
    return partition_traffic_df.groupBy("topic", "minute_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("*").alias("partitions"),
        F.max_by("partition", sort_key).alias("busiest_partition"),
        F.max("row_count").alias("busiest_rows"),
    )
