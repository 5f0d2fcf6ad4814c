"""Plans that audit the message log: offset ranges, continuity, redeliveries, order and traffic."""

from pyspark.sql import DataFrame, SparkSession

from keelstream.jobs.monitors import traffic_table, monitor_traffic
from keelstream.operators import continuity, ordering, records
from keelstream.plans.settings import build_ordered_backlog
from keelstream.session import new_run_folder
from keelstream.sources.tables import load, load_validated_table


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's offset range per partition and the next offset to commit."""
    return records.compute_offset_ranges(load(spark, data_dir, "topic_records"))


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that contain a topic but are missing one of its previously seen partitions.

    A strict consumer fails on these batches.
    """
    return continuity.missing_partitions(load(spark, data_dir, "topic_records"))


def offset_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that start after (gap) or before (overlap) the previously committed offset."""
    return continuity.find_gaps_and_overlaps(load(spark, data_dir, "topic_records"))


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all missing offset ranges, including those within a batch that continuity checks miss."""
    return continuity.offset_holes(load(spark, data_dir, "topic_records"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records delivered more than once, which an at-least-once sink would duplicate."""
    return records.find_redelivered_records(load(spark, data_dir, "topic_records"))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions, whose updates can therefore arrive out of order."""
    return ordering.find_keys_across_partitions(load(spark, data_dir, "topic_records"))


def event_time_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time lateness per topic to show how many rows a watermark would drop."""
    return ordering.compute_lateness_stats(load(spark, data_dir, "topic_records"))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table's schema, then decode each payload as text and flag invalid UTF-8."""
    return records.decode(load_validated_table(spark, data_dir, "topic_records"))


def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream throughput and partition skew metrics per topic and minute, for sizing rate limits."""
    run_dir = new_run_folder(spark, "topic-throughput")
    table = traffic_table(run_dir / "traffic")
    stream = build_ordered_backlog(
        load(spark, data_dir, "topic_records"), "batch_no", run_dir
    ).deliver()
    monitor_traffic(stream, table)
    return records.aggregate_topic_traffic(table.read())
