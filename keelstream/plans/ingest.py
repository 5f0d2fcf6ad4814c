"""Plans that run the reliable consumer on the recorded log, one micro-batch per recorded batch."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.jobs.archive import TRIGGER_INTERVAL, archive_topics
from keelstream.operators.continuity import GAP
from keelstream.operators.records import PARTITION_KEY, RECORD_KEY, value_size_bytes
from keelstream.plans.settings import (
    INSTALLS_TOPIC,
    STATUSES_TOPIC,
    build_consumer_options,
    seed_offset_store,
    get_offset_store,
    run_until_broken_batch,
)
from keelstream.schemas import ARCHIVED_RECORDS, LONG, TOPIC_RECORDS, build_schema
from keelstream.session import new_run_folder
from keelstream.sources.log import RecordedLog
from keelstream.sources.tables import load
from keelstream.streaming.consumer import (
    INCIDENT_SCHEMA,
    Batch,
    Consumer,
    ContinuityPolicy,
    Listener,
    BatchStage,
)
from keelstream.streaming.drills import Crash, run_with_crashes

_BATCH_SIZES_SCHEMA = build_schema(
    batch_no=LONG, row_count=LONG, null_values=LONG, characters=LONG
)


def archive_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive statuses and installs from group 'archiver''s saved offsets and return the archive."""
    run_dir = new_run_folder(spark, "archive-topics")
    seed_offset_store(run_dir, data_dir)
    source = RecordedLog(load(spark, data_dir, "topic_records"))
    archive_dir = run_dir / "archive"
    options = build_consumer_options(
        run_dir, "archiver", STATUSES_TOPIC, INSTALLS_TOPIC
    ) | {"path": archive_dir}
    run_until_broken_batch(lambda: archive_topics(spark, source, options))
    return archive_dir.read(ARCHIVED_RECORDS)


def archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that crashes neither lose nor duplicate records.

    The archive job crashes between writing batch 4 and committing its offsets, crashes again after
    committing batch 8 so that Spark replays a committed batch, and then loses its checkpoint.
    Returns the topic, partition, offset and value size of each archived record.
    """
    run_dir = new_run_folder(spark, "archive-restart")
    seed_offset_store(run_dir, data_dir)
    source = RecordedLog(load(spark, data_dir, "topic_records"))
    archive_dir = run_dir / "archive"
    options = build_consumer_options(
        run_dir, "archiver", STATUSES_TOPIC, INSTALLS_TOPIC
    )
    options |= {"path": archive_dir, "keepPlaces": True}

    def run_job(checkpoint_dir: Folder, listener: Listener) -> None:
        archive_topics(
            spark, source, options | {"checkpointLocation": checkpoint_dir}, listener
        )

    crashes = [
        Crash.at(BatchStage.WRITTEN, 4),
        Crash.at(BatchStage.SAVED, 8),
        Crash.losing_checkpoint_after(8),
    ]
    run_until_broken_batch(
        lambda: run_with_crashes(run_job, crashes, run_dir / "checkpoints")
    )
    return archive_dir.read(TOPIC_RECORDS).select(
        *RECORD_KEY, value_size_bytes().alias("value_bytes")
    )


def fail_stop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run groups 'billing' and 'monitor' until a continuity check fails and return their offsets.

    The groups run concurrently on a shared offset store. A failure in one doesn't affect the other.
    """
    run_dir = new_run_folder(spark, "fail-stop")
    store = seed_offset_store(run_dir, data_dir)
    source = RecordedLog(load(spark, data_dir, "topic_records"))
    topics_by_group = {
        "billing": [INSTALLS_TOPIC, "impressions"],
        "monitor": ["heartbeats", INSTALLS_TOPIC],
    }

    def consume(group_id: str, topics: list[str]) -> DataFrame:
        options = build_consumer_options(run_dir, group_id, *topics) | {
            "path": run_dir / group_id
        }
        broken_batch = F.lit(
            run_until_broken_batch(lambda: archive_topics(spark, source, options))
        )
        return store.get(group_id, topics).withColumn(
            "broken_batch", broken_batch.cast("long")
        )

    with ThreadPoolExecutor() as pool:
        billing_future, monitor_future = (
            pool.submit(inheritable_thread_target(spark)(consume), group_id, topics)
            for group_id, topics in topics_by_group.items()
        )
    return billing_future.result().union(monitor_future.result())


def cold_start_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a group with no saved offsets just before batch 6.

    Returns the consumed offset range and record count per partition.
    """
    run_dir = new_run_folder(spark, "cold-start")
    source = RecordedLog(load(spark, data_dir, "topic_records"), first_live_batch=6)
    archive_dir = run_dir / "archive"
    options = build_consumer_options(
        run_dir, "newcomer", STATUSES_TOPIC, INSTALLS_TOPIC
    )
    options |= {
        "path": archive_dir,
        "keepPlaces": True,
        "continuity": ContinuityPolicy.UNCHECKED.value,
    }
    archive_topics(spark, source, options)
    return (
        archive_dir.read(TOPIC_RECORDS)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("next_offset"),
            F.count_distinct("offset").alias("records"),
        )
    )


def tolerant_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topics despite continuity errors and count ingested rows, dropped rows and gaps."""
    run_dir = new_run_folder(spark, "tolerant-ingest")
    archive_dir = run_dir / "archive"
    incidents_dir = run_dir / "incidents"
    options = build_consumer_options(run_dir, "tolerant", "*") | {
        "path": archive_dir,
        "keepPlaces": True,
        "coldStart": "earliest",
        "continuity": ContinuityPolicy.TOLERANT.value,
        "incidentsPath": incidents_dir,
    }
    archive_topics(spark, RecordedLog(load(spark, data_dir, "topic_records")), options)

    row_counts_df = (
        archive_dir.read(TOPIC_RECORDS)
        .groupBy(*PARTITION_KEY)
        .agg(F.count("*").alias("taken"))
    )
    incident_counts_df = (
        incidents_dir.read(INCIDENT_SCHEMA)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum("dropped").alias("dropped"),
            F.count_if(F.col("kind") == GAP).alias("gaps"),
        )
    )
    offsets_df = get_offset_store(run_dir).get("tolerant").drop("group_id")
    return (
        offsets_df.join(row_counts_df, PARTITION_KEY)
        .join(incident_counts_df, PARTITION_KEY, "left")
        .fillna(0)
    )


def custom_batch_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reliable consumer with a custom batch sink that records the size of each batch."""
    run_dir = new_run_folder(spark, "custom-sink")
    seed_offset_store(run_dir, data_dir)
    sizes_dir = run_dir / "batch-sizes"

    def write_batch_size(batch: Batch) -> None:
        size_df = batch.messages().agg(
            F.lit(batch.number).cast("long").alias("batch_no"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.coalesce(F.sum(F.char_length("value")), F.lit(0)).alias("characters"),
        )
        sizes_dir.add_once(f"batch={batch.name}", size_df)

    source = RecordedLog(load(spark, data_dir, "topic_records"))
    options = build_consumer_options(run_dir, "history", INSTALLS_TOPIC)
    consumer = Consumer.from_options(spark, options, TRIGGER_INTERVAL)
    run_until_broken_batch(lambda: consumer.run(source, write_batch_size))
    return sizes_dir.read(_BATCH_SIZES_SCHEMA)
