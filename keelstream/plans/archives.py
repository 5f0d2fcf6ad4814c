"""Plans that build, reconcile and compact archives of the message log."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.jobs import archive
from keelstream.operators.records import value_size_bytes
from keelstream.session import new_run_folder
from keelstream.sinks.daily_archive import DailyArchive
from keelstream.sinks.object_archive import ObjectArchive
from keelstream.sources.replay import BatchReplay, get_target_batch_bytes
from keelstream.sources.tables import load
from keelstream.streaming.drills import FaultInjectingArchive, InjectedFailure

INTERRUPTED_BATCH = 7


def archive_by_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records exactly once by topic and day across a restart; return daily totals."""
    run_folder = new_run_folder(spark, "archive-by-day")
    archive_folder = run_folder / "archive"
    log_df = load(spark, data_dir, "topic_records")
    replay = BatchReplay(
        log_df,
        F.col("batch_no"),
        run_folder / "arrivals",
        join_up_to=get_target_batch_bytes(spark),
    )
    for stream_df in replay.in_two_parts():
        archive.archive_by_day(stream_df, archive_folder)
    return (
        DailyArchive(archive_folder)
        .read()
        .groupBy("topic", "day")
        .agg(
            F.count("*").alias("records"),
            F.coalesce(F.sum(value_size_bytes()), F.lit(0)).alias("value_bytes"),
        )
    )


def archive_object_storage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the log without file renames, injecting a failure in batch 7.

    Returns counts of the data visible to readers after the failure and after recovery.
    ``location`` is an empty destination for the archive, such as ``s3a://bucket/archive``.
    """
    run_folder = new_run_folder(spark, "object-archive")
    sink = ObjectArchive(
        Folder(spark, location) if location else run_folder / "archive"
    )
    replay = BatchReplay(
        load(spark, data_dir, "topic_records"),
        F.col("batch_no"),
        run_folder / "arrivals",
    )

    def read_snapshot(stage: str) -> DataFrame:
        return sink.read().select(F.lit(stage).alias("stage"), "topic", "value")

    failing_batch_id = sum(
        batch_no < INTERRUPTED_BATCH for batch_no in replay.batch_numbers
    )
    with suppress(InjectedFailure):
        failing_sink = FaultInjectingArchive(sink.folder, failing_batch_id)
        archive.archive_to_object_store(
            replay.deliver(), failing_sink, run_folder / "checkpoint"
        )
    crash_snapshot_df = read_snapshot("crashed")
    archive.archive_to_object_store(replay.deliver(), sink, run_folder / "checkpoint")
    return (
        crash_snapshot_df.union(read_snapshot("final"))
        .groupBy("stage", "topic")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.coalesce(F.sum(F.char_length("value")), F.lit(0)).alias("characters"),
        )
    )


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per topic, the records that earlier runs of group 'archiver' lost or duplicated."""
    run_folder = new_run_folder(spark, "archive-reconcile")
    return archive.reconcile(
        load(spark, data_dir, "archived_records"),
        load(spark, data_dir, "topic_records"),
        position=_materialize_archiver_offsets(run_folder, data_dir),
        report=run_folder / "report",
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flat archive into a few files per topic, storing duplicates once with a count."""
    output_folder = new_run_folder(spark, "archive-compaction") / "archive"
    return archive.compact(load(spark, data_dir, "archived_records"), output_folder)


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted archive, backfill lost records from the log and count likely duplicates."""
    run_folder = new_run_folder(spark, "archive-repair")
    return archive.repair(
        load(spark, data_dir, "archived_records"),
        load(spark, data_dir, "topic_records"),
        position=_materialize_archiver_offsets(run_folder, data_dir),
        target=run_folder / "archive",
    )


def _materialize_archiver_offsets(run_folder: Folder, data_dir: str) -> DataFrame:
    """Materialize the archiver's offsets so Spark can broadcast them and not shuffle the log."""
    offsets_df = load(run_folder.spark, data_dir, "saved_offsets").filter(
        F.col("group_id") == "archiver"
    )
    return (run_folder / "position").write(offsets_df)
