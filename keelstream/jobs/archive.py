"""Jobs that write and maintain the Parquet archive of a message log."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators import archive
from keelstream.operators.records import messages
from keelstream.operators.skew import compute_salt
from keelstream.options import Options
from keelstream.sinks.daily_archive import DailyArchive
from keelstream.sinks.named_folders import (
    decode_partition_values,
    encode_partition_values,
)
from keelstream.sinks.object_archive import ObjectArchive
from keelstream.sources.log import LogSource
from keelstream.streaming.consumer import (
    Batch,
    Consumer,
    Listener,
    BatchStage,
    log_stage,
)
from keelstream.streaming.runner import BatchStream, get_checkpoint_folder, run_stream

TRIGGER_INTERVAL = "60 seconds"


def archive_topics(
    spark: SparkSession,
    source: LogSource,
    options: Mapping[str, Any],
    listener: Listener = log_stage,
) -> None:
    """Append the subscribed topics to the Parquet folder ``path`` as (topic, value) string rows.

    With ``keepPlaces``, full records are written, including offsets and raw payloads. Each batch
    is written to its own subfolder, and replays are idempotent. For the other options see
    :meth:`Consumer.from_options`.
    """
    options = Options(options).require("kafka.group.id", "topics", "path")
    folder = Folder(spark, options["path"])
    keep_offsets = options.flag("keepPlaces")

    def write_batch(batch: Batch) -> None:
        with folder.adding(
            f"batch={batch.name}", batch.rows if keep_offsets else batch.messages()
        ):
            listener(BatchStage.DRAFTED, batch)

    Consumer.from_options(spark, options, TRIGGER_INTERVAL).run(
        source, write_batch, listener
    )


def archive_to_object_store(
    stream: BatchStream,
    target: ObjectArchive,
    checkpoint: Folder,
    interval: str | None = None,
) -> None:
    """Deduplicate each micro-batch and append it to an archive that supports object storage.

    Offsets are neither committed nor validated. The archive uses the batch ids from ``checkpoint``,
    so the two must always be used together.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.add(messages(batch_df.distinct()), batch_id)

    run_stream(stream, write_batch, checkpoint, interval=interval)


def archive_by_day(
    stream: BatchStream, folder: Folder, interval: str | None = None
) -> None:
    """Archive each record of a log stream exactly once, partitioned by topic and UTC date."""
    run_stream(
        stream,
        DailyArchive(folder).add,
        get_checkpoint_folder(folder),
        interval=interval,
    )


def compact(archive_df: DataFrame, target: Folder) -> DataFrame:
    """Rewrite an archive to a new folder, deduplicated and partitioned by topic.

    The ``copies`` column counts each row's occurrences, and counts from an earlier compaction are
    preserved. Returns the written rows after verifying that they account for every input row.
    """
    compacted_df = _write_by_topic(
        archive.count_copies(archive_df), target, like=archive_df
    )
    actual_count, expected_count = (
        df.agg(F.sum(archive.copy_count(df))).first()[0]
        for df in (compacted_df, archive_df)
    )
    if actual_count != expected_count:
        raise RuntimeError(
            f"{target} holds {actual_count} copies of an archive of {expected_count} rows"
        )
    return compacted_df


def reconcile(
    archive_df: DataFrame, log_df: DataFrame, position: DataFrame, report: Folder
) -> DataFrame:
    """Reconcile an archive against the log records below its writer's offsets, ``position``.

    The (topic, value) pairs with mismatched counts are written to ``report/differs=true``. The
    per-topic summary is computed from the report, so the values are compared only once.
    """
    comparison_df = archive.compare_with_log(archive_df, log_df, position)
    return archive.reconciliation_summary(
        report.write(archive.discrepancies(comparison_df), ["differs"])
    )


def repair(
    archive_df: DataFrame, log_df: DataFrame, position: DataFrame, target: Folder
) -> DataFrame:
    """Like :func:`compact`, but backfill missing records from the log and count likely duplicates."""
    comparison_df = archive.compare_with_log(archive_df, log_df, position)
    return _write_by_topic(
        archive.restore_missing_copies(comparison_df), target, like=archive_df
    )


def _write_by_topic(df: DataFrame, target: Folder, like: DataFrame) -> DataFrame:
    """Write ``df`` partitioned by topic and read it back.

    Small topics get a single file. Large topics are salted, and the rebalance hint coalesces their
    slices into reasonably sized files.
    """
    salted_df = df.withColumn("slice", compute_salt(df, ["topic"], like=like))
    encoded_df = encode_partition_values(
        salted_df.hint("rebalance", "topic", "slice").drop("slice"), "topic"
    )
    return decode_partition_values(target.write(encoded_df, ["topic"]), "topic")
