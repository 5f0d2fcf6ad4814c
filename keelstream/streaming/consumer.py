"""Reliable consumer: resume from saved offsets, then write, validate and commit each batch.

The offset store, not the streaming checkpoint, is the source of truth for a group's position.
Rows below the saved offsets are skipped on every start. This lets a job resume after losing its
checkpoint, and turns the replay of an already committed batch into an empty batch.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from enum import Enum
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelstream.folders import Draft, Folder
from keelstream.operators.continuity import (
    GAP,
    MISSING,
    OVERLAP,
    advance_offsets,
    faults,
    classify_offset_mismatch,
)
from keelstream.operators.records import (
    PARTITION_KEY,
    with_unread_flag,
    messages,
    filter_unread,
)
from keelstream.operators.triggers import with_chunk_index
from keelstream.options import Options
from keelstream.schemas import INT, LONG, STRING, build_schema
from keelstream.session import cached, get_shared_folder
from keelstream.sinks.offset_store import OffsetStore
from keelstream.sources.log import LogSource, Subscription
from keelstream.streaming.runner import run_stream

log = logging.getLogger(__name__)

REDELIVERY = "redelivery"
INCIDENT_SCHEMA = build_schema(
    batch_no=LONG,
    topic=STRING,
    partition=INT,
    kind=STRING,
    saved_offset=LONG,
    from_offset=LONG,
    dropped=LONG,
)
FAULT_SCHEMA = StructType(INCIDENT_SCHEMA.fields[:-1])
_MAX_FAULTS_IN_MESSAGE = 50


class ContinuityPolicy(Enum):
    """How a consumer handles batches that are not contiguous with the saved offsets."""

    STRICT = "strict"
    """Fail on a gap, an overlap or a missing partition."""
    ALLOW_IDLE = "allow-idle"
    """Fail on a gap or an overlap; a missing partition keeps its offset."""
    TOLERANT = "tolerant"
    """Never fail, and drop rows below the latest saved offsets."""
    UNCHECKED = "unchecked"
    """Never fail, and process every row from the starting offsets on, including redeliveries."""

    @property
    def fatal_faults(self) -> list[str]:
        """The fault kinds that stop the consumer."""
        faults_by_policy = {
            self.STRICT: [GAP, OVERLAP, MISSING],
            self.ALLOW_IDLE: [GAP, OVERLAP],
        }
        return faults_by_policy.get(self, [])


class BatchStage(Enum):
    """The processing stage that a batch has reached."""

    RECEIVED = "received"
    DRAFTED = "drafted"
    """The sink has staged the data but not yet published it. Not every sink reports this stage."""
    WRITTEN = "written"
    SAVED = "saved"


class ContinuityError(RuntimeError):
    """A batch failed the offset continuity check. It was written, but no offsets were committed.

    The Parquet folder ``faults`` lists every faulty partition; the message shows only the first ones.
    """

    def __init__(
        self,
        group_id: str,
        batch_no: int,
        descriptions: list[str],
        count: int,
        faults: Folder,
    ):
        super().__init__(
            f"group {group_id} stopped at batch {batch_no}, faulty partitions: {count}"
            f" ({'; '.join(descriptions)}); all are listed in {faults}"
        )
        self.batch_no = batch_no
        self.faults = faults


@dataclass(frozen=True)
class Batch:
    """The deduplicated unread rows of one micro-batch; never empty and never over the row limit.

    ``name`` is a fingerprint of the rows and of the group's offsets before and after them. It is
    stable across replays with the same row limit, with or without the checkpoint, so a sink can use
    it as an idempotency key. Different messages at the same offsets, for example after a reset,
    produce a different name.
    """

    number: int
    name: str
    rows: DataFrame

    def messages(self) -> DataFrame:
        """Return each row's topic and its value as a string."""
        return messages(self.rows)


Sink = Callable[[Batch], object]
Listener = Callable[[BatchStage, Batch], None]


def log_stage(stage: BatchStage, batch: Batch) -> None:
    """Log the stage that a batch has reached. This is the default listener."""
    log.info("batch %d %s", batch.number, stage.value)


@dataclass(frozen=True)
class Consumer:
    """One consumer group's settings. Run at most one consumer per group and topic at a time."""

    group_id: str
    subscription: Subscription
    offsets: OffsetStore
    checkpoint: Folder
    continuity: ContinuityPolicy = ContinuityPolicy.STRICT
    trigger_interval: str | None = None
    incidents: Folder | None = None

    @classmethod
    def from_options(
        cls, spark: SparkSession, options: Mapping[str, Any], default_interval: str
    ) -> "Consumer":
        """Build a consumer from job options. Option names are case-insensitive.

        Required: ``kafka.group.id`` and ``topics``. Optional: ``maxOffsetsPerTrigger``,
        ``coldStart``, ``triggerInterval``, ``availableNow`` (process the backlog and stop),
        ``continuity``, ``incidentsPath``, ``offsetsPath`` and ``checkpointLocation``. The last
        two default to folders under ``spark.checkpoint.dir``.
        """
        options = Options(options).require("kafka.group.id", "topics")
        group_id = options["kafka.group.id"]
        checkpoint = options.get("checkpointLocation") or (
            get_shared_folder(spark) / f"checkpoints/group-{quote(group_id, '')}"
        )
        policies = [policy.value for policy in ContinuityPolicy]
        interval = options.get("triggerInterval", default_interval)
        incidents_path = options.get("incidentsPath")
        return cls(
            group_id=group_id,
            subscription=Subscription.from_options(options),
            offsets=OffsetStore.from_options(spark, options),
            checkpoint=Folder(spark, checkpoint),
            continuity=ContinuityPolicy(
                options.choice("continuity", policies, ContinuityPolicy.STRICT.value)
            ),
            trigger_interval=None if options.flag("availableNow") else interval,
            incidents=Folder(spark, incidents_path) if incidents_path else None,
        )

    def run(
        self, source: LogSource, sink: Sink, listener: Listener = log_stage
    ) -> None:
        """Pass each batch to ``sink`` until the source is exhausted.

        Raises :class:`ContinuityError` if a batch fails the continuity check, and propagates sink
        errors. In both cases the saved offsets stay at the last successful batch.
        """
        stream_checkpoint = self.checkpoint / "stream"
        starting_offsets, position = self._locate(source)
        # A source with a checkpoint resumes from it and ignores its starting offsets.
        min_offsets = starting_offsets if stream_checkpoint.exists() else None
        max_rows = None if source.live else self.subscription.max_offsets_per_trigger
        handler = _BatchHandler(self, position, min_offsets, max_rows, sink, listener)

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if "batch_no" not in batch_df.columns:
                batch_df = batch_df.withColumn("batch_no", F.lit(batch_id).cast("long"))
            with cached(batch_df) if source.live else nullcontext():
                handler.process(batch_df, batch_id)

        run_stream(
            source.open(
                self.subscription, starting_offsets, self.checkpoint / "source"
            ),
            handle_batch,
            stream_checkpoint,
            interval=self.trigger_interval,
            until_idle=not source.live,
        )

    def _locate(self, source: LogSource) -> tuple[DataFrame, DataFrame]:
        """Return the starting offsets and the saved offsets to validate the first batch against.

        With a ``latest`` cold start, a group without saved offsets commits the latest offsets
        immediately, so that it restarts from them if it loses its checkpoint. A strict consumer
        skips this commit, since it would then fail on any partition that happens to be idle.
        """
        stored_offsets = self.offsets.get(self.group_id, self.subscription.topics)
        saved_offsets = (self.checkpoint / "starts" / uuid.uuid4().hex).write(
            stored_offsets
        )
        if self.subscription.cold_start != "latest" or not saved_offsets.isEmpty():
            return saved_offsets, saved_offsets

        end_offsets = source.latest_offsets(
            saved_offsets.sparkSession, self.subscription
        )
        latest_offsets = self.checkpoint.keep(
            "latest", end_offsets.withColumn("group_id", F.lit(self.group_id))
        )
        if MISSING in self.continuity.fatal_faults:
            return latest_offsets, saved_offsets
        self.offsets.put(latest_offsets)
        return latest_offsets, latest_offsets


class _BatchHandler:
    """Processes the micro-batches of one consumer run and tracks its current offsets."""

    def __init__(
        self,
        consumer: Consumer,
        position: DataFrame,
        min_offsets: DataFrame | None,
        max_rows: int | None,
        sink: Sink,
        listener: Listener,
    ):
        self._consumer = consumer
        self._position = position
        self._floor = min_offsets
        self._cap = max_rows
        self._sink = sink
        self._listener = listener
        fingerprint_cols = [
            "group_id",
            *PARTITION_KEY,
            "saved_offset",
            "next_offset",
            "checksum",
        ]
        self._summary = [
            F.max("batch_no").alias("number"),
            F.hex(F.bit_xor(F.xxhash64(*fingerprint_cols))).alias("name"),
            F.count(classify_offset_mismatch()).alias("misplaced"),
            F.count_if(F.col("from_offset").isNull()).alias("idle"),
            F.sum("row_count").alias("row_count"),
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        consumer = self._consumer
        unread_df, skipped_df = self._split(batch_df)
        progress_df = self._progress(unread_df)
        observation = Observation()

        # The new offsets are computed first and committed only if this block succeeds.
        with consumer.offsets.updating(
            progress_df.observe(observation, *self._summary)
        ):
            batch_no, name, mismatch_count, idle_count, row_count = (
                observation.get.values()
            )
            if mismatch_count and consumer.continuity.fatal_faults:
                # A restart skips overlapping rows, so exclude them to keep the batch name stable.
                name = (
                    self._progress(filter_unread(unread_df, self._position))
                    .agg(*self._summary)
                    .first()
                    .name
                )
            if consumer.incidents:
                incidents_df = _build_incidents(progress_df, skipped_df)
                consumer.incidents.add_once(f"batch={batch_id}-{name}", incidents_df)
            if batch_no is None:
                return
            batch = Batch(batch_no, name, unread_df)
            self._listener(BatchStage.RECEIVED, batch)
            if self._cap and row_count > self._cap:
                self._write_in_pieces(batch, -(-row_count // self._cap))
            else:
                self._sink(batch)
            self._listener(BatchStage.WRITTEN, batch)
            fatal_kinds = consumer.continuity.fatal_faults
            if (mismatch_count and fatal_kinds) or (
                idle_count and MISSING in fatal_kinds
            ):
                self._refuse(
                    batch, faults(progress_df).filter(F.col("kind").isin(fatal_kinds))
                )
        self._position = consumer.offsets.last_update()
        self._listener(BatchStage.SAVED, batch)

    def _progress(self, df: DataFrame) -> DataFrame:
        return advance_offsets(self._position, df).withColumn(
            "group_id", F.lit(self._consumer.group_id)
        )

    def _write_in_pieces(self, batch: Batch, count: int) -> None:
        """Write a recorded batch in chunks within the row limit. It is still validated as a whole."""
        staging_dir = Draft(self._consumer.checkpoint / "pieces")
        try:
            staging_dir.store(with_chunk_index(batch.rows, self._cap), ["piece"])
            for chunk_index in range(count):
                chunk_df = (staging_dir / f"piece={chunk_index}").read(
                    batch.rows.schema
                )
                self._sink(
                    Batch(
                        batch.number,
                        f"{batch.name}-{self._cap}x{chunk_index}",
                        chunk_df,
                    )
                )
        finally:
            staging_dir.discard()

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch into rows to process and rows to skip for being below the group's offsets."""
        is_tolerant = self._consumer.continuity is ContinuityPolicy.TOLERANT
        min_offsets = self._position if is_tolerant else self._floor
        if min_offsets is None:
            return batch_df, batch_df.filter("false")
        flagged_df = with_unread_flag(batch_df, min_offsets)
        return flagged_df.filter("unread").drop("unread"), flagged_df.filter(
            "NOT unread"
        )

    def _refuse(self, batch: Batch, fatal_faults: DataFrame) -> None:
        """Persist the fatal faults and raise :class:`ContinuityError`, if there are any."""
        if fatal_faults.isEmpty():
            return
        folder = (
            self._consumer.checkpoint
            / "faults"
            / f"{batch.number}-{uuid.uuid4().hex[:8]}"
        )
        faults_df = folder.write(
            fatal_faults.withColumn("batch_no", F.lit(batch.number)).to(FAULT_SCHEMA)
        )
        descriptions = [
            f"{row.topic}/{row.partition}: {row.kind}, expected offset {row.saved_offset}"
            + ("" if row.from_offset is None else f" but got {row.from_offset}")
            for row in faults_df.orderBy(*PARTITION_KEY).take(_MAX_FAULTS_IN_MESSAGE)
        ]
        raise ContinuityError(
            self._consumer.group_id,
            batch.number,
            descriptions,
            faults_df.count(),
            folder,
        )


def _build_incidents(progress_df: DataFrame, skipped_df: DataFrame) -> DataFrame:
    """Return a batch's gaps and overlaps, plus per-partition counts of dropped redeliveries."""
    mismatches_df = progress_df.withColumn("kind", classify_offset_mismatch()).filter(
        "kind IS NOT NULL"
    )
    redeliveries_df = skipped_df.groupBy("batch_no", *PARTITION_KEY).agg(
        F.lit(REDELIVERY).alias("kind"),
        F.min("offset").alias("from_offset"),
        F.count("*").alias("dropped"),
    )
    return mismatches_df.unionByName(redeliveries_df, allowMissingColumns=True).select(
        *INCIDENT_SCHEMA.names
    )
