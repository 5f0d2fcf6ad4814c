"""The consumer interface to a partitioned message log, and a source that replays a table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators.consumers import check_data_loss
from keelstream.operators.records import (
    PARTITION_KEY,
    compute_log_bounds,
    filter_unread,
)
from keelstream.options import Options
from keelstream.schemas import TOPIC_RECORDS, enforce_schema
from keelstream.sources.replay import BatchReplay
from keelstream.streaming.runner import BatchStream


@dataclass(frozen=True)
class Subscription:
    """The topics to read, or None for all, and the maximum number of offsets per batch.

    ``cold_start`` is where a group with no saved offsets starts: 'latest' or 'earliest'.
    """

    topics: tuple[str, ...] | None
    max_offsets_per_trigger: int | None = None
    cold_start: str = "latest"

    @classmethod
    def from_options(cls, options: Options) -> "Subscription":
        """Parse ``topics`` (comma-separated or ``*``), ``maxOffsetsPerTrigger`` and ``coldStart``."""
        raw_topics = options.require("topics")["topics"]
        topics = (
            None
            if raw_topics == "*"
            else tuple(filter(None, dict.fromkeys(raw_topics.split(","))))
        )
        return cls(
            topics,
            options.positive("maxOffsetsPerTrigger"),
            options.choice("coldStart", ["latest", "earliest"], "latest"),
        )


class LogSource(Protocol):
    """A source of records for a consumer. Records are unique within each batch.

    A ``live`` source is unbounded, and its batches are cached so that they are fetched only once.
    It enforces the subscription's rate limit itself.
    """

    live: bool

    def latest_offsets(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame:
        """Return each partition's current end offset as (topic, partition, next_offset)."""

    def open(
        self, subscription: Subscription, offsets_df: DataFrame, scratch_folder: Folder
    ) -> BatchStream:
        """Stream the topics, starting from the offsets in ``offsets_df``.

        A partition without an offset is read from the beginning. ``scratch_folder`` has the same
        lifetime as the stream's checkpoint.
        """


class DataLossError(RuntimeError):
    """Some saved offsets are no longer available in the log."""


class RecordedLog:
    """Replays a table of log records in batches defined by its ``batch_no`` column.

    A rate limit does not change the recorded batches; the consumer passes each one to its sink in
    chunks. Rows before ``first_live_batch`` were in the log before the consumer started, so a
    consumer that starts at the latest offsets skips them.
    """

    live = False

    def __init__(
        self,
        rows: DataFrame,
        first_live_batch: int | None = None,
        fail_on_data_loss: bool = False,
    ):
        self._rows = enforce_schema(rows, TOPIC_RECORDS)
        self._first_live_batch = first_live_batch
        self._fail_on_data_loss = fail_on_data_loss

    def latest_offsets(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame:
        """See :meth:`LogSource.latest_offsets`. Empty if ``first_live_batch`` is not set."""
        history_df = self._subscribed(subscription).filter(
            F.col("batch_no") < self._first_live_batch
        )
        return compute_log_bounds(history_df).select(
            *PARTITION_KEY, F.col("log_end").alias("next_offset")
        )

    def open(
        self, subscription: Subscription, offsets_df: DataFrame, scratch_folder: Folder
    ) -> BatchStream:
        """See :meth:`LogSource.open`."""
        records_df = self._subscribed(subscription)
        if self._fail_on_data_loss:
            _raise_on_data_loss(offsets_df, records_df)
        return BatchReplay(
            filter_unread(records_df, offsets_df).distinct(),
            F.col("batch_no"),
            scratch_folder,
        ).deliver()

    def _subscribed(self, subscription: Subscription) -> DataFrame:
        if subscription.topics is None:
            return self._rows
        return self._rows.filter(F.col("topic").isin(list(subscription.topics)))


def _raise_on_data_loss(offsets_df: DataFrame, rows: DataFrame) -> None:
    if (
        invalid := check_data_loss(offsets_df, rows)
        .filter(F.col("status") != "ok")
        .first()
    ):
        raise DataLossError(
            f"the saved offset of {invalid.topic}/{invalid.partition} is {invalid.status}"
        )
