"""Streaming jobs that maintain operational metrics tables. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from keelstream.folders import Folder
from keelstream.operators import commits, records, replies
from keelstream.operators.consumers import ASSIGNMENT_KEY
from keelstream.schemas import TIMESTAMP, INT, LONG, STRING, build_schema
from keelstream.sinks.keyed_table import KeyedTable, upsert_strategy, sum_strategy
from keelstream.sinks.seen_keys import SeenKeyStore
from keelstream.streaming.runner import get_checkpoint_folder, run_stream

_TRAFFIC_SCHEMA = build_schema(
    topic=STRING,
    partition=INT,
    minute_start=TIMESTAMP,
    row_count=LONG,
    value_bytes=LONG,
)
_CONSUMER_STATUS_SCHEMA = build_schema(
    group_id=STRING,
    topic=STRING,
    partition=INT,
    high_offset=LONG,
    reached_at=TIMESTAMP,
    last_commit_at=TIMESTAMP,
    stalled=BooleanType(),
)
_REPLY_COUNTERS_SCHEMA = build_schema(minute_start=TIMESTAMP, metric=STRING, total=LONG)


def traffic_table(folder: Folder) -> KeyedTable:
    """Return the table of row and byte counts per partition and minute."""
    return KeyedTable(
        folder, _TRAFFIC_SCHEMA, upsert_strategy(*records.PARTITION_KEY, "minute_start")
    )


def consumer_status_table(folder: Folder) -> KeyedTable:
    """Return the table of each consumer's highest offset and stall status per partition."""
    return KeyedTable(folder, _CONSUMER_STATUS_SCHEMA, upsert_strategy(*ASSIGNMENT_KEY))


def reply_counter_table(folder: Folder) -> KeyedTable:
    """Return the table of store reply counts per minute and reply class."""
    return KeyedTable(
        folder, _REPLY_COUNTERS_SCHEMA, sum_strategy("minute_start", "metric")
    )


def monitor_traffic(
    log_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> None:
    """Update a :func:`traffic_table` from a stream of log records."""
    _upsert_totals(records.aggregate_partition_traffic(log_df), table, interval)


def monitor_consumers(
    commits_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> None:
    """Update a :func:`consumer_status_table` from a stream of offset commits."""
    _upsert_totals(commits.progress_status(commits_df), table, interval)


def monitor_replies(
    replies_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> None:
    """Update a :func:`reply_counter_table` from a stream of replies, deduplicating attempts.

    Each micro-batch commits its counts under a table version derived from its batch id, which
    makes replays idempotent. The table and its checkpoint must therefore be kept together.
    """
    seen_keys = SeenKeyStore(
        table.folder, build_schema(call_id=LONG, attempt=INT), rising="call_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_keys.admitting(batch_df, batch_id) as new_attempts_df:
            table.update(replies.count_metrics(new_attempts_df), version=batch_id + 1)

    run_stream(
        replies.extract_attempt_metrics(replies_df),
        process_batch,
        get_checkpoint_folder(table.folder),
        interval=interval,
    )


def _upsert_totals(
    totals_df: DataFrame, table: KeyedTable, interval: str | None
) -> None:
    run_stream(
        totals_df,
        lambda batch_df, _: table.update(batch_df),
        get_checkpoint_folder(table.folder),
        output_mode="update",
        interval=interval,
    )
