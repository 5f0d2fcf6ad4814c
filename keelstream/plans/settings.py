"""Reference timestamps, topic names and consumer setup shared by the plans."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.functions.times import parse_utc
from keelstream.schemas import DEVICE_HISTORY
from keelstream.sinks.device_store import DeviceStore
from keelstream.sinks.keyed_table import KeyedTable, upsert_strategy
from keelstream.sinks.offset_store import OffsetStore
from keelstream.sources.replay import BacklogReplay
from keelstream.sources.tables import load
from keelstream.streaming.consumer import ContinuityError

log = logging.getLogger(__name__)

# Plans run as of a fixed time so that their results are reproducible.
NOW = parse_utc("2024-02-01")
MONTH_START = parse_utc("2024-01-01")
HISTORY_SNAPSHOT_AT = parse_utc("2024-01-10")

STATUSES_TOPIC = "statuses"
INSTALLS_TOPIC = "installs"


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the records of one topic from the ``topic_records`` table."""
    return load(spark, data_dir, "topic_records").filter(F.col("topic") == topic)


def get_offset_store(run_folder: Folder) -> OffsetStore:
    """Return the offset store shared by a run's consumers."""
    return OffsetStore(run_folder / "offsets")


def seed_offset_store(run_folder: Folder, data_dir: str) -> OffsetStore:
    """Seed a run's offset store from the ``saved_offsets`` table."""
    store = get_offset_store(run_folder)
    store.replace(load(run_folder.spark, data_dir, "saved_offsets"))
    return store


def seed_device_store(run_folder: Folder, data_dir: str) -> DeviceStore:
    """Seed a run's device store from the ``device_history`` table."""
    store = DeviceStore(run_folder / "devices")
    store.replace(load(run_folder.spark, data_dir, "device_history"))
    return store


def build_device_table(run_folder: Folder, data_dir: str) -> KeyedTable:
    """Load ``device_history`` into a keyed table for streaming device lookups."""
    table = KeyedTable(
        run_folder / "devices", DEVICE_HISTORY, upsert_strategy("store_key")
    )
    table.replace(load(run_folder.spark, data_dir, "device_history"))
    return table


def build_consumer_options(
    run_folder: Folder, group_id: str, *topics: str
) -> dict[str, object]:
    """Build options for a consumer that drains its backlog and keeps state in ``run_folder``."""
    return {
        "kafka.group.id": group_id,
        "topics": ",".join(topics),
        "offsetsPath": get_offset_store(run_folder).folder,
        "checkpointLocation": run_folder / "checkpoints" / group_id,
        "availableNow": True,
    }


def run_until_broken_batch(job: Callable[[], None]) -> int | None:
    """Run a consumer job; on an offset continuity error, log it and return the batch number."""
    try:
        job()
    except ContinuityError as error:
        log.error("%s", error)
        return error.batch_no
    return None


def build_ordered_backlog(
    df: DataFrame, order_col: str, run_folder: Folder
) -> BacklogReplay:
    """Replay ``df`` as a stream split by size, with the earlier half by ``order_col`` first."""
    return BacklogReplay(df, order_col, run_folder / "arrivals")
