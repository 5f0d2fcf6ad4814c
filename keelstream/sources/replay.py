"""Replay a table as a stream, for backfills, dry runs and tests of streaming jobs.

The table is first written out partitioned by batch, in one pass, so that no batch has to scan the
others. If the folder already contains that copy, it is reused, which allows a job to restart.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.streaming.runner import MarkerStream

BATCH_BYTES_SETTING = "spark.keelstream.replay.batchBytes"

_BYTES_PER_CORE = 64 << 20
_BATCH_COLUMN = "replay_batch"
# Small row groups let a batch be split across many tasks, even if it is stored in a single file.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(4 << 20)}


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target size of micro-batches with flexible boundaries (default: one task per core)."""
    default = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def _write_batch_folders(
    rows: DataFrame, batch: Column, folder: Folder
) -> dict[int, Folder]:
    """Write ``rows`` once, partitioned by batch, and return the non-empty folders in batch order."""
    if not folder.has("rows"):
        folder.add_once(
            "rows",
            rows.withColumn(_BATCH_COLUMN, batch),
            [_BATCH_COLUMN],
            _SPLITTABLE_PARQUET_OPTIONS,
        )
    [data_dir] = folder.published(["rows"])
    return {
        batch_no: data_dir / f"{_BATCH_COLUMN}={batch_no}"
        for batch_no in data_dir.numbers(_BATCH_COLUMN)
    }


class BatchReplay:
    """Replays ``rows`` as one micro-batch per value of ``batch``, in ascending order.

    With ``join_up_to``, consecutive batches totalling at most that many bytes are coalesced. The
    stream reads one small marker file per micro-batch, regardless of the number of data files.
    """

    def __init__(
        self, rows: DataFrame, batch: Column, folder: Folder, join_up_to: int = 0
    ):
        self._schema = rows.schema
        self._markers = folder / "markers"
        folders_by_batch = _write_batch_folders(rows, batch, folder)
        self.batch_numbers = list(folders_by_batch)
        batch_folders = list(folders_by_batch.values())
        midpoint = math.ceil(len(folders_by_batch) / 2)
        self._turns = _coalesce_batches(batch_folders[:midpoint], join_up_to)
        self._midway = len(self._turns)
        self._turns += _coalesce_batches(batch_folders[midpoint:], join_up_to)

    def deliver(self, num_batches: int | None = None) -> MarkerStream:
        """Publish the first ``num_batches`` micro-batches (default: all) and return the stream."""
        self._markers.create()
        for batch_id, batch_folders in enumerate(self._turns[:num_batches]):
            (self._markers / str(batch_id)).claim(
                "\n".join(map(str, batch_folders)).encode()
            )
        reader = self._markers.spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return MarkerStream(reader.text(self._markers.path), self._rows_of)

    def in_two_parts(self) -> Iterator[MarkerStream]:
        """Yield the stream with half of the batches published, then with all of them.

        Running a job on each in turn makes it stop midway and restart from its checkpoint.
        """
        yield self.deliver(self._midway)
        yield self.deliver()

    def _rows_of(self, batch_id: int) -> DataFrame:
        paths = (self._markers / str(batch_id)).read_bytes().decode().splitlines()
        reader = self._markers.spark.read.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(*paths)


def _coalesce_batches(
    batch_folders: list[Folder], max_bytes: int
) -> list[list[Folder]]:
    micro_batches: list[list[Folder]] = []
    remaining_bytes = 0
    for batch_folder in batch_folders:
        size = batch_folder.size() if max_bytes else 1
        if size > remaining_bytes:
            micro_batches.append([])
            remaining_bytes = max_bytes
        micro_batches[-1].append(batch_folder)
        remaining_bytes -= size
    return micro_batches


class BacklogReplay:
    """Replays ``rows`` for stateful jobs, in micro-batches of about :func:`get_target_batch_bytes`.

    The rows are split into two halves at the median of a time or batch column. Row order within
    each half is not guaranteed.
    """

    def __init__(self, rows: DataFrame, split_column: str, folder: Folder):
        split_key = F.col(split_column).cast("long")
        median = rows.select(split_key.alias("position")).approxQuantile(
            "position", [0.5], 0.01
        )
        _write_batch_folders(
            rows, (split_key > next(iter(median), 0)).cast("int"), folder
        )
        self._schema = rows.schema
        [self._copy] = folder.published(["rows"])
        (self._copy / f"{_BATCH_COLUMN}=0").create()

    def deliver(self, partition_glob: str = "*") -> DataFrame:
        """Return a stream of the halves whose partition value matches ``partition_glob``."""
        spark = self._copy.spark
        limits = {
            "maxBytesPerTrigger": get_target_batch_bytes(spark),
            "maxFileAge": "36500d",
        }
        reader = spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **limits
        )
        return reader.parquet(f"{self._copy}/{_BATCH_COLUMN}={partition_glob}")

    def in_two_parts(self) -> Iterator[DataFrame]:
        """Yield a stream of the first half, then a stream of both halves."""
        yield self.deliver("[0]")
        yield self.deliver()
