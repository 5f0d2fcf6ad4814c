"""Cluster utilities for corpus jobs: intermediate tables, shared file access and worker setup."""

import ctypes
import math

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from keelstream.folders import Draft
from keelstream.session import new_run_folder, ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class Workspace:
    """One run's working tables, below ``spark.checkpoint.dir``.

    A saved table cuts the lineage: it outlives any executor and is never computed twice.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.folder = new_run_folder(spark, job)
        self._tables: dict[DataFrame, Draft] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new table and return a DataFrame that reads from it."""
        draft = Draft(self.folder / name)
        table = draft.write(df)
        self._tables[table] = draft
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).discard()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    """Return the number of tasks needed for ``total_size``, at least the default parallelism."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size, unless already set.

    A default batch of 10,000 documents is held in several off-heap copies, in the JVM and in
    Python, where executor memory is most limited.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file on shared storage for writing, from inside a task."""
    filesystem, path = _locate(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads, from inside a task."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)
