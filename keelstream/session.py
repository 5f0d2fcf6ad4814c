"""Spark session setup and the shared working folder for jobs."""

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keelstream.folders import Folder
from keelstream.options import OptionError, Options

log = logging.getLogger(__name__)

_session_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        # Capturing a Python call site for every column would add overhead to each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_session_options(spark: SparkSession) -> Options:
    """Return the job options passed to Spark as ``--conf spark.keelstream.NAME=VALUE``."""
    return Options(spark.conf.getAll).under("spark.keelstream.")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The library's home below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise OptionError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelstream-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / "keelstream"


def new_run_folder(spark: SparkSession, name: str) -> Folder:
    """Return a unique output folder for one run, under the shared folder."""
    folder = get_shared_folder(spark) / "runs" / f"{name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes to %s", name, folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with _session_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = new_run_folder(spark, "package")
        zip_path = folder / f"{folder.name}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _contexts_with_package.add(spark.sparkContext)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which can be far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    Holds a lock so that one thread cannot unset another's settings, so keep the block short.
    """
    with _session_lock:
        applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit, even if an action fails."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
