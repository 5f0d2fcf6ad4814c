"""Run a streaming query with a ``foreachBatch`` handler until it terminates or fails."""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from keelstream.folders import Folder
from keelstream.session import default_settings

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# The stateful jobs accept arbitrarily late data, so keep their state on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A plain rename is atomic on a mounted filesystem, and the default manager spawns several processes.
_FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class MarkerStream:
    """A stream with one marker per micro-batch, whose rows are loaded on demand by batch id."""

    markers: DataFrame
    rows_of: Callable[[int], DataFrame]


# Input type for jobs that do all their processing per micro-batch.
BatchStream = DataFrame | MarkerStream


def get_checkpoint_folder(output: Folder) -> Folder:
    """Return the hidden checkpoint folder in ``output``, for streams that key writes by batch id.

    A new checkpoint restarts batch ids from 0, so the checkpoint and output must stay together.
    """
    return output / "_checkpoint"


def run_stream(
    stream: BatchStream,
    handle_batch: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    *,
    output_mode: str = "append",
    interval: str | None = None,
    until_idle: bool = False,
) -> None:
    """Call ``handle_batch(batch_df, batch_id)`` for each micro-batch and wait for termination.

    Without an ``interval`` the query processes the available data and stops. Otherwise it triggers
    at that interval, indefinitely or ``until_idle``. An exception in ``handle_batch`` stops the
    query and is re-raised unwrapped, so that callers can catch it by type.
    """
    failures: list[Exception] = []
    is_marker_stream = isinstance(stream, MarkerStream)
    source_df = stream.markers if is_marker_stream else stream

    def handle_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle_batch(
                stream.rows_of(batch_id) if is_marker_stream else batch_df, batch_id
            )
        except Exception as error:
            failures.append(error)
            raise

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        source_df.writeStream.foreachBatch(handle_and_capture_errors)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    defaults = _ROCKSDB_STATE_CONF | (
        _FILESYSTEM_CHECKPOINT_CONF if checkpoint.scheme() == "file" else {}
    )
    # A streaming query keeps the session config that it was started with.
    with default_settings(source_df.sparkSession, defaults):
        query = writer.start()
    try:
        if interval and until_idle:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    except (StreamingQueryException, Py4JJavaError):
        if not failures:
            raise
    finally:
        query.stop()
    if failures:
        raise failures[0]
