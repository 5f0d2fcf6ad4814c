"""Fault injection: fail a job at chosen points to verify that it recovers without data loss."""

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.folders import Draft, Folder
from keelstream.sinks.object_archive import ObjectArchive
from keelstream.streaming.consumer import Batch, Listener, BatchStage

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test recovery."""

    def __init__(self, message: str, loses_checkpoint: bool = False):
        super().__init__(message)
        self.loses_checkpoint = loses_checkpoint


@dataclass(frozen=True)
class Crash:
    """A one-time failure, triggered when a batch whose number satisfies ``is_due`` reaches ``stage``."""

    stage: BatchStage
    is_due: Callable[[int], bool]
    loses_checkpoint: bool = False

    @classmethod
    def at(cls, stage: BatchStage, batch_no: int) -> "Crash":
        """Create a crash in the given batch that leaves the checkpoint intact."""
        return cls(stage, lambda number: number == batch_no)

    @classmethod
    def losing_checkpoint_after(cls, batch_no: int) -> "Crash":
        """Create a crash that loses the checkpoint before any batch after ``batch_no`` is written."""
        return cls(
            BatchStage.RECEIVED, lambda number: number > batch_no, loses_checkpoint=True
        )


class FaultInjectingArchive(ObjectArchive):
    """An archive that fails in one micro-batch after staging about half of its rows."""

    def __init__(self, folder: Folder, failing_batch_id: int):
        super().__init__(folder)
        self._fatal_batch_id = failing_batch_id

    def upload(self, messages: DataFrame, draft: Draft, batch_id: int) -> None:
        """See :meth:`ObjectArchive.upload`."""
        if batch_id == self._fatal_batch_id:
            draft.store(messages.filter(F.monotonically_increasing_id() % 2 == 0))
            raise InjectedFailure(
                f"planned crash with micro-batch {batch_id} partly stored"
            )
        draft.store(messages)


def run_with_crashes(
    job: Callable[[Folder, Listener], None],
    crashes: list[Crash],
    checkpoint_root: Folder,
) -> None:
    """Run ``job(checkpoint, listener)`` to completion, restarting it after each injected failure."""
    pending = list(crashes)
    fresh_checkpoints = (checkpoint_root / str(index) for index in itertools.count())

    def inject_failure(stage: BatchStage, batch: Batch) -> None:
        for crash in pending:
            if crash.stage is stage and crash.is_due(batch.number):
                pending.remove(crash)
                message = f"planned crash with batch {batch.number} {stage.value}"
                raise InjectedFailure(message, crash.loses_checkpoint)

    checkpoint = next(fresh_checkpoints)
    while True:
        try:
            return job(checkpoint, inject_failure)
        except InjectedFailure as failure:
            log.info("restarting after a %s", failure)
            if failure.loses_checkpoint:
                checkpoint = next(fresh_checkpoints)
