"""A log of numbered manifests that tracks which files make up a keyed table.

Each manifest describes the whole table. Commits use optimistic concurrency: a writer claims the
next manifest number, and only one writer can succeed. The storage layer only needs to support
atomic file creation.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from keelstream.folders import Folder

# Each key is hashed to one of this many slots. A bucket is a range of slots.
NUM_SLOTS = 4096


class Bucket(NamedTuple):
    """The rows in slots [``first``, ``end``) as of ``version``. ``path`` is None if it is empty."""

    first: int
    end: int
    path: str | None = None
    version: int = 0
    size: int = 0


class Delta(NamedTuple):
    """The rows of one update or, above ``level`` 0, of several merged updates up to ``version``."""

    path: str
    version: int
    size: int
    overwrites: bool
    level: int = 0


@dataclass(frozen=True)
class Manifest:
    """The state of a table after ``version`` writes.

    ``clock`` is the latest timestamp supplied by any write, in microseconds.
    """

    number: int = 0
    version: int = 0
    clock: int | None = None
    buckets: tuple[Bucket, ...] = (Bucket(0, NUM_SLOTS),)
    changes: tuple[Delta, ...] = ()

    def pending_bytes(self, bucket: Bucket) -> float:
        """Estimate the bucket's share of the delta bytes not yet compacted into it."""
        delta_bytes = sum(
            delta.size for delta in self.changes if delta.version > bucket.version
        )
        return delta_bytes * (bucket.end - bucket.first) / NUM_SLOTS

    def at(self, clock: int | None) -> "Manifest":
        """Return a copy with its clock advanced to ``clock``. The clock never moves backward."""
        timestamps = [ts for ts in (self.clock, clock) if ts is not None]
        return replace(self, clock=max(timestamps, default=None))


class ManifestLog:
    """The manifests in a folder, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest, using exponential search for O(log n) existence checks."""
        manifest = self._known
        number, step = manifest.number, 1
        while self._file(number + step).exists():
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._file(number + step).exists():
                number += step
        if number > manifest.number:
            fields = json.loads(self._file(number).read_bytes())
            fields["buckets"] = tuple(Bucket(*entry) for entry in fields["buckets"])
            fields["changes"] = tuple(Delta(*entry) for entry in fields["changes"])
            self._known = manifest = Manifest(**fields)
        return manifest

    def commit(self, update_func: Callable[[Manifest], Manifest | None]) -> bool:
        """Apply ``update_func`` to the latest manifest and append the result, retrying on conflict.

        Returns False if ``update_func`` aborts the commit by returning None.
        """
        while updated := update_func(current := self.latest()):
            updated = replace(updated, number=current.number + 1)
            if self._file(updated.number).claim(json.dumps(asdict(updated)).encode()):
                self._known = updated
                return True
        return False

    def _file(self, number: int) -> Folder:
        return self._folder / f"{number:012}.json"
