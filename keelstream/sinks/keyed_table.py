"""A keyed, merge-on-read Parquet table whose update cost is proportional to the changed data.

The table consists of a snapshot, bucketed by key hash, and the deltas written since. An update
writes only its own rows. A read merges the changed keys and passes all others through from the
snapshot. A bucket is compacted once its pending deltas are large relative to its size, a few
buckets at a time, so maintenance cost also stays proportional to the updates.

Nothing is overwritten or renamed: every write goes to a new folder and is committed through a
manifest. A failed write therefore loses no data, and readers are isolated from writers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelstream.folders import Draft, Folder, create_empty_df
from keelstream.functions.arrays import large_literal
from keelstream.operators.skew import get_shuffle_partitions
from keelstream.schemas import LONG, STRING, build_schema
from keelstream.session import estimate_size_bytes
from keelstream.sinks.manifests import NUM_SLOTS, Bucket, Delta, Manifest, ManifestLog

VERSION_COLUMN = "version"

_DATA, _MANIFESTS = "data", "manifests"


class ConcurrentUpdateError(RuntimeError):
    """Another writer modified a table while its new rows were being computed."""


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how updates are merged with existing rows.

    ``combine`` reduces rows from several versions, which carry a version column, independently for
    each value of ``keys``. If it is None, all rows are retained. ``overwrites`` means that a later
    row fully replaces the earlier rows for its key.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None
    overwrites: bool = False


def _make_per_key_combiner(keys: Sequence[str], agg_func: Callable[[str], Column]):
    def combine(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*keys, VERSION_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name in value_columns)
        )

    return combine


def upsert_strategy(*keys: str) -> MergeStrategy:
    """Return a strategy that keeps only the latest version of each key's row."""
    return MergeStrategy(
        keys,
        _make_per_key_combiner(keys, lambda name: F.max_by(name, VERSION_COLUMN)),
        overwrites=True,
    )


def sum_strategy(*keys: str) -> MergeStrategy:
    """Return a strategy for counters that sums each key's values across all versions."""
    return MergeStrategy(keys, _make_per_key_combiner(keys, F.sum))


def append_strategy(*keys: str) -> MergeStrategy:
    """Return an append-only strategy that retains all rows, allowing any number per key."""
    return MergeStrategy(keys, None)


@dataclass(frozen=True)
class TableLayout:
    """Size thresholds that control a table's file layout and query plans, but not its contents.

    A bucket is eligible for compaction when its pending deltas reach ``compaction_ratio`` of its
    size. Until then, every ``changes_per_merge`` deltas are merged into one folder. Deltas of up
    to ``small_bytes`` and lookups of up to ``small_keys`` keys are broadcast.
    """

    bucket_bytes: int = 512 << 20
    compaction_ratio: float = 0.25
    changes_per_merge: int = 32
    small_bytes: int = 16 << 20
    small_keys: int = 1_000_000


class KeyedTable:
    """A durable table stored in ``folder`` that merges updates according to ``strategy``."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        strategy: MergeStrategy,
        layout: TableLayout = TableLayout(),
    ):
        self.folder = folder
        self.schema = schema
        self._fold = strategy
        self._layout = layout
        self._data = folder / _DATA
        self._log = ManifestLog(folder / _MANIFESTS)
        self._own_update: Draft | None = None

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._log.latest().version

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``.

        The result is pinned to the current version and is not affected by later writes.
        """
        if only is not None:
            return self.covering(only).join(only, list(self._fold.keys), "left_semi")
        manifest = self._log.latest()
        return self._rows(manifest, manifest.buckets)

    def covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows for the keys in ``keys_df``, to be joined with it.

        A large table scans only the buckets of those keys and, if there are few keys, filters out
        the other rows before any shuffle. This pruning evaluates ``keys_df`` one extra time, so it
        should be cached or cheap to compute.
        """
        manifest = self._log.latest()
        if _total_size(manifest.buckets + manifest.changes) <= self._layout.small_bytes:
            return self._rows(manifest, manifest.buckets)
        key_count, slots = keys_df.agg(
            F.count("*"), F.collect_set(self._slot())
        ).first()
        slots = set(slots)
        buckets = [
            b for b in manifest.buckets if slots.intersection(range(b.first, b.end))
        ]
        return self._rows(
            manifest, buckets, keys_df if key_count <= self._layout.small_keys else None
        )

    def last_update(self) -> DataFrame:
        """Return the rows of the latest update written through this instance."""
        return self._scan([self._own_update.name])

    def update(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Apply ``updates_df`` atomically. Keys must be unique unless the table is append-only."""
        with self.updating(updates_df, version):
            pass

    @contextmanager
    def updating(
        self,
        updates_df: DataFrame,
        version: int | None = None,
        *,
        overwriting: int | None = None,
        clock: int | None = None,
    ) -> Iterator[None]:
        """Stage ``updates_df`` on entry and commit it if the block exits without an error.

        Concurrent writers are supported. A single writer can instead make its updates idempotent
        by numbering them with ``version``, starting at 1; an already committed version is ignored.
        It can also pass full replacement rows computed from version ``overwriting``, which fails
        if the table is no longer at that version.
        """
        draft = Draft(self._data)

        def append_delta(manifest: Manifest) -> Manifest | None:
            if overwriting is not None:
                self._require(manifest, overwriting)
            next_version = manifest.version + 1
            if version is not None and version != next_version:
                if version > next_version:
                    raise ValueError(
                        f"{self.folder} is at {next_version - 1} and cannot take {version}"
                    )
                return None
            delta = Delta(
                draft.name,
                next_version,
                size_bytes,
                self._fold.overwrites or overwriting is not None,
            )
            return replace(
                manifest.at(clock),
                version=next_version,
                changes=(*manifest.changes, delta),
            )

        with draft.discarded_on_error():
            draft.store(updates_df.to(self.schema))
            size_bytes = draft.size()
            yield
        self._own_update = draft
        if self._log.commit(append_delta):
            self._tidy()

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        with self.replacing(df, self.version()):
            pass

    @contextmanager
    def replacing(self, df: DataFrame, version: int) -> Iterator[None]:
        """Stage ``df`` on entry and commit it as the new snapshot if the block succeeds.

        Intended for a single writer. Fails if the table is no longer at ``version``.
        """

        def replace_snapshot(manifest: Manifest) -> Manifest:
            self._require(manifest, version)
            return replace(manifest, version=version + 1, buckets=buckets, changes=())

        # Size estimates for joins can be far too high, so cap by the number of shuffle partitions.
        size_bytes = min(
            estimate_size_bytes(df),
            get_shuffle_partitions(df) * self._layout.bucket_bytes,
        )
        draft = Draft(self._data)
        with draft.discarded_on_error():
            buckets = self._store(
                draft, df, self._split(Bucket(0, NUM_SLOTS), size_bytes, version + 1)
            )
            yield
        self._log.commit(replace_snapshot)

    def compact(self) -> None:
        """Compact every bucket that has pending deltas, so that reads do not need to merge."""
        manifest = self._log.latest()
        self._compact(
            manifest, [b for b in manifest.buckets if manifest.pending_bytes(b)]
        )

    def _visible(self, df: DataFrame, clock: int | None) -> DataFrame:
        """Return the merged rows that are visible to readers and retained by compaction."""
        return df

    def _require(self, manifest: Manifest, version: int) -> None:
        if manifest.version != version:
            raise ConcurrentUpdateError(
                f"{self.folder} is no longer at version {version}"
            )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self._fold.keys), F.lit(NUM_SLOTS)).cast("int")

    def _of_bucket(self, by_bucket: dict[Bucket, int]) -> Column:
        """Look up the value for each row's bucket, or null if it is not in ``by_bucket``."""
        by_slot = {
            slot: by_bucket[b] for b in by_bucket for slot in range(b.first, b.end)
        }
        return large_literal(
            [by_slot.get(slot) for slot in range(NUM_SLOTS)], "array<bigint>"
        )[self._slot()]

    def _with_keys_of(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Broadcast join on key hashes. A collision only sends an extra key through the merge."""
        key_hash = F.xxhash64(*self._fold.keys)
        hashes_df = F.broadcast(keys_df.select(key_hash.alias("_digest")))
        return df.join(hashes_df, key_hash == F.col("_digest"), how)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self._data}/{path}" for path in paths))

    def _changed(self, deltas: Sequence[Delta], buckets: Sequence[Bucket]) -> DataFrame:
        """Read the delta rows that belong to ``buckets`` and are not yet compacted into them."""
        reader = self.folder.spark.read.schema(
            build_schema(self.schema, version=LONG, write_id=STRING)
        )
        paths = [f"{self._data}/{delta.path}" for delta in deltas]
        version_by_write_id = {
            delta.path.partition("=")[2]: delta.version for delta in deltas
        }
        version = F.coalesce(
            VERSION_COLUMN,
            large_literal(version_by_write_id, "map<string, bigint>")[
                F.col("write_id")
            ],
        )
        df = reader.option("basePath", self._data.path).parquet(*paths)
        df = df.select(*self.schema.names, version.alias(VERSION_COLUMN))
        if buckets[0].end - buckets[0].first == NUM_SLOTS:
            return df.filter(F.col(VERSION_COLUMN) > buckets[0].version)
        return df.filter(
            F.col(VERSION_COLUMN) > self._of_bucket({b: b.version for b in buckets})
        )

    def _rows(
        self,
        manifest: Manifest,
        buckets: Sequence[Bucket],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of ``buckets``, optionally pruned to the keys in ``keys_df``."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df if keys_df is None else self._with_keys_of(df, keys_df, "left_semi")
            )

        result_df = filter_by_keys(
            self._scan([bucket.path for bucket in buckets if bucket.path])
        )
        min_version = min(
            (bucket.version for bucket in buckets), default=manifest.version
        )
        if deltas := [
            delta for delta in manifest.changes if delta.version > min_version
        ]:
            delta_df = filter_by_keys(self._changed(deltas, buckets))
            result_df = self._apply(result_df, _total_size(buckets), delta_df, deltas)
        return self._visible(result_df, manifest.clock)

    def _apply(
        self,
        snapshot_df: DataFrame,
        snapshot_bytes: int,
        delta_df: DataFrame,
        deltas: Sequence[Delta],
    ) -> DataFrame:
        def merge_deltas(base_df: DataFrame) -> DataFrame:
            versioned_df = base_df.withColumn(
                VERSION_COLUMN, F.lit(0).cast("long")
            ).union(delta_df)
            return self._fold.combine(versioned_df).to(self.schema)

        if self._fold.combine is None:
            return snapshot_df.union(delta_df.drop(VERSION_COLUMN))
        can_broadcast = _total_size(deltas) <= self._layout.small_bytes
        if len(deltas) == 1 and deltas[0].overwrites and not deltas[0].level:
            keys_df = delta_df.select(F.struct(*self._fold.keys).alias("_key"))
            join_condition = F.struct(*self._fold.keys) == F.col("_key")
            unchanged_df = snapshot_df.join(
                F.broadcast(keys_df) if can_broadcast else keys_df,
                join_condition,
                "left_anti",
            )
            return unchanged_df.union(delta_df.drop(VERSION_COLUMN))
        if not can_broadcast or snapshot_bytes <= _total_size(deltas):
            return merge_deltas(snapshot_df)
        unchanged_df = self._with_keys_of(snapshot_df, delta_df, "left_anti")
        return unchanged_df.union(
            merge_deltas(self._with_keys_of(snapshot_df, delta_df, "left_semi"))
        )

    def _split(self, bucket: Bucket, size_bytes: float, version: int) -> list[Bucket]:
        """Split a bucket holding ``size_bytes`` of data into buckets near the target size."""
        num_slots = bucket.end - bucket.first
        num_buckets = min(
            num_slots, max(1, math.ceil(size_bytes / self._layout.bucket_bytes))
        )
        boundaries = [
            bucket.first + num_slots * i // num_buckets for i in range(num_buckets + 1)
        ]
        return [
            Bucket(first, end, version=version) for first, end in pairwise(boundaries)
        ]

    def _store(
        self, draft: Draft, df: DataFrame, buckets: list[Bucket]
    ) -> tuple[Bucket, ...]:
        """Write ``df`` into ``buckets`` and return them with their paths and sizes set."""
        df = df.to(self.schema)
        if len(buckets) == 1:
            draft.store(df)
            return (buckets[0]._replace(path=draft.name, size=draft.size()),)
        bucketed_df = df.withColumn(
            "bucket", self._of_bucket({b: b.first for b in buckets})
        )
        bucketed_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self._fold.keys
        )
        draft.store(bucketed_df, ["bucket"])
        non_empty_ids = set(draft.numbers("bucket"))
        bytes_per_slot = draft.size() / sum(b.end - b.first for b in buckets)
        return tuple(
            b._replace(
                path=(
                    f"{draft.name}/bucket={b.first}"
                    if b.first in non_empty_ids
                    else None
                ),
                size=round(bytes_per_slot * (b.end - b.first)),
            )
            for b in buckets
        )

    def _tidy(self) -> None:
        """Compact buckets and merge deltas, doing work proportional to the latest updates."""
        layout = self._layout
        manifest = self._log.latest()
        mergeable_deltas = self._mergeable(manifest)
        if not mergeable_deltas and _total_size(manifest.changes) <= layout.small_bytes:
            return
        # Compact at twice the rate at which updates make buckets eligible.
        budget_bytes = (
            2
            * _total_size(mergeable_deltas or manifest.changes[-1:])
            / layout.compaction_ratio
        )
        buckets_to_compact = []
        for bucket in sorted(manifest.buckets, key=lambda bucket: bucket.version):
            needs_compaction = (
                manifest.pending_bytes(bucket) > layout.compaction_ratio * bucket.size
            )
            if needs_compaction and budget_bytes > 0:
                buckets_to_compact.append(bucket)
                budget_bytes -= bucket.size
        self._compact(manifest, buckets_to_compact)
        while deltas := self._mergeable(manifest := self._log.latest()):
            self._merge(manifest, deltas)

    def _mergeable(self, manifest: Manifest) -> list[Delta]:
        """Return the deltas of the lowest level that has reached the merge threshold."""
        for level in sorted({delta.level for delta in manifest.changes}):
            deltas = [delta for delta in manifest.changes if delta.level == level]
            if len(deltas) >= max(2, self._layout.changes_per_merge):
                return deltas
        return []

    def _merge(self, manifest: Manifest, deltas: Sequence[Delta]) -> None:
        def replace_deltas(latest: Manifest) -> Manifest | None:
            if not set(deltas) <= set(latest.changes):
                return None
            other_deltas = (delta for delta in latest.changes if delta not in deltas)
            return replace(latest, changes=(merged_delta, *other_deltas))

        draft = Draft(self._data)
        with draft.discarded_on_error():
            draft.store(self._changed(deltas, manifest.buckets).hint("rebalance"))
        version = max(delta.version for delta in deltas)
        merged_delta = Delta(
            draft.name, version, draft.size(), False, deltas[0].level + 1
        )
        if not self._log.commit(replace_deltas):
            draft.discard()

    def _compact(self, manifest: Manifest, old_buckets: Sequence[Bucket]) -> None:
        def replace_buckets(latest: Manifest) -> Manifest | None:
            if not set(old_buckets) <= set(latest.buckets):
                return None
            buckets = tuple(
                sorted({*latest.buckets, *written_buckets} - set(old_buckets))
            )
            min_version = min(bucket.version for bucket in buckets)
            pending_deltas = tuple(
                delta for delta in latest.changes if delta.version > min_version
            )
            return replace(latest, buckets=buckets, changes=pending_deltas)

        if not old_buckets:
            return
        sizes = {
            bucket: bucket.size + manifest.pending_bytes(bucket)
            for bucket in old_buckets
        }
        new_buckets = [
            new
            for old in old_buckets
            for new in self._split(old, sizes[old], manifest.version)
        ]
        draft = Draft(self._data)
        with draft.discarded_on_error():
            written_buckets = self._store(
                draft, self._rows(manifest, old_buckets), new_buckets
            )
        if not self._log.commit(replace_buckets):
            draft.discard()


def list_superseded_folders(table_folder: Folder) -> list[str]:
    """List the data folders that the latest manifest does not reference.

    Delete them only after in-flight reads and writes have finished.
    """
    data_folder = table_folder / _DATA
    manifest = ManifestLog(table_folder / _MANIFESTS).latest()
    if not manifest.number:
        return []
    referenced = {
        entry.path for entry in manifest.buckets + manifest.changes if entry.path
    }
    partly_referenced = {path.partition("/")[0] for path in referenced} - referenced
    paths = set(data_folder.names()) - partly_referenced
    paths |= {
        f"{name}/{child}"
        for name in partly_referenced
        for child in (data_folder / name).names()
    }
    return [(data_folder / path).path for path in sorted(paths - referenced)]


def _total_size(entries: Sequence[Bucket | Delta]) -> int:
    return sum(entry.size for entry in entries)
