"""A keyed store holding each device's apps, expiry time and Bloom filter."""

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keelstream.folders import Folder
from keelstream.functions.arrays import distinct_values
from keelstream.functions.bloom import FILTER_TYPE
from keelstream.operators.filters import new_filter
from keelstream.schemas import DEVICE_HISTORY, TIMESTAMP, LONG, build_schema
from keelstream.sinks.keyed_table import (
    VERSION_COLUMN,
    MergeStrategy,
    KeyedTable,
    TableLayout,
)

DEVICE_STORE_SCHEMA = build_schema(DEVICE_HISTORY, filter=FILTER_TYPE)

# An update also records the store's clock and whether it overwrites the key's entire state.
_UPDATE_SCHEMA = build_schema(DEVICE_STORE_SCHEMA, clock=LONG, whole=BooleanType())


class DeviceStore(KeyedTable):
    """A device table with idempotent updates, which only add apps and extend a key's expiry.

    Input rows are (store_key, apps, expires_at), and the store builds their Bloom filters. A row
    whose apps are unchanged can include its existing ``filter`` to avoid rebuilding it.

    Writers advance the store's clock. A key that has expired as of that clock is hidden from
    readers, reset by its next update, and dropped when its bucket is rewritten.
    """

    def __init__(self, folder: Folder, layout: TableLayout = TableLayout()):
        super().__init__(
            folder,
            _UPDATE_SCHEMA,
            MergeStrategy(["store_key"], _merge_versions),
            layout,
        )

    def advance_clock(self, now: datetime) -> None:
        """Advance the clock to ``now``, hiding expired keys without writing any rows."""
        self._log.commit(lambda manifest: manifest.at(TIMESTAMP.toInternal(now)))

    def update(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        now: datetime | None = None,
    ) -> None:
        """Merge apps and expiry times as of ``now``, which defaults to the store's clock."""
        clock = self._log.latest().at(TIMESTAMP.toInternal(now)).clock
        updates_df = changes_df.withColumn("clock", F.lit(clock).cast("long"))
        with self.updating(updates_df, version, clock=clock):
            pass

    def overwriting(
        self, df: DataFrame, version: int, now: datetime
    ) -> AbstractContextManager[None]:
        """Like :meth:`replacing`, but overwrite only the keys in ``df``, as of ``now``."""
        overwrite_df = _to_stored_format(df.to(DEVICE_STORE_SCHEMA)).withColumn(
            "whole", F.lit(True)
        )
        return self.updating(
            overwrite_df, overwriting=version, clock=TIMESTAMP.toInternal(now)
        )

    def replacing(self, df: DataFrame, version: int) -> AbstractContextManager[None]:
        """See :meth:`KeyedTable.replacing`."""
        return super().replacing(_to_stored_format(df.to(DEVICE_STORE_SCHEMA)), version)

    def _visible(self, df: DataFrame, clock: int | None) -> DataFrame:
        if clock is not None:
            df = df.filter(F.coalesce(F.unix_micros("expires_at") > clock, F.lit(True)))
        return df.select(*DEVICE_STORE_SCHEMA.names)


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge each key's rows in version order.

    A key has at most one row per version since its bucket was last written.
    """

    def apply_update(state: Column, row: Column) -> Column:
        should_reset = row["whole"] | (
            F.unix_micros(state["expires_at"]) <= row["clock"]
        )
        merged = (
            row.withField("apps", F.array_union(state["apps"], row["apps"]))
            .withField("expires_at", F.greatest(state["expires_at"], row["expires_at"]))
            .withField("filter", F.lit(None).cast(FILTER_TYPE))
        )
        return F.when(should_reset, row).otherwise(merged)

    rows = F.col("rows")
    grouped_df = versions.groupBy("store_key").agg(
        F.sort_array(
            F.collect_list(F.struct(VERSION_COLUMN, *_UPDATE_SCHEMA.names[1:]))
        ).alias("rows")
    )
    state = F.aggregate(F.slice(rows, 2, F.size(rows)), rows[0], apply_update)
    return _to_stored_format(grouped_df.select("store_key", F.inline(F.array(state))))


def _to_stored_format(devices_df: DataFrame) -> DataFrame:
    """Deduplicate each key's apps and build its Bloom filter if missing."""
    apps = distinct_values(F.col("apps"))
    return devices_df.withColumns(
        {"apps": apps, "filter": F.coalesce("filter", new_filter())}
    )
