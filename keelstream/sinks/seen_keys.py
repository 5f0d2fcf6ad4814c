"""Stream deduplication backed by a table of processed keys instead of streaming state.

A stream that must not drop late rows can never evict a key. In the state store, every key would
stay on the executors' disks and be reloaded whenever an executor is lost. Here the keys are kept
in shared Parquet files, and a micro-batch reads only the files that may contain its own keys.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelstream.folders import Folder
from keelstream.schemas import LONG, build_schema
from keelstream.session import cached
from keelstream.sinks.keyed_table import KeyedTable, TableLayout, append_strategy

_BATCH, _STRETCH = "first_batch", "stretch"
_KEY_RANGE_BITS = 16


class SeenKeyStore:
    """Tracks the keys processed by the single stream writing ``output``, in a hidden subfolder.

    The columns in ``key_schema`` must be non-null, and rows with equal keys must be identical.
    ``rising`` names an integer key column that tends to increase over time. If it is set, keys are
    bucketed by ranges of that column, so a batch reads only the ranges it touches, regardless of
    the stream's age. This is only an optimization and never affects the result.
    """

    def __init__(
        self,
        output: Folder,
        key_schema: StructType,
        rising: str | None = None,
        layout: TableLayout = TableLayout(),
    ):
        self._keys = key_schema.names
        self._rising = rising
        self._filed_by = [_STRETCH] if rising else key_schema.names
        extra_fields = {_BATCH: LONG, _STRETCH: LONG} if rising else {_BATCH: LONG}
        schema = build_schema(key_schema, **extra_fields)
        self._table = KeyedTable(
            output / "_seen", schema, append_strategy(*self._filed_by), layout
        )

    @contextmanager
    def admitting(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the distinct rows not seen in earlier batches, and record their keys on success.

        Batch ids start at 0. A replayed batch yields the same rows as it did the first time.
        """
        distinct_df = df.distinct()
        if self._rising:
            range_id = F.shiftright(F.col(self._rising).cast("long"), _KEY_RANGE_BITS)
            distinct_df = distinct_df.withColumn(_STRETCH, range_id)
        with cached(distinct_df):
            seen_df = self._near(distinct_df).filter(F.col(_BATCH) < batch_id)
            with cached(distinct_df.join(seen_df, self._keys, "left_anti")) as new_df:
                yield new_df.select(*df.columns)
                self._table.update(
                    new_df.withColumn(_BATCH, F.lit(batch_id)), version=batch_id + 1
                )

    def _near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the recorded keys that also appear in ``df``."""
        keys_df = df.select(*self._filed_by)
        if not self._rising:
            return self._table.covering(keys_df)
        min_value, max_value = df.agg(F.min(self._rising), F.max(self._rising)).first()
        return self._table.covering(keys_df.distinct()).filter(
            F.col(self._rising).between(min_value, max_value)
        )
