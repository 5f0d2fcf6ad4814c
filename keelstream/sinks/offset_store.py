"""Durable storage for consumer group offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.operators.commits import is_put, compact_commits
from keelstream.operators.consumers import SUBSCRIPTION_KEY
from keelstream.options import Options
from keelstream.schemas import SAVED_OFFSETS
from keelstream.session import get_shared_folder
from keelstream.sinks.keyed_table import VERSION_COLUMN, MergeStrategy, KeyedTable


class OffsetStore(KeyedTable):
    """Stores the next offset to read per (group_id, topic, partition). Groups can share a store.

    An unreadable store raises an error. It is never treated as empty, since a consumer would then
    skip to the end of the log and lose the records in between.
    """

    def __init__(self, folder: Folder):
        strategy = MergeStrategy(
            SUBSCRIPTION_KEY,
            lambda df: compact_commits(df, VERSION_COLUMN).filter(is_put()),
        )
        super().__init__(folder, SAVED_OFFSETS, strategy)

    @classmethod
    def from_options(cls, spark: SparkSession, options: Options) -> "OffsetStore":
        """The store in the folder ``offsetsPath``, or else below ``spark.checkpoint.dir``."""
        path = options.get("offsetsPath")
        return cls(
            Folder(spark, path) if path else get_shared_folder(spark) / "offsets"
        )

    def get(self, group_id: str, topics: Sequence[str] | None = None) -> DataFrame:
        """Return a group's offsets, optionally filtered to ``topics``."""
        offsets_df = self.read().filter(F.col("group_id") == group_id)
        return (
            offsets_df
            if topics is None
            else offsets_df.filter(F.col("topic").isin(list(topics)))
        )

    def put(self, offsets_df: DataFrame) -> None:
        """Upsert the given offsets, leaving all other partitions unchanged."""
        self.update(offsets_df.select(*SAVED_OFFSETS.names))

    def reset(self, topics_df: DataFrame) -> None:
        """Delete the offsets of all partitions for each (group_id, topic)."""
        self.update(topics_df.select(*SUBSCRIPTION_KEY).distinct())

    def apply(self, commits_df: DataFrame) -> None:
        """Apply a log of puts and resets in ``commit_id`` order."""
        self.update(compact_commits(commits_df, "commit_id"))
