"""A message archive for object stores, where only single-file writes are atomic."""

from pyspark.sql import DataFrame

from keelstream.folders import Draft, Folder
from keelstream.schemas import ARCHIVED_RECORDS


class ObjectArchive:
    """Stores one stream's batches as Parquet files, publishing each with a single manifest entry.

    It never renames folders or cleans up. Orphaned files from a crashed writer remain in place and
    are never read.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        """Write and publish a micro-batch, unless it is already published."""
        partition = f"batch={batch_id}"
        if not self.folder.has(partition):
            draft = self.folder.draft(partition)
            self.upload(messages_df, draft, batch_id)
            self.folder.publish(partition, draft)

    def upload(self, messages_df: DataFrame, draft: Draft, batch_id: int) -> None:
        """Write a batch's data files to ``draft``."""
        draft.store(messages_df)

    def read(self) -> DataFrame:
        """Return the (topic, value) rows of all published batches."""
        return self.folder.read(ARCHIVED_RECORDS)
