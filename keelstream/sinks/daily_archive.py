"""An archive partitioned by topic and day that deduplicates redelivered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.functions.times import to_utc_date
from keelstream.operators.records import PARTITION_KEY, deduplicate_records
from keelstream.operators.skew import repartition_with_salt
from keelstream.schemas import DATE, INT, LONG, STRING, TOPIC_RECORDS, build_schema
from keelstream.session import cached, default_settings
from keelstream.sinks.keyed_table import KeyedTable, append_strategy
from keelstream.sinks.named_folders import (
    decode_partition_values,
    to_storage_schema,
    encode_partition_values,
)

_RECORDS_SCHEMA = to_storage_schema(build_schema(TOPIC_RECORDS, day=DATE))
_RANGES_SCHEMA = build_schema(
    batch=LONG, topic=STRING, partition=INT, first=LONG, last=LONG
)
_RECORD_KEY_SCHEMA = build_schema(topic=STRING, partition=INT, offset=LONG)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class DailyArchive:
    """A single-writer archive stored under ``records``, partitioned by batch, topic and day.

    Deduplicating in streaming state would make that state grow with the archive. Instead, each
    batch persists its offset ranges and record keys (topic, partition, offset). A new batch is
    deduplicated only against batches with overlapping ranges, and usually there are none.
    """

    def __init__(self, folder: Folder):
        self._records = folder / "records"
        self._places = folder / "places"
        self._ranges = KeyedTable(
            folder / "ranges", _RANGES_SCHEMA, append_strategy(*PARTITION_KEY)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Archive a micro-batch's new records. Batch ids start at 0; retries are idempotent."""
        batch_dir = f"batch={batch_id}"
        with cached(deduplicate_records(batch_df)) as records_df:
            ranges_df = records_df.groupBy(*PARTITION_KEY).agg(
                F.min("offset").alias("first"), F.max("offset").alias("last")
            )
            self._ranges.update(
                ranges_df.withColumn("batch", F.lit(batch_id)), version=batch_id + 1
            )
            self._places.add_once(
                batch_dir, records_df.select(*_RECORD_KEY_SCHEMA.names)
            )

            archived_keys_df = self._places.read(
                _RECORD_KEY_SCHEMA, self._overlapped_by(batch_id)
            )
            new_df = records_df.join(
                archived_keys_df, _RECORD_KEY_SCHEMA.names, "left_anti"
            )
            encoded_df = encode_partition_values(
                repartition_with_salt(new_df, ["topic"], like=records_df), "topic"
            )
            output_df = encoded_df.withColumn("day", to_utc_date(F.col("timestamp")))
            self._records.add_once(batch_dir, output_df, ["topic", "day"])

    def read(self) -> DataFrame:
        """Read all archived records, including the ``day`` partition column."""
        spark = self._records.spark
        # Cap listing parallelism; by default Spark would launch one task per topic folder.
        with default_settings(
            spark,
            {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
        ):
            return decode_partition_values(self._records.read(_RECORDS_SCHEMA), "topic")

    def _overlapped_by(self, batch_id: int) -> list[str]:
        """Return the folder names of earlier batches whose offset ranges overlap this batch's."""
        new_ranges_df = self._ranges.last_update().select(
            *PARTITION_KEY,
            F.col("first").alias("new_first"),
            F.col("last").alias("new_last"),
        )
        overlapping_df = (
            self._ranges.covering(new_ranges_df)
            .filter(F.col("batch") < batch_id)
            .join(new_ranges_df, PARTITION_KEY)
            .filter(
                (F.col("first") <= F.col("new_last"))
                & (F.col("new_first") <= F.col("last"))
            )
        )
        return [
            f"batch={row.batch}"
            for row in overlapping_df.select("batch").distinct().collect()
        ]
