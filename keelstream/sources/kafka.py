"""A consumer source for live Kafka brokers. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keelstream.folders import Folder
from keelstream.operators.consumers import offsets_to_json
from keelstream.operators.records import PARTITION_KEY
from keelstream.options import Options
from keelstream.sources.log import Subscription

# Kafka's sentinel value for a partition's earliest offset.
EARLIEST = -2

PartitionEnd = tuple[str, int, int]
PartitionLister = Callable[
    [SparkSession, Mapping[str, str], Subscription], Iterable[PartitionEnd]
]


def broker_partitions(
    spark: SparkSession, client: Mapping[str, str], subscription: Subscription
) -> list[PartitionEnd]:
    """Fetch (topic, partition, end offset) from the brokers for each subscribed partition."""
    kafka = spark._jvm.org.apache.kafka
    properties = spark._jvm.java.util.Properties()
    for name, value in client.items():
        properties.setProperty(name, value)
    deserializer = kafka.common.serialization.ByteArrayDeserializer()
    consumer = kafka.clients.consumer.KafkaConsumer(
        properties, deserializer, deserializer
    )
    try:
        topic_metadata = consumer.listTopics()
        topics = subscription.topics or [
            topic for topic in topic_metadata if not topic.startswith("__")
        ]
        partitions = [
            kafka.common.TopicPartition(topic, partition_info.partition())
            for topic in topics
            for partition_info in topic_metadata.get(topic) or []
        ]
        end_offsets = consumer.endOffsets(partitions)
        return [(tp.topic(), tp.partition(), end_offsets[tp]) for tp in partitions]
    finally:
        consumer.close()


class KafkaLog:
    """A :class:`LogSource` for the brokers in the option ``kafka.bootstrap.servers``.

    All ``kafka.`` options go to the client, except for the group id: offsets are kept in the
    offset store and not on the brokers.
    """

    live = True

    def __init__(
        self,
        options: Mapping[str, Any],
        partition_lister: PartitionLister = broker_partitions,
    ):
        client_options = (
            Options(options).require("kafka.bootstrap.servers").under("kafka.")
        )
        self._client = {
            name.lower(): client_options[name]
            for name in client_options.without("group.id")
        }
        self._partitions = partition_lister

    def latest_offsets(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame:
        """See :meth:`LogSource.latest_offsets`."""
        end_offsets = self._partitions(spark, self._client, subscription)
        return spark.createDataFrame(
            end_offsets, "topic string, partition int, next_offset bigint"
        )

    def open(
        self, subscription: Subscription, offsets_df: DataFrame, scratch_folder: Folder
    ) -> DataFrame:
        """See :meth:`LogSource.open`."""
        reader = offsets_df.sparkSession.readStream.format("kafka")
        return reader.options(**self.reader_options(subscription, offsets_df)).load()

    def reader_options(
        self, subscription: Subscription, offsets_df: DataFrame
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source. The stream fails on data loss."""
        options = {f"kafka.{name}": value for name, value in self._client.items()}
        options["failOnDataLoss"] = "true"
        options["startingOffsets"] = self._starting_offsets(subscription, offsets_df)
        if subscription.topics is None:
            options["subscribePattern"] = ".*"
        else:
            options["subscribe"] = ",".join(subscription.topics)
        if subscription.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(subscription.max_offsets_per_trigger)
        return options

    def _starting_offsets(
        self, subscription: Subscription, offsets_df: DataFrame
    ) -> str:
        """Build the ``startingOffsets`` option.

        Spark requires all partitions to be listed if any is, so missing ones default to earliest.
        """
        if offsets_df.isEmpty():
            return subscription.cold_start
        partitions_df = self.latest_offsets(
            offsets_df.sparkSession, subscription
        ).select(*PARTITION_KEY)
        all_offsets_df = offsets_df.join(partitions_df, PARTITION_KEY, "full").fillna(
            {"next_offset": EARLIEST}
        )
        return offsets_to_json(all_offsets_df).first().starting_offsets
