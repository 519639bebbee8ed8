"""Order message topics, backed by a directory or by Kafka. Both stream (arrival_seq, received_at, value)."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    encode,
    lit,
    raise_error,
    shiftleft,
    when,
)

from cartwarden import files
from cartwarden.functions.times import to_utc_ntz
from cartwarden.operators.firsts import first_per_key
from cartwarden.schemas import MESSAGE_DDL
from cartwarden.sources.shop import get_messages_per_batch, stream_parquet
from cartwarden.sources.tables import AppendTable

_KAFKA_SCHEME = "kafka://"
# A Kafka message's sequence number packs the partition into these low bits and the offset into the higher bits.
_PARTITION_BITS = 16


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, commit: str | None = None) -> None:
        """Publish rows of (arrival_seq, order_id, value). Retries must reuse the same `commit` name."""

    def stream(self, total_order: bool = False) -> DataFrame:
        """Stream all messages, starting from the earliest.

        Sequence numbers always follow arrival order within an order ID. `total_order` requires this across all
        messages, and the stream fails if the topic cannot guarantee it.
        """


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at a `kafka://host:port/name` URL or a directory path."""
    if location.startswith(_KAFKA_SCHEME):
        servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, location)


class FolderTopic:
    """A file-based topic. Each batch is published atomically and must have higher sequence numbers than prior ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.messages = AppendTable(spark, path, f"{MESSAGE_DDL}, order_id string")

    def publish(self, messages_df: DataFrame, commit: str | None = None) -> None:
        """Publish messages, defaulting `received_at` to the current time if the column is missing."""
        defaults = {
            "received_at": to_utc_ntz(current_timestamp()),
            "order_id": lit(None).cast("string"),
        }
        missing_columns = (
            default.alias(name)
            for name, default in defaults.items()
            if name not in messages_df.columns
        )
        self.messages.append(messages_df.select("*", *missing_columns), commit)

    def stream(self, total_order: bool = False) -> DataFrame:
        """Stream the topic, creating its directory if needed so a consumer can start before the first publish."""
        if not files.exists(self.spark, self.messages.path):
            files.make_directory(self.spark, self.messages.path)
        return stream_parquet(self.spark, self.messages.path, MESSAGE_DDL)


class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    Kafka guarantees ordering only within a partition. Messages are keyed by order ID, so duplicates of an
    order share a partition and its first arrival is well defined. Across partitions, the sequence within a
    micro-batch follows offsets rather than timestamps, so only a single-partition topic has a total order.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages_df: DataFrame, commit: str | None = None) -> None:
        """Publish with at-least-once delivery. Kafka cannot detect a retried batch, so consumers see duplicates."""
        for records_df in to_kafka_records(messages_df):
            records_df.write.format("kafka").options(
                **self.options, topic=self.name
            ).save()

    def stream(self, total_order: bool = False) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": get_messages_per_batch(self.spark),
            # Parsing dominates the cost, so use all cores even for a single-partition topic.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load(), total_order
        )


def to_kafka_records(messages_df: DataFrame) -> list[DataFrame]:
    """Return two batches of Kafka records to send sequentially: the first message per order ID, then the duplicates.

    Tasks write in nondeterministic order, and only the first arrival of each ID matters.
    """
    first_df = first_per_key(messages_df, ["order_id"], "arrival_seq")
    duplicates_df = messages_df.join(
        first_df.select("arrival_seq"), "arrival_seq", "left_anti"
    )
    record_columns = encode("order_id", "UTF-8").alias("key"), encode(
        "value", "UTF-8"
    ).alias("value")
    return [first_df.select(*record_columns), duplicates_df.select(*record_columns)]


def from_kafka_records(records_df: DataFrame, total_order: bool = False) -> DataFrame:
    partition = col("partition")
    if total_order:
        error_message = "this job needs each user's messages in order of arrival, which takes a topic of one partition"
        partition = when(partition == 0, partition).otherwise(
            raise_error(error_message)
        )
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + partition).alias("arrival_seq"),
        to_utc_ntz(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("value"),
    )
