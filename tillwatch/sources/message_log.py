"""Logs of keyed JSON messages, backed by a folder or a Kafka topic.

Both backends use the ``schemas.MESSAGES`` schema: ``seq`` is a message's position in the log,
``appended_at`` is its arrival time, and ``msg_key`` and ``payload`` are the published key and value.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources import schemas, storage
from tillwatch.sources.batches import append_batch_if_absent

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16


class MessageLog(Protocol):
    """Message log interface. If ``max_messages_per_batch`` is set, jobs process a backlog in batches of that size."""

    max_messages_per_batch: int | None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the log as a batch DataFrame."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append one batch of messages."""

    def next_seq(self, spark: SparkSession) -> int:
        """Return the first ``seq`` that a producer should assign to new messages."""


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by Parquet files. Publishing is idempotent per batch name.

    A stream reads all pending files at once, because messages are unordered across the files of a published batch.
    """

    location: str
    max_messages_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, separator, name = self.location.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(
            self.location, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        append_batch_if_absent(
            messages.select(*schemas.MESSAGES.names), self.location, batch_name
        )

    def next_seq(self, spark: SparkSession) -> int:
        max_seq = (
            self.read(spark).agg(F.max("seq")).first()[0]
            if storage.exists(spark, self.location)
            else None
        )
        return 0 if max_seq is None else max_seq + 1


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's Kafka connector, whose writes are at-least-once."""

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if self.max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch)
        return from_kafka_records(
            reader.load(subscribe=self.topic, startingOffsets=self.starting_offsets)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka_records(reader.load(subscribe=self.topic))

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save(topic=self.topic)

    def next_seq(self, spark: SparkSession) -> int:
        """Return 0 as a placeholder, since the broker assigns offsets."""
        return 0


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. ``seq`` is unique in the topic and increases within each key."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "seq"
        ),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def open_log(location: str, max_messages_per_batch: int | None = None) -> MessageLog:
    """Return a ``KafkaLog`` for ``kafka://<servers>/<topic>[?latest]``, or a ``FolderLog`` for any other location."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderLog(location, max_messages_per_batch)
    address, _, starting_offsets = location.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, topic = address.partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<servers>/<topic>, got {location}")
    return KafkaLog(
        servers, topic, starting_offsets or "earliest", max_messages_per_batch
    )
