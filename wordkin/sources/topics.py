"""Parquet- and Kafka-backed topics of unkeyed JSON messages. Both use a single string column, ``value``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wordkin.sources import files

KAFKA_ADDRESS = re.compile(r"kafka://(?P<servers>[^/]+)/(?P<name>.+)")
MESSAGE_SCHEMA = "value STRING"

# Limit the micro-batch size so that a backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 16 << 30
MAX_BATCH_MESSAGES = 50_000_000


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a single Parquet file, or the files arriving in a directory, as a streaming DataFrame."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Spark's file sink log provides exactly-once delivery."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        files.make_directory(spark, self.path)
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which is at-least-once: a restart may duplicate messages."""

    servers: str
    name: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return messages.writeStream.format("kafka").options(**options)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MAX_BATCH_MESSAGES,
        }
        return (
            spark.readStream.format("kafka")
            .options(**options)
            .load()
            .selectExpr("string(value) AS value")
        )


Topic = FolderTopic | KafkaTopic


def resolve_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` for any other address."""
    kafka_match = KAFKA_ADDRESS.fullmatch(address)
    return (
        KafkaTopic(**kafka_match.groupdict()) if kafka_match else FolderTopic(address)
    )
