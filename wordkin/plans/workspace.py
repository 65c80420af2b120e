"""Temporary stores, topics and checkpoint locations for named queries."""

from pyspark.sql import DataFrame, SparkSession

from wordkin.sources.scratch import scratch_path
from wordkin.sources.store import Store
from wordkin.sources.topics import FolderTopic
from wordkin.streaming.runs import Run


def create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_path(spark, "store"))


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(scratch_path(spark, "topic"))


def create_available_now_run(spark: SparkSession) -> Run:
    return Run(scratch_path(spark, "progress"), interval=None)


def materialize_stream(stream: DataFrame) -> DataFrame:
    """Append all available stream data to a temporary table and read it back as a batch DataFrame."""
    spark = stream.sparkSession
    path = scratch_path(spark, "log")
    create_available_now_run(spark).append(stream, path).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)
