"""Utilities for starting streaming queries and applying each micro-batch to a store exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordkin.sources import files
from wordkin.sources.store import Transaction, Store

DEFAULT_INTERVAL = "5 seconds"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval, the query processes all available data and stops.
    ``after_load`` is called after each batch is committed, and again if Spark replays the batch.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    after_load: Callable[[Store], None] | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def append(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory. Spark's file sink log excludes output from failed batches."""
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return self.start(
                stream_df.writeStream.format("parquet").option("path", path)
            )

    def load(
        self,
        stream_df: DataFrame,
        store: Store,
        process_batch: Callable[[DataFrame, Transaction], None],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and a store transaction.

        The batch ID is committed together with the tables, so replayed batches are detected and skipped.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                files.read_text(store.spark, f"{self.checkpoint}/metadata")
            )["id"]
            if not store.snapshot().has_applied(query_id, batch_id):
                with store.load(query_id, batch_id) as txn:
                    process_batch(batch_df, txn)
            if self.after_load:
                self.after_load(store)

        with _use_rocksdb_state_store(stream_df.sparkSession):
            return self.start(stream_df.writeStream.foreachBatch(process_batch_once))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    Post IDs stay in state indefinitely, and Spark's default provider would hold them all on the heap.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
