"""Base class for all streaming jobs."""

from __future__ import annotations

import threading
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from equisift.sources.partitioned import KeyedTable
from equisift.sources.schemas import create_empty_df

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()

# Late bars and edits are never dropped, so use RocksDB to let state grow beyond the heap.
_STATE_STORE_DEFAULTS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A table at `<location>/table` that a streaming query updates in micro-batches.

    Offsets and state are stored in `<location>/checkpoint`. On restart, Spark replays the
    uncommitted batch with the same rows and state. The upserts are idempotent, so nothing is lost
    or double-counted.

    No watermarks are used: corrections are applied however late they arrive.
    """

    source: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    rows_per_core: ClassVar[int] = 100_000

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.table = KeyedTable(spark, f"{location}/table", self.keys)

    def size_state(self, n_rows: int) -> int:
        """Return a suitable number of state partitions for a stream of about `n_rows` rows."""
        n_cores = self.spark.sparkContext.defaultParallelism
        partitions_for_parallelism = min(n_cores, 1 + n_rows // self.rows_per_core)
        partitions_for_size = min(n_rows // (50 * self.rows_per_core), 20 * n_cores)
        return max(partitions_for_parallelism, partitions_for_size)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformation. Each output batch contains the changed rows."""
        return stream

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of `changes` into the table."""
        self.table.upsert(batch_df)

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        With a trigger `interval` such as `1 minute`, the query keeps running. Otherwise it
        processes the available data and stops.

        Each state partition adds a task and several files to every micro-batch, and Spark never
        coalesces them. The partition count is fixed at the first start and defaults to
        `spark.sql.shuffle.partitions`.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with _QUERY_START_LOCK:
            for name, value in _STATE_STORE_DEFAULTS.items():
                conf_key = f"spark.sql.streaming.stateStore.{name}"
                self.spark.conf.set(conf_key, self.spark.conf.get(conf_key, value))
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
        if not self.table.exists():
            self.apply(create_empty_df(self.spark, self.changes(stream).schema))
        return self.table.read()
