"""Base classes for streaming jobs: output folders, checkpointing, and a changelog for publishing updated rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtide.operators.ranking import last_per_key
from reviewtide.session import settings
from reviewtide.sources.tables import Table

# Tables that are appended to on every batch are compacted once they exceed this many loads.
MAX_LOADS = 256

# Without watermarks, state grows unbounded, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A restartable streaming query that stores its checkpoint and output in one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark retries interrupted batches."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with `every` (e.g. '1 minute') as the trigger interval.

        The number of state partitions is fixed to the session's shuffle partition count on the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.commit)
            .trigger(**trigger)
        )
        with settings(self.spark, _STATE_STORE_CONF):
            return writer.start()


class Changelog:
    """A keyed table to which each micro-batch appends only its changed rows. Reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.table = Table(spark, path, f"{schema}, batch bigint")
        self._keys = keys

    def publish(self, batch_df: DataFrame, batch: int) -> None:
        if self.table.has_batch(batch):
            drain_batch(batch_df)
        else:
            self.table.append(batch_df.withColumn("batch", F.lit(batch)), batch)
            self.table.compact(self._latest, beyond=MAX_LOADS)

    def current(self) -> DataFrame:
        return self._latest(self.table.read()).drop("batch")

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self._keys, ["batch"])


class AggregateJob(StreamJob):
    """A streaming aggregation backed by Spark's state store. Publishes the updated groups after each batch."""

    output_mode = "update"
    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.published = Changelog(spark, f"{folder}/published", self.schema, self.keys)

    def commit(self, batch_df: DataFrame, batch: int) -> None:
        self.published.publish(batch_df, batch)

    def result(self) -> DataFrame:
        return self.published.current()


def drain_batch(batch_df: DataFrame) -> None:
    """Write a retried batch to the noop sink. A stateful query must still execute it for Spark to commit its state."""
    batch_df.write.format("noop").mode("append").save()
