"""Start checkpointed streaming queries and upsert their results into tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starstreak.filesystem import escape_glob
from starstreak.scratch import scratch_scope
from starstreak.session import session_settings
from starstreak.shipping import ship_package
from starstreak.sinks.parquet import PartitionedTable

# Data may arrive arbitrarily late, so there is no watermark to expire state. RocksDB keeps the
# state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    return spark.readStream.schema(schema).parquet(escape_glob(folder))


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query from its checkpoint.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    the data that has arrived since the last run and terminates.
    """
    ship_package(spark)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `write_batch` at least once with each micro-batch of new or updated rows and its ID."""
    writer = updates.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(write_batch)
    )
    return start_stream(updates.sparkSession, writer, checkpoint, interval)


class LiveTable:
    """A materialized table that is updated by a streaming query.

    The running totals live in the stream's state and each micro-batch upserts the changed rows,
    so replaying a batch after a failure is idempotent.
    """

    name: str
    schema: str
    keys: Sequence[str]
    buckets: int | None = 1

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        location = f"{folder}/{self.name}"
        self._table = PartitionedTable(
            spark, location, self.schema, self.keys, self.buckets
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table.read()

    def _follow(self, updates: DataFrame, interval: str | None) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoints/{self.name}"
        upsert = self._table.upsert
        return for_each_batch(
            updates, lambda batch, _: upsert(batch), checkpoint, interval
        )
