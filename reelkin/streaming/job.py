"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelkin.session import session_options
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize

# Late rows are never dropped, so state does not expire and must be stored on disk, not the heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger_options,
    ) -> StreamingQuery:
        """Start or resume the query. State partitions and table shards are fixed on first start."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        options = dict(_STATE_OPTIONS)
        if state_partitions:
            options["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_options(self.spark, options):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A job that writes version ``n`` of a keyed table for micro-batch ``n``.

    On restart, Spark replays the uncommitted batch, which overwrites the same version.
    """

    table_name: str
    schema: str
    key: tuple[str, ...]
    shard_by: tuple[str, ...] = ("user_id",)
    period: str = "0"
    # Whether merge() reads a batch more than once, in which case it is materialized first.
    rereads_batch: bool = True

    @property
    def table(self) -> KeyedTable:
        table_dir = f"{self.folder}/{self.table_name}"
        return KeyedTable(
            self.spark, table_dir, self.schema, self.key, self.shard_by, self.period
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only updated rows."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch of changes to the rows to merge."""
        return batch_df

    def merge(self, batch_df: DataFrame, version: int) -> None:
        """Write the table version for one reduced micro-batch."""
        self.table.upsert(version, batch_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            reduced_df = self.condense(batch_df)
            self.merge(
                materialize(reduced_df) if self.rereads_batch else reduced_df, batch_id
            )

        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def result(self) -> DataFrame:
        return self.table.read()
