"""Shared file source, checkpointing and commit logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailrec.runtime import cached, configured
from retailrec.sources import csv_files, filesystem, schemas
from retailrec.sources.inputs import resolve_input_path, read_input
from retailrec.sources.versioned import VersionedTable
from retailrec.sources.warehouse import Table

BYTES_PER_TRIGGER = 64 * 2**30
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on start and must not inherit another's state store provider.
_QUERY_START_LOCK = Lock()


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Micro-batches are limited by ``files_per_trigger`` if set, and by size in bytes otherwise.
    Fails fast if existing Parquet files are missing a declared column.
    """
    path = resolve_input_path(spark, folder, table_name)
    is_file = filesystem.is_file(spark, path)
    if is_file or filesystem.glob(spark, f"{path}/*.parquet"):
        read_input(spark, folder, table_name)
    parent, _, basename = path.rpartition("/")
    reader = spark.readStream.schema(schemas.INPUTS[table_name]).format(
        basename.rpartition(".")[2]
    )
    if basename.endswith(".csv"):
        reader = reader.options(**csv_files.STRICT_READ_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    return reader.load(f"{parent}/{{{basename}}}" if is_file else path)


class StreamingJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one directory.

    Each micro-batch uses its batch ID as the table version. On restart, Spark replays the
    uncommitted micro-batch with the same ID. Committed versions are skipped and incomplete ones
    are rewritten, which gives exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write the output of one micro-batch as the given version of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all committed micro-batches."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run once if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.commit)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, table: Table, *key: str, counters: bool = False) -> VersionedTable:
        return VersionedTable(self.spark, self.folder, table, key, counters)

    def _ledger(self, table: Table, *order_by: str) -> VersionedTable:
        return VersionedTable(self.spark, self.folder, table, order_by=order_by)


class StatefulJob(StreamingJob):
    """A job that keeps running aggregates in Spark's state store and emits the updated rows.

    Set ``grows`` for unbounded state to store it in RocksDB instead of on the executor heap. A
    provider set by the session or by an existing checkpoint takes precedence.
    """

    output_mode = "update"
    grows = False

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with _QUERY_START_LOCK:
            if self.grows and self.spark.conf.get(STATE_STORE_SETTING, None) is None:
                with configured(self.spark, STATE_STORE_SETTING, ROCKSDB_PROVIDER):
                    return super().start(stream_df, interval)
            return super().start(stream_df, interval)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Fully materialize the micro-batch once so Spark commits its state, then upsert it."""
        with cached(batch_df) as updates_df:
            if updates_df.count():
                self.upsert(updates_df, version)

    @abstractmethod
    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Write the updated aggregates as the given version of the job's tables."""
