"""Source, sink and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructType

from tallylake.functions.columns import named
from tallylake.schemas import (
    CORRUPT_RECORD_COLUMN,
    BRONZE_SCHEMA,
    RECORD_SCHEMA,
    build_schema,
)
from tallylake.session import session_settings
from tallylake.sources.csv_files import (
    CSV_OPTIONS,
    checked_record_columns,
    file_arrival_time,
)
from tallylake.sources.storage import join_path
from tallylake.sources.tables import read_table_or_empty

# Defaults that the session config can override. RocksDB keeps large state off the heap, and no job here
# produces output from a no-data micro-batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_CENTURY_DAYS = 36_500


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads files from ``source``, writes tables under ``output`` and checkpoints to ``progress``.

    By default a job processes the available input and stops. With ``every_seconds`` it keeps triggering at that
    interval. ``files_per_batch`` limits the micro-batch size when catching up on a backlog. Input files are
    Parquet, but raw records may also be CSV files with a header (``raw_format="csv"``).

    Every micro-batch commits every state store partition, however small. ``state_partitions`` sets the partition
    count on the first run, overriding the session's number of shuffle partitions.

    A job tracks the name of every processed file in memory. ``file_memory_days`` bounds this for long-running
    streams, but a new file is then skipped if it is more than that many days older than the newest file seen.
    """

    spark: SparkSession
    source: str
    output: str
    progress: str
    every_seconds: float | None = None
    files_per_batch: int | None = None
    raw_format: str = "parquet"
    state_partitions: int | None = None
    file_memory_days: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        return self._reader(schema).parquet(str(self.source))

    def read_raw(self) -> DataFrame:
        """Read raw records as a stream. CSV rows include the file path and modification time, but no line number."""
        if self.raw_format == "parquet":
            return self.read(BRONZE_SCHEMA)
        if self.raw_format != "csv":
            raise ValueError(f"unknown file format: {self.raw_format}")
        schema = build_schema(RECORD_SCHEMA, **{CORRUPT_RECORD_COLUMN: StringType()})
        records = self._reader(schema).options(**CSV_OPTIONS).csv(str(self.source))
        metadata_columns = named(
            source_file="_metadata.file_path",
            line_no=lit(None).cast("long"),
            arrived_at=file_arrival_time(),
        )
        return records.select(*metadata_columns, *checked_record_columns())

    def folder(self, table: str) -> str:
        return join_path(self.output, table)

    def result(self, table: str, schema: StructType) -> DataFrame:
        """Read the rows appended to an output table so far. Can be called between micro-batches."""
        return read_table_or_empty(self.spark, self.folder(table), schema)

    def append_to(self, table: str, stream: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self._start(
            table,
            stream.writeStream.format("parquet").option("path", self.folder(table)),
        )

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent as restarts can replay a batch."""
        return self._start(
            name, stream.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def _reader(self, schema: StructType) -> DataStreamReader:
        # By default Spark skips files that are more than a week older than the newest file it has seen.
        max_file_age = f"{self.file_memory_days or _CENTURY_DAYS}d"
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=max_file_age
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.every_seconds * 1000)} milliseconds"
            )
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STREAM_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", join_path(self.progress, name)
            ).start()


StreamStarter = Callable[[StreamJob], list[StreamingQuery]]


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
