"""A Parquet table with one current row per key, upserted by a streaming aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from tallylake.sources.journal import Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    LOAD_COLUMN,
    load_partition_path,
    read_loads,
    write_table,
)

_INITIAL_JOURNAL_ENTRY = {"batch": -1, "base": -1}


class UpsertTable:
    """A merge-on-read table: each batch writes only its changed rows, and reads return the latest row per key.

    Every ``compact_every`` batches, the current rows are compacted into a new base snapshot, so a read merges at
    most that many versions of a key. Partitions older than the base snapshot are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self._changes = join_path(folder, "changes")
        self._bases = join_path(folder, "bases")
        self._journal = Journal(spark, join_path(folder, "journal"))

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._as_of(**(self._journal.latest() or _INITIAL_JOURNAL_ENTRY))

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Upsert a batch, given the complete new row for each key that changed."""
        last_commit = self._journal.latest() or _INITIAL_JOURNAL_ENTRY
        if batch <= last_commit["batch"]:
            # The table already has this batch, but the stream stopped before committing it to its checkpoint.
            # The batch must still be executed so that the stream saves its state.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        write_table(updates_df, load_partition_path(self._changes, batch))
        base = last_commit["base"]
        if batch - base >= self.compact_every:
            write_table(
                self._as_of(batch, base), load_partition_path(self._bases, batch)
            )
            base = batch
        self._journal.append(batch=batch, base=base)

    def _as_of(self, batch: int, base: int) -> DataFrame:
        versions_df = read_loads(
            self.spark, self._bases, self.schema, [base] if base >= 0 else []
        ).unionByName(
            read_loads(
                self.spark, self._changes, self.schema, range(base + 1, batch + 1)
            )
        )
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(LOAD_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age", LOAD_COLUMN)
        )
