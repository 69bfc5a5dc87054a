"""Incrementally load Silver from the raw files that have arrived since the last run."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallylake.functions.clock import timestamp_ntz_literal
from tallylake.functions.columns import named
from tallylake.functions.money import cents, total
from tallylake.functions.records import DIGEST_COLUMN, record_day
from tallylake.operators.lookup import lookup_join
from tallylake.plans import cleaning
from tallylake.schemas import (
    BRONZE_SCHEMA,
    DAY_COLUMN,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
    build_schema,
)
from tallylake.session import run_concurrently
from tallylake.sources import day_index
from tallylake.sources.changes import ChangeLog
from tallylake.sources.inputs import FILE_LISTING_SCHEMA, read_files, list_data_files
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path, exists
from tallylake.sources.tables import (
    load_partition_path,
    read_loads,
    create_small_df,
    write_table,
)

# A delivery is keyed by file name and arrival time, so a file name reused later counts as a new delivery.
DELIVERY_SCHEMA = build_schema(source_file=StringType(), arrived_at=TimestampNTZType())
LOADED_ROW_SCHEMA = build_schema(
    build_schema(DELIVERY_SCHEMA, line_no=LongType(), **{DIGEST_COLUMN: BinaryType()}),
    SILVER_SCHEMA,
)
# True if a withdrawal reassigned the row to a duplicate of its source record, otherwise null.
IS_REASSIGNED = "is_reassigned"
_STORED_ROW_SCHEMA = build_schema(LOADED_ROW_SCHEMA, **{IS_REASSIGNED: BooleanType()})


def open_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read an unpartitioned, day-partitioned or incremental Silver table, ignoring uncommitted incremental loads."""
    incremental_table = IncrementalSilver(spark, folder)
    return (
        incremental_table.read().select(*SILVER_COLUMNS)
        if incremental_table.is_started()
        else spark.read.parquet(str(folder))
    )


def filter_by_deliveries(
    rows: DataFrame, deliveries: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows that belong to the given deliveries, or exclude them with ``how="anti"``."""
    delivery_key = struct(*DELIVERY_SCHEMA.fieldNames()).alias("_delivery")
    return lookup_join(
        rows.select("*", delivery_key),
        {"_delivery": deliveries.select(delivery_key)},
        how,
    ).drop("_delivery")


class IncrementalSilver:
    """A Silver table partitioned by load. Each row tracks the delivery, line number and digest of its source record.

    The folder contains ``rows``, ``files`` (processed deliveries), ``inputs`` (fully processed Bronze files that
    can be skipped), ``quarantine`` and a ``journal``. A load is committed once it is in the journal; an interrupted
    load is invisible to readers and is rewritten under the same load number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.journal = Journal(spark, join_path(folder, "journal"))
        self.withdrawals = ChangeLog(spark, folder)
        self.quarantine_folder = join_path(folder, "quarantine")
        self.rows_folder = join_path(folder, "rows")
        self.withdrawn_folder = join_path(folder, "withdrawn_files")
        self._files_folder = join_path(folder, "files")
        self._inputs_folder = join_path(folder, "inputs")
        self._counted_files: set[Row] = set()
        self._counts: DataFrame | None = None

    def is_started(self) -> bool:
        return exists(self.spark, self._files_folder)

    def loads(self) -> range:
        return range(1, len(self.journal) + 1)

    def read(self, loads: list[int] | None = None) -> DataFrame:
        """Read the rows of the given loads, or of all committed loads by default."""
        self.withdrawals.require_ready()
        return read_loads(
            self.spark,
            self.rows_folder,
            _STORED_ROW_SCHEMA,
            self.loads() if loads is None else loads,
        )

    def read_days(self, days: list[date]) -> DataFrame:
        """Read the rows for the given days, skipping loads and Parquet pages that do not contain them."""
        index = (self.journal.latest() or {}).get("day_index", {})
        return self.read(day_index.find_loads_for_days(index, days)).filter(
            col(DAY_COLUMN).isin(days)
        )

    def processed_files(self) -> DataFrame:
        """Return the ``source_file``, ``arrived_at``, record ``days`` and ``load`` of each processed delivery."""
        return read_loads(
            self.spark,
            self._files_folder,
            build_schema(DELIVERY_SCHEMA, days=ArrayType(DateType())),
            self.loads(),
        )

    def withdrawn_files(self) -> DataFrame:
        return read_loads(
            self.spark,
            self.withdrawn_folder,
            DELIVERY_SCHEMA,
            range(1, self.withdrawals.finished() + 1),
        )

    def load(
        self, bronze: str | DataFrame, cut_off: datetime | None = None
    ) -> JournalEntry | None:
        """Append records from new deliveries that arrived before ``cut_off``, skipping records already loaded.

        If ``bronze`` is a path, files fully processed by earlier loads are skipped. For files with no rows
        before the cutoff, only the delivery key and step columns are read.
        Returns the load metrics, or None if there are no new deliveries.
        """
        self.withdrawals.require_ready()
        latest = self.journal.latest() or {"load": 0, "day_index": {}}
        load_number = latest["load"] + 1
        is_before_cut_off = (
            lit(True)
            if cut_off is None
            else col("arrived_at") < timestamp_ntz_literal(cut_off)
        )
        raw_df, counts_df, consumed_files_df = self._open(bronze, is_before_cut_off)
        file_metrics = self._register_new_files(
            counts_df.filter(is_before_cut_off), load_number
        )
        if file_metrics["files"] == 0:
            return None

        # Filter on the file name range to enable page skipping: Spark does not push TIMESTAMP_NTZ filters to Parquet.
        pruned_df = raw_df.filter(
            col("source_file").between(
                file_metrics["first_file"], file_metrics["last_file"]
            )
        )
        incoming_df = filter_by_deliveries(
            pruned_df,
            read_loads(self.spark, self._files_folder, DELIVERY_SCHEMA, [load_number]),
        )
        stored_df = self.read_days(file_metrics.pop("days"))
        write_metrics, *_ = run_concurrently(
            self.spark,
            lambda: self._write_new_records(incoming_df, stored_df, load_number),
            lambda: write_table(
                cleaning.get_malformed_rows(incoming_df),
                load_partition_path(self.quarantine_folder, load_number),
            ),
            lambda: write_table(
                consumed_files_df, load_partition_path(self._inputs_folder, load_number)
            ),
        )
        index = day_index.add_load_to_index(
            latest["day_index"], load_number, write_metrics["days"]
        )
        return get_load_metrics(
            self.journal.append(
                load=load_number, **file_metrics, **write_metrics, day_index=index
            )
        )

    def _open(
        self, bronze: str | DataFrame, is_before_cut_off: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the candidate raw rows, the row counts per delivery, and the files this load will fully consume.

        Files whose rows all miss the cutoff are excluded from the scan. Spark sizes its tasks from all files in
        a scan, so including them would leave most tasks idle.
        """
        if isinstance(bronze, DataFrame):
            return (
                bronze,
                _count_rows(bronze),
                create_small_df(self.spark, [], FILE_LISTING_SCHEMA),
            )
        previously_consumed_df = read_loads(
            self.spark, self._inputs_folder, FILE_LISTING_SCHEMA, self.loads()
        )
        pending_files = (
            list_data_files(self.spark, bronze)
            .join(previously_consumed_df, FILE_LISTING_SCHEMA.fieldNames(), "anti")
            .collect()
        )
        if not pending_files:
            return self._open(self._read_raw([]), is_before_cut_off)
        counts_df = self._count_stored_rows(pending_files)
        cut_off_flags = counts_df.select("uri", is_before_cut_off).distinct().collect()
        eligible_uris, deferred_uris = (
            {uri for uri, flag in cut_off_flags if flag is expected}
            for expected in (True, False)
        )
        consumed_files_df = create_small_df(
            self.spark,
            [file.asDict() for file in pending_files if file.uri not in deferred_uris],
            FILE_LISTING_SCHEMA,
        )
        return (
            self._read_raw(
                [
                    file
                    for file in pending_files
                    if file.uri in eligible_uris or file.uri not in deferred_uris
                ]
            ),
            counts_df,
            consumed_files_df,
        )

    def _count_stored_rows(self, files: list[Row]) -> DataFrame:
        """Count rows by ``uri``, delivery and day. Counts are cached across loads until a file is added or changed."""
        if not self._counted_files.issuperset(files):
            counts_df = _count_rows(
                self._read_raw(files), col("_metadata.file_path").alias("uri")
            )
            self._counts, self._counted_files = materialize(
                counts_df, "deliveries"
            ), set(files)
        stale_uris = [file.uri for file in self._counted_files.difference(files)]
        return self._counts.filter(~col("uri").isin(stale_uris))

    def _read_raw(self, files: list[Row]) -> DataFrame:
        paths = [file.path for file in files]
        return (
            read_files(self.spark, paths, BRONZE_SCHEMA)
            if paths
            else create_small_df(self.spark, [], BRONZE_SCHEMA)
        )

    def _register_new_files(self, counts: DataFrame, number: int) -> JournalEntry:
        deliveries_df = counts.groupBy(*DELIVERY_SCHEMA.fieldNames()).agg(
            *named(row_count=F.sum("count"), days=collect_set(DAY_COLUMN))
        )
        return write_table(
            deliveries_df.join(
                self.processed_files().drop("days").union(self.withdrawn_files()),
                DELIVERY_SCHEMA.fieldNames(),
                "anti",
            ),
            load_partition_path(self._files_folder, number),
            files=count("*"),
            rows_read=F.sum("row_count"),
            first_file=F.min("source_file"),
            last_file=F.max("source_file"),
            first_arrival=F.min("arrived_at"),
            last_arrival=F.max("arrived_at"),
            days=array_distinct(flatten(collect_set(sort_array("days")))),
        )

    def _write_new_records(
        self, incoming_df: DataFrame, stored: DataFrame, number: int
    ) -> JournalEntry:
        """Write the records not yet stored. Deduplication and the anti join on stored digests share one shuffle."""
        new_rows_df = cleaning.deduplicate_by_first_arrival(incoming_df).join(
            stored, [DIGEST_COLUMN, DAY_COLUMN], "anti"
        )
        return write_table(
            new_rows_df.select(*LOADED_ROW_SCHEMA.fieldNames()).sortWithinPartitions(
                DAY_COLUMN
            ),
            load_partition_path(self.rows_folder, number),
            rows_added=count("*"),
            amount_added=total(cents("amount")),
            days=collect_set(DAY_COLUMN),
        )


def get_load_metrics(entry: JournalEntry) -> JournalEntry:
    """Return a journal entry without ``day_index``, the state carried over to the next load."""
    return {name: value for name, value in entry.items() if name != "day_index"}


def _count_rows(raw: DataFrame, *keys: Column) -> DataFrame:
    """Count raw rows by the given keys, delivery and day. Rows without a valid step have a null day."""
    return raw.groupBy(
        *keys, *DELIVERY_SCHEMA.fieldNames(), record_day().alias(DAY_COLUMN)
    ).count()
