"""Build Silver from historical raw data as a full refresh, in multi-day slices, or as a date range backfill."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnull, when

from tallylake.functions.columns import evaluate_once, named
from tallylake.functions.records import is_complete, is_well_formed, record_day
from tallylake.plans import cleaning
from tallylake.schemas import DAY_COLUMN, RECORD_SCHEMA, RECORD_FIELDS, SILVER_SCHEMA
from tallylake.session import run_concurrently
from tallylake.sources.csv_files import read_raw
from tallylake.sources.inputs import compute_fingerprint
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    read_table_or_empty,
    replace_days,
    store,
    write_table,
)


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the twelve Silver columns from an unpartitioned or day-partitioned table."""
    return read_table_or_empty(spark, folder, SILVER_SCHEMA)


def day_partition_filter(days: Sequence[date | str | None]) -> Column:
    """Return a predicate that matches the given day partitions. ``None`` matches the null partition."""
    non_null_days = [date.fromisoformat(str(day)) for day in days if day is not None]
    return when(isnull(DAY_COLUMN), None in days).otherwise(
        col(DAY_COLUMN).isin(non_null_days)
    )


def build_silver(
    spark: SparkSession,
    raw_location: str,
    silver_folder: str,
    quarantine_folder: str,
    file_format: str | None = None,
    money_type: str = "double",
    amount_log: bool = False,
) -> dict[str, int]:
    """Clean raw records from Parquet or CSV with a header and overwrite Silver.

    Returns the record count after each stage, collected during the Silver write. The raw data is read and
    shuffled only once: each malformed row is carried in full in a struct column, then quarantined with its reason.
    """
    raw_df = read_raw(spark, raw_location, file_format)
    validated_df = raw_df.select(
        *RECORD_FIELDS, *named(reject=evaluate_once(cleaning.reject_struct(raw_df)))
    )
    records_df = (
        validated_df.groupBy(*validated_df.columns)
        .agg(count("*").alias("copies"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        observation = Observation()
        flagged_df = records_df.withColumns(
            {"complete": is_complete(), "well_formed": isnull("reject")}
        )
        valid_df = flagged_df.observe(
            observation, *cleaning.funnel_aggregates()
        ).filter(col("complete") & col("well_formed"))
        silver_df = cleaning.to_silver(valid_df, money_type=money_type)
        write_table(
            cleaning.with_amount_log(silver_df) if amount_log else silver_df,
            silver_folder,
        )
        rejected_df = records_df.dropna(subset=["reject"]).select("reject.*", "copies")
        # Duplicates of a malformed record differ in provenance, so the groupBy above did not deduplicate them.
        malformed_df = cleaning.deduplicate_records(rejected_df.filter(is_complete()))
        _, malformed_count = run_concurrently(
            spark,
            lambda: write_table(rejected_df, quarantine_folder),
            malformed_df.count,
        )
        return observation.get | {
            "rows_distinct": observation.get["rows_valid"] + malformed_count
        }
    finally:
        records_df.unpersist()


def quarantine_rejects(raw: DataFrame, folder: str) -> DataFrame:
    """Write all rows excluded from Silver, partitioned by reject reason, and return the stored rows."""
    return store(cleaning.get_rejected_rows(raw), folder, partition_by=["reason"])


def build_silver_in_slices(
    raw: DataFrame,
    silver_folder: str,
    quarantine_folder: str,
    progress_folder: str,
    slice_days: int = 7,
    input_fingerprint: str | None = None,
) -> list[JournalEntry]:
    """Clean historical raw data ``slice_days`` days at a time, limiting each shuffle to one slice.

    Valid records are first staged by event day, without a shuffle, so each slice reads only its own partitions
    and duplicates always fall in the same slice. Completed days are checkpointed in the journal: a restart skips
    them, even with a different slice length, and overwrites the partial output of an interrupted slice.
    Returns the slices processed by this call.

    The job starts over if ``input_fingerprint`` has changed. If omitted, it is computed from the rows.
    """
    if slice_days < 1:
        raise ValueError("a slice must be at least one day long")
    spark = raw.sparkSession
    journal = Journal(spark, join_path(progress_folder, "journal"))
    staging_folder = join_path(progress_folder, "records")
    input_fingerprint = input_fingerprint or compute_fingerprint(raw)
    state = journal.latest()
    if state is None or state["input"] != input_fingerprint:
        # Staging overwrites the previous input's records, so invalidate its checkpoint first to prevent a resume.
        journal.append(input=None, days=[], open_days=[])
        state = journal.append(
            input=input_fingerprint,
            days=[],
            open_days=_stage_by_day(raw, staging_folder, quarantine_folder),
        )

    slices = []
    for days in batched(state["open_days"], slice_days):
        records_df = spark.read.schema(RECORD_SCHEMA).parquet(
            *(join_path(staging_folder, f"day={day}") for day in days)
        )
        metrics = replace_days(
            cleaning.to_silver(cleaning.deduplicate_records(records_df)),
            silver_folder,
            rows=count("*"),
        )
        state = journal.append(
            input=input_fingerprint,
            days=days,
            open_days=state["open_days"][len(days) :],
            **metrics,
        )
        slices.append({"days": state["days"], **metrics})
    return slices


def backfill_days(
    raw: DataFrame, silver_folder: str, first_day: date, last_day: date
) -> list[date]:
    """Rebuild the partitions from ``first_day`` to ``last_day`` from raw records and return the rebuilt days.

    Partitions with no valid records in ``raw`` are left unchanged. The new rows do not depend on the
    existing ones, so an interrupted run can safely be retried.
    """
    cleaned_df = cleaning.clean(raw.filter(record_day().between(first_day, last_day)))
    return sorted(
        replace_days(cleaned_df, silver_folder, days=collect_set(DAY_COLUMN))["days"]
    )


def _stage_by_day(
    raw: DataFrame, staging_folder: str, quarantine_folder: str
) -> list[date]:
    """Stage records partitioned by day, quarantine malformed rows, and return the staged days.

    Malformed rows are staged too, in the null partition, so that the raw data is scanned only once.
    """
    day = evaluate_once(when(is_well_formed(), record_day()))
    staging_df = raw.filter(is_complete() | cleaning.is_corrupt_line(raw)).withColumn(
        "day", day
    )
    metrics = write_table(
        staging_df, staging_folder, partition_by=["day"], days=collect_set("day")
    )
    null_day_df = (
        read_table_or_empty(raw.sparkSession, staging_folder, staging_df.schema)
        .filter(isnull("day"))
        .drop("day")
    )
    write_table(cleaning.get_malformed_rows(null_day_df), quarantine_folder)
    return sorted(metrics["days"])
