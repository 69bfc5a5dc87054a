"""Streaming jobs that incrementally load the Bronze and Silver layers."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, TimestampNTZType

from tallylake.functions.clock import (
    MICROS_PER_DAY,
    to_epoch_micros,
    is_within_day_after,
)
from tallylake.functions.columns import named
from tallylake.functions.records import DIGEST_COLUMN, is_plain, record_time
from tallylake.plans import cleaning
from tallylake.schemas import (
    ARRIVAL_ORDER,
    DAY_COLUMN,
    FEED_SCHEMA,
    RECORD_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from tallylake.session import run_concurrently
from tallylake.sources.feed import DEAD, LANDED, decode_messages
from tallylake.sources.journal import Journal
from tallylake.sources.storage import join_path, exists
from tallylake.sources.tables import (
    LOAD_COLUMN,
    day_partition_path,
    load_partition_path,
    read_days,
    read_table_or_empty,
    replace_days,
    write_table,
)
from tallylake.streaming.duplicates import (
    deduplicate_stream,
    deduplicate_within_batches,
)
from tallylake.streaming.job import StreamJob

BRONZE_TABLE = "bronze"
DEAD_TABLE = "dead_messages"
SILVER_TABLE = "silver"
DIVERTED_TABLE = "diverted"
REPAIRED_TABLE = "repaired"
QUARANTINE_TABLE = "quarantine"
SILVER_WITH_DIGEST_SCHEMA = build_schema(SILVER_SCHEMA, **{DIGEST_COLUMN: BinaryType()})
LANDED_MESSAGES_SCHEMA = build_schema(
    build_schema(message_id=LongType(), received_at=TimestampNTZType()), RECORD_SCHEMA
)

_BATCHES, _REPAIRS = "batches", "repairs"


def start_feed_to_bronze(job: StreamJob) -> list[StreamingQuery]:
    """Write each broker message once: decoded to ``bronze``, or with its raw payload to ``dead_messages``."""

    def write_batch(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            for status, table, schema in (
                (LANDED, BRONZE_TABLE, LANDED_MESSAGES_SCHEMA),
                (DEAD, DEAD_TABLE, FEED_SCHEMA),
            ):
                table_df = batch.filter(col("status") == status).select(
                    *schema.fieldNames()
                )
                write_table(table_df, load_partition_path(job.folder(table), number))
        finally:
            batch.unpersist()

    decoded_df = decode_messages(
        deduplicate_stream(job.read(FEED_SCHEMA), ["message_id"])
    )
    pruned_df = decoded_df.withColumn(
        "payload", when(col("status") == DEAD, col("payload"))
    )
    return [job.for_each_batch(BRONZE_TABLE, pruned_df, write_batch)]


def start_silver(job: StreamJob) -> list[StreamingQuery]:
    """Clean and deduplicate raw rows into ``silver``, matching the batch job however late a duplicate arrives.

    State is unbounded, with one 32-byte digest for every record ever seen; see ``start_bounded_silver``.
    """
    raw_df = job.read_raw()
    silver_df = deduplicate_stream(
        cleaning.to_silver_with_digest(raw_df), [DIGEST_COLUMN]
    ).drop(DIGEST_COLUMN)
    return [
        job.append_to(SILVER_TABLE, silver_df),
        job.append_to(QUARANTINE_TABLE, cleaning.get_malformed_rows(raw_df)),
    ]


def start_bounded_silver(job: StreamJob) -> list[StreamingQuery]:
    """Clean and deduplicate rows arriving 0 to 24 hours after their event time into ``silver``, with bounded state.

    All other rows go to ``diverted``, with their source file and line, for ``backfill_diverted_records``. The
    watermark uses arrival time, so a record with a wrong event time cannot advance it. On-time duplicates arrive
    within 24 hours of each other, so a record's state can be evicted after that. Rows from a file that is read a day
    or more out of order are also diverted, since the state for their duplicates may already have been evicted.
    Both tables are partitioned by day and batch.
    """
    raw_df = job.read_raw()
    # Watermarks do not support TIMESTAMP_NTZ, so interpret the arrival time as UTC.
    on_time_df = raw_df.filter(_is_on_time()).withColumn(
        "clock", timestamp_micros(to_epoch_micros("arrived_at"))
    )
    batch_deduped_df = deduplicate_within_batches(
        cleaning.to_silver_with_digest(on_time_df, keep=["clock"]), [DIGEST_COLUMN]
    )
    silver_df = (
        batch_deduped_df.withWatermark("clock", "24 hours")
        .dropDuplicatesWithinWatermark([DIGEST_COLUMN])
        .drop("clock")
    )
    # Use a single query so that raw rows are routed in the same micro-batch whose watermark may have dropped them.
    combined_df = silver_df.select(struct("*").alias("silver")).unionByName(
        raw_df.select(struct("*").alias("raw")), True
    )
    return [
        job.for_each_batch(SILVER_TABLE, combined_df, partial(_write_routed_batch, job))
    ]


def backfill_diverted_records(spark: SparkSession, output: str) -> DataFrame:
    """Write diverted records missing from ``silver`` to ``repaired`` under ``output``, and return that table.

    The union of ``silver`` and ``repaired`` then equals the batch job's result. This is idempotent and safe to run
    alongside the stream. Only the day partitions touched by batches since the last run are recomputed, which also
    removes any backfilled record whose on-time duplicate has since reached ``silver``.
    """
    repair_journal = Journal(spark, join_path(output, _REPAIRS))
    repaired_path = join_path(output, REPAIRED_TABLE)
    num_processed = (repair_journal.latest() or {"batches": 0})["batches"]
    new_batches = Journal(spark, join_path(output, _BATCHES)).entries(
        skip=num_processed
    )
    affected_days = {day for batch in new_batches for day in batch["days"]}
    silver_df, diverted_df = (
        read_days(
            spark, join_path(output, table), SILVER_WITH_DIGEST_SCHEMA, affected_days
        )
        for table in (SILVER_TABLE, DIVERTED_TABLE)
    )
    missing_df = diverted_df.dropDuplicates([DIGEST_COLUMN]).join(
        silver_df, DIGEST_COLUMN, "anti"
    )
    written_days = set(
        map(
            str,
            replace_days(missing_df, repaired_path, days=collect_set(DAY_COLUMN))[
                "days"
            ],
        )
    )
    for day in affected_days - written_days:
        if exists(spark, day_partition_path(repaired_path, day)):
            write_table(
                missing_df.drop(DAY_COLUMN).limit(0),
                day_partition_path(repaired_path, day),
            )
    repair_journal.append(batches=num_processed + len(new_batches))
    return read_table_or_empty(spark, repaired_path, SILVER_WITH_DIGEST_SCHEMA)


def _is_on_time() -> Column:
    """Check whether a row arrived within a day after its event time.

    The event time depends only on ``step``, so the record's other fields are validated on just one route.
    """
    return is_within_day_after("arrived_at", record_time()).eqNullSafe(True)


def _write_routed_batch(job: StreamJob, batch: DataFrame, number: int) -> None:
    """Route a micro-batch to the Silver, diverted and quarantine tables.

    The journal records the days written and the latest on-time arrival so far, which the watermark trails by a day.
    """
    journal = Journal(job.spark, job.folder(_BATCHES))
    num_committed = len(journal)
    if num_committed not in (number, number + 1):
        raise ValueError(
            f"the output in {job.output} does not belong to the progress in {job.progress}"
        )
    latest_arrival = (
        journal.entries(skip=number - 1)[0]["latest_arrival"]
        if number
        else MICROS_PER_DAY
    )

    def write_partitions(table: str, df: DataFrame) -> list[date]:
        load_df = df.withColumn(LOAD_COLUMN, lit(number))
        return replace_days(
            load_df,
            job.folder(table),
            [DAY_COLUMN, LOAD_COLUMN],
            days=collect_set(DAY_COLUMN),
        )["days"]

    routing_columns = named(
        on_time_arrival=when(_is_on_time(), to_epoch_micros("arrived_at")),
        is_plain=is_plain(),
    )
    annotated_df = batch.select("*", "raw.*").select("silver", "raw", *routing_columns)
    arrival_metrics = Observation()
    observed_df = annotated_df.observe(
        arrival_metrics,
        greatest(F.max("on_time_arrival"), lit(latest_arrival)).alias("latest"),
    )
    should_divert = isnotnull("raw") & coalesce(
        col("on_time_arrival") <= latest_arrival - MICROS_PER_DAY, lit(True)
    )
    needs_validation = isnotnull("raw") & ~col("is_plain")
    # Cache the Silver rows and only those raw rows that may be diverted or quarantined.
    routed_df = observed_df.filter(
        isnotnull("silver") | should_divert | needs_validation
    ).persist()
    try:
        # This write materializes the cache and must run on its own, so that the streaming state is updated only once.
        silver_days = write_partitions(
            SILVER_TABLE, routed_df.filter(isnotnull("silver")).select("silver.*")
        )
        diverted_df, unvalidated_df = (
            routed_df.filter(condition).select("raw.*")
            for condition in (should_divert, needs_validation)
        )
        diverted_days, _ = run_concurrently(
            batch.sparkSession,
            lambda: write_partitions(
                DIVERTED_TABLE,
                cleaning.to_silver_with_digest(diverted_df, keep=ARRIVAL_ORDER),
            ),
            lambda: write_table(
                cleaning.get_malformed_rows(unvalidated_df),
                load_partition_path(job.folder(QUARANTINE_TABLE), number),
            ),
        )
    finally:
        routed_df.unpersist()
    if num_committed == number:
        journal.append(
            latest_arrival=arrival_metrics.get["latest"],
            days=sorted({*silver_days, *diverted_days}),
        )
