"""Job entry points for the CLI and schedulers, parameterized by storage location.

Each takes the Spark session as its first argument and returns a report that can be printed as JSON, or None.
The locations passed to a command must be distinct.
"""

from datetime import date, datetime
from functools import partial
from typing import Literal, NewType

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallylake.accounts.statements import write_statements
from tallylake.catalog import all_queries
from tallylake.dashboards.indicators import write_daily_indicators
from tallylake.dashboards.snapshot import AccountSnapshot
from tallylake.lake import read_facts_between, open_facts, open_star
from tallylake.models import classifier, evaluation, history_model, segments
from tallylake.models.scoring import score_deliveries
from tallylake.models.store import save_model
from tallylake.plans import flows, key_merge, label_sync, withdrawal
from tallylake.plans.bronze import ingest_landed_files
from tallylake.plans.gold import build_gold
from tallylake.plans.multi_source import Source, build_silver_from_sources
from tallylake.plans.publish import publish_star
from tallylake.plans.silver import (
    backfill_days,
    build_silver,
    build_silver_in_slices,
    quarantine_rejects,
)
from tallylake.plans.silver_loads import IncrementalSilver, open_silver
from tallylake.plans.silver_merge import SilverMerger
from tallylake.plans.warehouse import Warehouse
from tallylake.profiling.exploration import write_report
from tallylake.sources.changes import ChangeLog
from tallylake.sources.csv_files import read_lines, read_raw
from tallylake.sources.inputs import compute_fingerprint, list_data_files
from tallylake.sources.journal import JournalEntry
from tallylake.sources.tables import write_table
from tallylake.streaming import alerts, layers, live_tables
from tallylake.streaming.job import StreamJob, await_queries

Location = NewType("Location", str)
RawFormat = Literal["parquet", "csv"]
ModelKind = Literal["random_forest", "boosted_trees"]

STREAMS = {
    "bronze": layers.start_feed_to_bronze,
    "silver": layers.start_silver,
    "bounded-silver": layers.start_bounded_silver,
    "indicators": live_tables.start_hourly_indicators,
    "account-state": live_tables.start_account_state,
    "feed-health": live_tables.start_feed_health,
    "large-transfers": alerts.start_large_transfer_alerts,
    "drain-cashouts": alerts.start_drain_cashout_alerts,
    "scores": alerts.start_scoring,
}


def land(
    spark: SparkSession, landed: Location, bronze: Location, quarantine: Location
) -> JournalEntry:
    """Ingest a directory of CSV files into Bronze, quarantining invalid files and lines."""
    return ingest_landed_files(read_lines(spark, landed), bronze, quarantine)


def clean(
    spark: SparkSession,
    raw: Location,
    silver: Location,
    quarantine: Location,
    *,
    raw_format: RawFormat | None = None,
    money_type: Literal["double", "float"] = "double",
    amount_log: bool = False,
) -> JournalEntry:
    """Clean raw CSV or Parquet records and overwrite Silver with the result."""
    return build_silver(
        spark, raw, silver, quarantine, raw_format, money_type, amount_log
    )


def clean_in_slices(
    spark: SparkSession,
    raw: Location,
    silver: Location,
    quarantine: Location,
    progress: Location,
    *,
    days: int = 7,
) -> list[JournalEntry]:
    """Clean a long raw history in batches of a few days into a Silver table partitioned by day."""
    fingerprint = compute_fingerprint(list_data_files(spark, raw))
    return build_silver_in_slices(
        read_raw(spark, raw), silver, quarantine, progress, days, fingerprint
    )


def clean_sources(
    spark: SparkSession, silver: Location, quarantine: Location, sources: list[str]
) -> JournalEntry:
    """Clean sources, each given as name:format:location (parquet, csv, lines or messages), into one Silver table."""
    parsed_sources = [Source(*source.split(":", 2)) for source in sources]
    if {silver.rstrip("/"), quarantine.rstrip("/")} & {
        source.location.rstrip("/") for source in parsed_sources
    }:
        raise ValueError(
            "a source is also an output, so the job would write over its own data"
        )
    return build_silver_from_sources(spark, parsed_sources, silver, quarantine)


def list_rejects(spark: SparkSession, bronze: Location, quarantine: Location) -> None:
    """Write all Bronze rows excluded from Silver to quarantine, partitioned by rejection reason."""
    quarantine_rejects(spark.read.parquet(bronze), quarantine)


def load_silver(
    spark: SparkSession, bronze: Location, silver: Location
) -> JournalEntry | None:
    """Load unprocessed Bronze files into an incremental Silver table."""
    return IncrementalSilver(spark, silver).load(bronze)


def withdraw(
    spark: SparkSession, bronze: Location, silver: Location, deliveries: Location
) -> JournalEntry:
    """Roll back deliveries, listed in a table of source_file and arrived_at, from an incremental Silver table."""
    bronze_df = spark.read.parquet(bronze)
    deliveries_df = spark.read.parquet(deliveries)
    return withdrawal.withdraw(
        IncrementalSilver(spark, silver), bronze_df, deliveries_df
    )


def merge(
    spark: SparkSession, bronze: Location, silver: Location, progress: Location
) -> JournalEntry:
    """Upsert redelivered records into a Silver table partitioned by day."""
    return SilverMerger(spark, silver, progress).merge(spark.read.parquet(bronze))


def backfill(
    spark: SparkSession,
    raw: Location,
    silver: Location,
    first_day: date,
    last_day: date,
) -> list[date]:
    """Backfill a date range of a Silver table partitioned by day."""
    return backfill_days(read_raw(spark, raw), silver, first_day, last_day)


def model(
    spark: SparkSession, silver: Location, gold: Location, *, stable_keys: bool = False
) -> JournalEntry:
    """Build the Gold star schema from Silver, overwriting the existing one."""
    return build_gold(spark, silver, gold, stable_keys)


def load_gold(
    spark: SparkSession,
    silver: Location,
    gold: Location,
    *,
    start_from: Location | None = None,
) -> JournalEntry:
    """Load new Silver transactions into an incremental star schema, optionally bootstrapped from an existing one."""
    warehouse = Warehouse(spark, gold)
    if start_from:
        warehouse.adopt(open_star(spark, start_from))
    return warehouse.load(open_silver(spark, silver))


def sync_labels(spark: SparkSession, silver: Location, gold: Location) -> JournalEntry:
    """Propagate revised fraud labels from Silver to the fact table of an incremental star schema."""
    return label_sync.sync_labels(Warehouse(spark, gold), open_silver(spark, silver))


def export_days(
    spark: SparkSession,
    gold: Location,
    output: Location,
    first_day: date,
    last_day: date,
) -> JournalEntry:
    """Export the facts in a date range without scanning the rest of the table."""
    return write_table(
        read_facts_between(spark, gold, first_day, last_day), output, facts=F.count("*")
    )


def merge_keys(spark: SparkSession, gold: Location, output: Location) -> None:
    """Bootstrap an incremental star schema from an existing one, with one surrogate key per account code and per type."""
    Warehouse(spark, output).adopt(key_merge.merge_keys(open_star(spark, gold)))


def build_lake(spark: SparkSession, landed: Location, lake: Location) -> JournalEntry:
    """Build Bronze, Silver and Gold from a directory of CSV files, resuming where a previous run stopped."""
    return flows.build_all_layers(spark, landed, lake)


def refresh(
    spark: SparkSession, bronze: Location, lake: Location, cut_off: datetime
) -> list[JournalEntry]:
    """Run the periodic incremental load into Silver and Gold for records that arrived before the cutoff."""
    return flows.IncrementalLake(spark, lake).refresh(bronze, cut_off)


def publish(spark: SparkSession, gold: Location, output: Location) -> JournalEntry:
    """Publish the star schema rows that satisfy the warehouse constraints and quarantine the rest."""
    return publish_star(open_star(spark, gold), output)


def profile(
    spark: SparkSession,
    raw: Location,
    output: Location,
    *,
    raw_format: RawFormat | None = None,
) -> list[str]:
    """Write a data profiling report on raw records, one small table per section."""
    return list(write_report(spark, raw, output, raw_format))


def indicators(spark: SparkSession, gold: Location, output: Location) -> None:
    """Overwrite the dashboard table of volume and fraud metrics by day and type."""
    write_daily_indicators(open_star(spark, gold), output)


def snapshot(
    spark: SparkSession,
    gold: Location,
    output: Location,
    *,
    cut_off: datetime | None = None,
) -> JournalEntry:
    """Merge new facts into the dashboard snapshot of per-account totals."""
    return AccountSnapshot(spark, output).refresh(
        open_facts(spark, gold), cut_off, ChangeLog(spark, gold).finished()
    )


def statements(spark: SparkSession, gold: Location, output: Location) -> None:
    """Write the statements of all accounts."""
    write_statements(open_star(spark, gold), output)


def train(
    spark: SparkSession,
    silver: Location,
    models: Location,
    *,
    kind: ModelKind = "random_forest",
) -> None:
    """Train a fraud model on the labelled Silver rows and save it as the latest version."""
    save_model(
        spark,
        classifier.train(open_silver(spark, silver), classifier.DEFAULTS[kind]),
        models,
    )


def validate(
    spark: SparkSession,
    silver: Location,
    output: Location,
    cut_off: datetime,
    *,
    kind: ModelKind = "random_forest",
    histories: bool = False,
) -> JournalEntry:
    """Train a fraud model on data before the cutoff and evaluate it on the rest, optionally with account history features."""
    validate_fn = (
        history_model.train_and_score if histories else evaluation.train_and_validate
    )
    _, report = validate_fn(
        open_silver(spark, silver),
        classifier.DEFAULTS[kind],
        evaluation.Fold(cut_off),
        output,
    )
    return report


def score(
    spark: SparkSession, raw: Location, models: Location, output: Location
) -> None:
    """Clean raw records and score them with the latest saved model."""
    score_deliveries(read_raw(spark, raw), models, output)


def segment(
    spark: SparkSession,
    silver: Location,
    models: Location,
    output: Location,
    *,
    count: int = segments.SEGMENTS,
) -> None:
    """Cluster the accounts in Silver by behaviour and save the centroids."""
    accounts = segments.account_activity(open_silver(spark, silver))
    write_table(segments.segment_accounts(accounts, models, count), output)


def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    source: Location,
    output: Location,
    progress: Location,
    *,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
    raw_format: RawFormat = "parquet",
    state_partitions: int | None = None,
    file_memory_days: int | None = None,
    models: Location | None = None,
) -> None:
    """Run a streaming job over the available files, or indefinitely if a trigger interval is given."""
    if (job == "scores") != (models is not None):
        raise ValueError("the job 'scores', and no other, needs a folder of models")
    start_fn = partial(STREAMS[job], model_folder=models) if models else STREAMS[job]
    options = (
        every_seconds,
        files_per_batch,
        raw_format,
        state_partitions,
        file_memory_days,
    )
    await_queries(start_fn(StreamJob(spark, source, output, progress, *options)))


def repair(spark: SparkSession, stream_output: Location) -> None:
    """Backfill the output of the bounded-silver stream with the records it diverted."""
    layers.backfill_diverted_records(spark, stream_output)


def query(
    spark: SparkSession,
    name: str,
    data_dir: Location,
    *,
    output: Location | None = None,
) -> None:
    """Run a named query on the tables in a data directory, and write its result or show the first rows."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output:
        write_table(result, output)
    else:
        result.show()


COMMANDS = (
    land,
    clean,
    clean_in_slices,
    clean_sources,
    list_rejects,
    load_silver,
    withdraw,
    merge,
    backfill,
    model,
    load_gold,
    sync_labels,
    export_days,
    merge_keys,
    build_lake,
    refresh,
    publish,
    profile,
    indicators,
    snapshot,
    statements,
    train,
    validate,
    score,
    segment,
    stream,
    repair,
    query,
)
