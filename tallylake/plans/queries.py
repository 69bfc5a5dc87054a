"""Entry points that run the Bronze, Silver and Gold jobs on the tables in a data directory.

Jobs that produce output write it to a new scratch directory and return the result read back from there.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    trunc,
    when,
)

from tallylake.dashboards.indicators import aggregate_by_day_and_type
from tallylake.functions.clock import day_of
from tallylake.functions.columns import named
from tallylake.functions.measures import build_measures
from tallylake.functions.money import cents
from tallylake.lake import (
    read_facts_between,
    open_facts,
    open_star,
    read_table,
    read_warehouse,
    resolve_table_path,
)
from tallylake.plans import (
    cleaning,
    flows,
    gold,
    label_sync,
    publish,
    silver,
    star,
    withdrawal,
)
from tallylake.plans.bronze import LANDED_RECORD_SCHEMA, ingest_landed_files
from tallylake.plans.key_merge import merge_keys
from tallylake.plans.keyed_tables import BOOTSTRAP_LOAD
from tallylake.plans.multi_source import Source, build_silver_from_sources
from tallylake.plans.silver_loads import IS_REASSIGNED, IncrementalSilver, open_silver
from tallylake.plans.silver_merge import SilverMerger
from tallylake.plans.warehouse import Warehouse
from tallylake.quality.handover import layer_counts_by_type
from tallylake.schemas import DAY_COLUMN, FACT_COLUMNS, SILVER_COLUMNS
from tallylake.session import run_concurrently
from tallylake.sources.scratch import materialize, new_scratch_dir
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    LOAD_COLUMN,
    read_table_or_empty,
    overwrite_partitioned_by_day,
)

FIRST_LOAD_CUT_OFF = datetime(2025, 1, 16)
BACKFILL_DAYS = REPORT_DAYS = date(2025, 1, 10), date(2025, 1, 16)
WITHDRAWAL_DAY = date(2025, 1, 15)
SLICE_DAYS = 14


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV files into Bronze and return the stored records."""
    folder = new_scratch_dir(spark, "landing")
    ingest_landed_files(
        read_table(spark, data_dir, "landing_lines"),
        join_path(folder, "bronze"),
        join_path(folder, "quarantine"),
    )
    return read_table_or_empty(spark, join_path(folder, "bronze"), LANDED_RECORD_SCHEMA)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw records and return the resulting Silver table."""
    folder = new_scratch_dir(spark, "cleaning")
    bronze_path = resolve_table_path(spark, data_dir, "bronze_txns")
    silver_folder = join_path(folder, "silver")
    silver.build_silver(
        spark, bronze_path, silver_folder, join_path(folder, "quarantine"), "parquet"
    )
    return silver.read_silver(spark, silver_folder)


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have all required fields."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "bronze_txns"))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw records."""
    return cleaning.deduplicate_records(read_table(spark, data_dir, "bronze_txns"))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw rows to the Silver schema and add ``amount_log``. Values that fail to cast become null."""
    raw_df = cleaning.fill_unknown_text(read_table(spark, data_dir, "bronze_txns"))
    typed_df = cleaning.with_amount_log(
        cleaning.with_event_time(cleaning.convert_types(raw_df))
    )
    return cleaning.rename_to_silver(typed_df).select(
        "source_file", "line_no", *SILVER_COLUMNS, "amount_log"
    )


def fill_unknown_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with null types and account codes replaced by UNKNOWN."""
    return cleaning.fill_unknown_text(
        read_table(spark, data_dir, "bronze_txns").drop("arrived_at")
    )


def normalize_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the type label of each raw row to its canonical spelling."""
    labels_df = cleaning.normalize_type_labels(
        read_table(spark, data_dir, "bronze_txns")
    )
    return labels_df.select("source_file", "line_no", "raw_type", "type", "is_known")


def cleaning_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning stage."""
    return cleaning.compute_row_funnel(read_table(spark, data_dir, "bronze_txns"))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows excluded from Silver and return them with their reject reasons."""
    return silver.quarantine_rejects(
        read_table(spark, data_dir, "bronze_txns"), new_scratch_dir(spark, "rejects")
    )


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a mid-month and an end-of-month incremental load and return Silver with each row's provenance."""
    bronze_path = resolve_table_path(spark, data_dir, "bronze_txns")
    table = IncrementalSilver(spark, new_scratch_dir(spark, "silver-loads"))
    table.load(bronze_path, FIRST_LOAD_CUT_OFF)
    load_run = when(col(LOAD_COLUMN) <= len(table.loads()), 1).otherwise(2)
    table.load(bronze_path)
    return table.read().select(
        "source_file", "line_no", load_run.alias("load_run"), *SILVER_COLUMNS
    )


def silver_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver and Gold counts by type that downstream consumers see after each of two incremental loads."""
    silver_folder = new_scratch_dir(spark, "silver-loads")
    gold_folder = new_scratch_dir(spark, "gold")

    def load_and_count(load_run: int, cut_off: datetime | None) -> DataFrame:
        IncrementalSilver(spark, silver_folder).load(
            resolve_table_path(spark, data_dir, "bronze_txns"), cut_off
        )
        gold.build_gold(spark, silver_folder, gold_folder)
        counts_df = layer_counts_by_type(
            open_silver(spark, silver_folder), open_star(spark, gold_folder)
        )
        return materialize(
            counts_df.select(lit(load_run).alias("load_run"), "*"), "handover"
        )

    return load_and_count(1, FIRST_LOAD_CUT_OFF).union(load_and_count(2, None))


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, withdraw one day's deliveries, and return each row with the action applied to it."""
    raw_df = read_table(spark, data_dir, "bronze_txns")
    table = IncrementalSilver(spark, new_scratch_dir(spark, "silver-loads"))
    table.load(raw_df)
    withdrawal.withdraw(
        table,
        raw_df,
        table.processed_files().filter(day_of("arrived_at") == WITHDRAWAL_DAY),
    )
    action = when(col(IS_REASSIGNED), withdrawal.REASSIGNED).otherwise(withdrawal.KEPT)
    remaining_df = table.read().withColumn("action", action)
    removed_df = withdrawal.read_affected_rows(table).filter(
        col("action") == withdrawal.REMOVED
    )
    columns = ["source_file", "line_no", "action", *SILVER_COLUMNS]
    return remaining_df.select(*columns).union(removed_df.select(*columns))


def multi_source_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Silver table from the gateway records, branch files and feed, with per-source occurrence counts."""
    sources = [
        Source(
            "gateway", "parquet", resolve_table_path(spark, data_dir, "bronze_txns")
        ),
        Source("branch", "lines", resolve_table_path(spark, data_dir, "landing_lines")),
        Source("feed", "messages", resolve_table_path(spark, data_dir, "txn_feed")),
    ]
    folder = new_scratch_dir(spark, "sources")
    build_silver_from_sources(
        spark, sources, join_path(folder, "silver"), join_path(folder, "quarantine")
    )
    return open_silver(spark, join_path(folder, "silver"))


def silver_sliced_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver in multi-day slices and return a daily summary."""
    folder = new_scratch_dir(spark, "silver-slices")
    silver_folder, quarantine_folder, progress_folder = (
        join_path(folder, name) for name in ("silver", "quarantine", "progress")
    )
    silver.build_silver_in_slices(
        read_table(spark, data_dir, "bronze_txns"),
        silver_folder,
        quarantine_folder,
        progress_folder,
        SLICE_DAYS,
    )
    silver_df = silver.read_silver(spark, silver_folder).withColumn(
        "amount", cents("amount")
    )
    return silver_df.groupBy("datetime").agg(
        count("*").alias("row_count"),
        *build_measures("fraud_count", "amount_total"),
        *named(first_ts=F.min("txn_ts"), last_ts=F.max("txn_ts")),
    )


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records into a copy of Silver and return each row with its merge action."""
    merger = SilverMerger(
        spark,
        _copy_silver_partitioned_by_day(spark, data_dir),
        new_scratch_dir(spark, "merge-progress"),
    )
    merger.merge(read_table(spark, data_dir, "bronze_txns"))
    return merger.read_with_actions()


def silver_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of Silver with one week backfilled from the raw records."""
    folder = _copy_silver_partitioned_by_day(spark, data_dir)
    rebuilt_days = silver.backfill_days(
        read_table(spark, data_dir, "bronze_txns"), folder, *BACKFILL_DAYS
    )
    return silver.read_silver(spark, folder).withColumn(
        "rebuilt", silver.day_partition_filter(rebuilt_days)
    )


def type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction type dimension from Silver, with surrogate keys."""
    return star.build_type_dimension(read_table(spark, data_dir, "silver_txns"))


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from Silver, with surrogate keys."""
    return star.build_account_dimension(read_table(spark, data_dir, "silver_txns"))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold star schema and return its facts joined to their dimension values."""
    folder = new_scratch_dir(spark, "gold")
    gold.build_gold(spark, resolve_table_path(spark, data_dir, "silver_txns"), folder)
    return open_star(spark, folder).facts_with_texts()


def gold_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with gapless surrogate keys that are stable across rebuilds."""
    silver_df = read_table(spark, data_dir, "silver_txns")
    dimensions = run_concurrently(
        spark,
        lambda: star.build_type_dimension(silver_df),
        lambda: star.build_account_dimension(silver_df),
    )
    return star.build_facts_with_stable_ids(silver_df, *dimensions)


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load Silver into a copy of the warehouse and return its facts."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt(read_warehouse(spark, data_dir))
    warehouse.load(read_table(spark, data_dir, "silver_txns"))
    return (
        warehouse.read()
        .facts_with_texts()
        .withColumn("is_new", col(LOAD_COLUMN) != BOOTSTRAP_LOAD)
        .drop(LOAD_COLUMN, DAY_COLUMN)
    )


def gold_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse facts by day and flag the rows returned by a one-week date range read."""
    folder = new_scratch_dir(spark, "warehouse")
    Warehouse(spark, folder).facts.adopt(read_table(spark, data_dir, "dwh_txns"))
    in_period_df = read_facts_between(spark, folder, *REPORT_DAYS).withColumn(
        "in_period", lit(True)
    )
    out_of_period_df = (
        open_facts(spark, folder)
        .filter(isnull(DAY_COLUMN) | ~col(DAY_COLUMN).between(*REPORT_DAYS))
        .drop(LOAD_COLUMN)
    )
    return in_period_df.union(out_of_period_df.withColumn("in_period", lit(False)))


def gold_label_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync revised labels from Silver into a copy of the warehouse and return each fact with its sync status."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt(read_warehouse(spark, data_dir))
    label_sync.sync_labels(warehouse, read_table(spark, data_dir, "silver_txns"))
    facts_df = warehouse.facts.read().join(
        label_sync.label_log(warehouse), "transaction_id", "left"
    )
    previous_is_fraud = when(isnull("status"), col("is_fraud")).otherwise(
        col("previous_is_fraud")
    )
    status = coalesce("status", lit(label_sync.UNMATCHED))
    return facts_df.select(
        *FACT_COLUMNS, *named(previous_is_fraud=previous_is_fraud, status=status)
    )


def account_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new account codes from Silver into a copy of the warehouse's account dimension and return it."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt_accounts(read_warehouse(spark, data_dir))
    warehouse.accounts.upsert(
        star.distinct_accounts(read_table(spark, data_dir, "silver_txns"))
    )
    previous_id = when(col(LOAD_COLUMN) == BOOTSTRAP_LOAD, col("account_id"))
    return warehouse.accounts.read().select(
        "account_code", "account_id", previous_id.alias("previous_id")
    )


def gold_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts of a warehouse copy whose surrogate keys are merged to one per account code and type."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt(merge_keys(read_warehouse(spark, data_dir)))
    return warehouse.facts.read().drop(LOAD_COLUMN, DAY_COLUMN)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and return each fact with a ``status`` of ``published`` or its reject reason."""
    folder = new_scratch_dir(spark, "publish")
    publish.publish_star(read_warehouse(spark, data_dir), folder)
    published_df = publish.read_publication(spark, folder).facts.withColumn(
        "status", lit(publish.PUBLISHED)
    )
    quarantined_df = publish.read_publication(
        spark, folder, publish.QUARANTINE
    ).facts.withColumnRenamed("reason", "status")
    columns = [
        "transaction_id",
        "type_id",
        "orig_account_id",
        "dest_account_id",
        "amount",
        "status",
    ]
    return published_df.unionByName(quarantined_df).select(*columns)


def csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the landed files and aggregate activity and fraud by day and type."""
    folder = new_scratch_dir(spark, "lake")
    flows.build_all_layers(spark, read_table(spark, data_dir, "landing_lines"), folder)
    return aggregate_by_day_and_type(open_star(spark, join_path(folder, flows.GOLD)))


def scheduled_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake at the end of each week in which raw files arrived and return the run log."""
    raw_df = read_table(spark, data_dir, "bronze_txns")
    bronze_path = resolve_table_path(spark, data_dir, "bronze_txns")
    lake = flows.IncrementalLake(spark, new_scratch_dir(spark, "lake"))
    week_starts = raw_df.agg(collect_set(trunc(day_of("arrived_at"), "week"))).first()[
        0
    ]
    for week_start in sorted(week_starts):
        lake.refresh(
            bronze_path,
            cut_off=datetime.combine(week_start + timedelta(weeks=1), time.min),
        )
    file_counts_df = (
        lake.silver.processed_files()
        .groupBy(LOAD_COLUMN)
        .agg(count_distinct("source_file").alias("files"))
    )
    metric_columns = [
        "files",
        "rows_read",
        "facts_added",
        "amount_added",
        "accounts_added",
        "types_added",
        "facts_total",
    ]
    runs_df = lake.run_log().drop("files").join(file_counts_df, LOAD_COLUMN)
    return runs_df.select(
        trunc(day_of("first_arrival"), "week").alias("week_start"), *metric_columns
    )


def _copy_silver_partitioned_by_day(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_dir(spark, "silver-by-day")
    overwrite_partitioned_by_day(read_table(spark, data_dir, "silver_txns"), folder)
    return folder
