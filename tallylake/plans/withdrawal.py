"""Roll back faulty deliveries from an incrementally loaded Silver table."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    every,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StringType

from tallylake.functions.clock import to_epoch_micros
from tallylake.functions.columns import named
from tallylake.functions.measures import count_where
from tallylake.functions.records import DIGEST_COLUMN, record_day
from tallylake.plans import cleaning
from tallylake.plans.silver_loads import (
    DELIVERY_SCHEMA,
    IS_REASSIGNED,
    LOADED_ROW_SCHEMA,
    IncrementalSilver,
    filter_by_deliveries,
)
from tallylake.schemas import ARRIVAL_ORDER, DAY_COLUMN, build_schema
from tallylake.sources import storage
from tallylake.sources.journal import JournalEntry
from tallylake.sources.scratch import new_scratch_dir
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    LOAD_COLUMN,
    create_empty_df,
    load_partition_path,
    read_table_or_empty,
    read_loads,
    store,
    write_table,
)

KEPT = "kept"
REASSIGNED = "reassigned"
REMOVED = "removed"
# Holds a row's Silver load number in tables where ``load`` is the withdrawal number.
_SILVER_LOAD_COLUMN = "silver_load"
AFFECTED_ROW_SCHEMA = build_schema(
    LOADED_ROW_SCHEMA, **{_SILVER_LOAD_COLUMN: IntegerType(), "action": StringType()}
)


def withdraw(
    silver: IncrementalSilver, raw: DataFrame, deliveries: DataFrame
) -> JournalEntry:
    """Roll back the deliveries identified by ``source_file`` and ``arrived_at``, and return affected row counts.

    Each of their rows is ``reassigned`` to its earliest duplicate among the other loaded deliveries in ``raw``,
    or ``removed`` if there is none. Later loads skip these deliveries, but may reload a removed record from
    another delivery. Only the affected loads are rewritten. Their new data is staged first, so the next call
    completes an interrupted withdrawal; until then Silver is marked as not ready. The old files are archived in
    ``replaced_rows``. Gold is not modified.
    """
    if (pending := silver.withdrawals.unfinished()) is not None:
        _apply(silver, **pending)
    withdrawal_number = silver.withdrawals.finished() + 1
    withdrawn = store(
        deliveries.select(*DELIVERY_SCHEMA.fieldNames()).distinct(),
        load_partition_path(silver.withdrawn_folder, withdrawal_number),
    )

    metrics = {
        action: count_where(col("action") == action) for action in (REASSIGNED, REMOVED)
    }
    log_folder = load_partition_path(_log_folder(silver), withdrawal_number)
    counts = write_table(
        _resolve_withdrawal_actions(silver, raw, withdrawn),
        log_folder,
        loads=collect_set(_SILVER_LOAD_COLUMN),
        **metrics,
    )
    loads = sorted(counts.pop("loads"))

    if loads:
        unaffected = filter_by_deliveries(
            silver.read(loads), withdrawn, "anti"
        ).withColumnRenamed(LOAD_COLUMN, _SILVER_LOAD_COLUMN)
        reassigned = read_table_or_empty(
            silver.spark, log_folder, AFFECTED_ROW_SCHEMA
        ).filter(col("action") == REASSIGNED)
        rows = unaffected.unionByName(
            reassigned.drop("action").withColumn(IS_REASSIGNED, lit(True))
        )
        write_table(
            rows.sortWithinPartitions(_SILVER_LOAD_COLUMN, DAY_COLUMN),
            _staging_folder(silver),
            [_SILVER_LOAD_COLUMN],
        )
    _apply(silver, loads)
    return counts


def read_affected_rows(silver: IncrementalSilver) -> DataFrame:
    """Read the reassigned and removed rows, with their ``action`` and the withdrawal number in ``load``."""
    return read_loads(
        silver.spark,
        _log_folder(silver),
        AFFECTED_ROW_SCHEMA,
        range(1, silver.withdrawals.finished() + 1),
    )


def _resolve_withdrawal_actions(
    silver: IncrementalSilver, raw: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Mark each withdrawn row as reassigned or removed. Duplicates share a day, so only affected days are searched."""
    bounds = _get_delivery_bounds(
        filter_by_deliveries(silver.processed_files(), withdrawn)
    )
    if not bounds.days:
        return create_empty_df(silver.spark, AFFECTED_ROW_SCHEMA)
    all_withdrawn = withdrawn.union(silver.withdrawn_files().drop(LOAD_COLUMN))
    remaining = filter_by_deliveries(silver.processed_files(), all_withdrawn, "anti")
    earliest_candidates = cleaning.deduplicate_by_first_arrival(
        _find_replacement_candidates(raw, remaining, bounds), columns=[]
    )
    replacements = earliest_candidates.select(
        DIGEST_COLUMN, DAY_COLUMN, struct(*ARRIVAL_ORDER).alias("heir")
    )

    existing = silver.read_days(bounds.days).filter(
        _source_file_between(bounds.first_file, bounds.last_file)
    )
    affected = filter_by_deliveries(existing, withdrawn).join(
        replacements, [DIGEST_COLUMN, DAY_COLUMN], "left"
    )
    lineage_columns = {
        name: coalesce(col("heir")[name], name) for name in ARRIVAL_ORDER
    }
    action = when(isnull("heir"), REMOVED).otherwise(REASSIGNED)
    return affected.withColumns(
        {**lineage_columns, _SILVER_LOAD_COLUMN: col(LOAD_COLUMN), "action": action}
    ).select(*AFFECTED_ROW_SCHEMA.fieldNames())


def _get_delivery_bounds(deliveries: DataFrame) -> Row:
    """Return the days, first load, first arrival and file name range of processed deliveries. Null arrivals sort first."""
    aggs = named(
        days=collect_set(DAY_COLUMN),
        first_load=F.min(LOAD_COLUMN),
        first_arrival=when(
            every(isnotnull("arrived_at")), F.min(to_epoch_micros("arrived_at"))
        ),
        first_file=F.min("source_file"),
        last_file=F.max("source_file"),
    )
    return deliveries.withColumn(DAY_COLUMN, explode("days")).agg(*aggs).first()


def _find_replacement_candidates(
    raw: DataFrame, remaining: DataFrame, bounds: Row
) -> DataFrame:
    """Return the raw rows of remaining deliveries that could replace a withdrawn row within ``bounds``.

    Deliveries that arrived earlier and were loaded no later are pruned: if they held a duplicate, Silver would
    have kept it instead. Loads skip rows with a null ``source_file``, so those deliveries are exempt from this rule.
    """
    is_earlier = (col(LOAD_COLUMN) <= bounds.first_load) & (
        to_epoch_micros("arrived_at") < bounds.first_arrival
    )
    is_pruned = (is_earlier & isnotnull("source_file")).eqNullSafe(True)
    candidate_deliveries = remaining.filter(
        ~is_pruned & exists("days", lambda day: day.isin(bounds.days))
    )
    scratch_dir = new_scratch_dir(raw.sparkSession, "searched")
    file_range = write_table(
        candidate_deliveries.drop("days", LOAD_COLUMN),
        scratch_dir,
        first=F.min("source_file"),
        last=F.max("source_file"),
    )
    rows = raw.filter(
        _source_file_between(**file_range) & record_day().isin(bounds.days)
    )
    return filter_by_deliveries(
        rows, read_table_or_empty(raw.sparkSession, scratch_dir, DELIVERY_SCHEMA)
    )


def _source_file_between(first: str | None, last: str | None) -> Column:
    """Match file names that are in range or null. Unlike a join, this predicate is pushed down to skip Parquet pages."""
    return col("source_file").between(first, last) | isnull("source_file")


def _apply(silver: IncrementalSilver, loads: list[int]) -> None:
    """Swap in the staged files for these loads. A marker file tells a retry that all old files are already archived."""
    spark = silver.spark
    archive_folder = load_partition_path(
        join_path(silver.folder, "replaced_rows"), silver.withdrawals.finished() + 1
    )
    with silver.withdrawals.applying(loads=loads):
        for load in loads:
            staging_path, archive_path = (
                join_path(root, f"{_SILVER_LOAD_COLUMN}={load}")
                for root in (_staging_folder(silver), archive_folder)
            )
            current_path, marker_path = load_partition_path(
                silver.rows_folder, load
            ), join_path(archive_path, "_COMPLETE")
            if not storage.exists(spark, marker_path):
                _move_files(spark, current_path, archive_path)
                storage.write_text(spark, marker_path, "")
            _move_files(spark, staging_path, current_path)


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files one at a time, so a retry can resume even on storage without atomic directory renames."""
    storage.make_dir(spark, target)
    for name in storage.list_dir(spark, source):
        storage.move(spark, join_path(source, name), join_path(target, name))


def _log_folder(silver: IncrementalSilver) -> str:
    return join_path(silver.folder, "withdrawn_rows")


def _staging_folder(silver: IncrementalSilver) -> str:
    return join_path(silver.folder, "withdrawal_staging")
