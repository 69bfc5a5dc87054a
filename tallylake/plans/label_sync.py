"""Propagate revised fraud labels from Silver to existing facts in the incremental warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct, when
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tallylake.functions.columns import named
from tallylake.functions.measures import count_where
from tallylake.operators.lookup import lookup_join
from tallylake.plans import star
from tallylake.plans.warehouse import Warehouse
from tallylake.schemas import DAY_COLUMN, build_schema
from tallylake.sources.journal import JournalEntry
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    LOAD_COLUMN,
    load_partition_path,
    read_table_or_empty,
    read_loads,
    replace_days,
    write_table,
)

CONFIRMED = "confirmed"
REVISED = "revised"
DISPUTED = "disputed"
UNMATCHED = "unmatched"
LABEL_LOG_SCHEMA = build_schema(
    transaction_id=LongType(),
    **{DAY_COLUMN: DateType()},
    previous_is_fraud=BooleanType(),
    new_is_fraud=BooleanType(),
    status=StringType(),
)


def sync_labels(warehouse: Warehouse, silver: DataFrame) -> JournalEntry:
    """Update each fact's fraud label if its labelled Silver rows all agree, and return the counts per status.

    Rows are matched on type, account codes, money in cents and timestamp. IDs never change, and only day partitions
    with a revised fact are rewritten. The new data is staged first, so the next call can complete an interrupted run;
    until then the warehouse is marked as not ready.
    """
    if not warehouse.is_started():
        raise ValueError(f"there is no growing star in {warehouse.folder}")
    if warehouse.changes.unfinished() is not None:
        _apply(warehouse)
    log_folder = load_partition_path(
        _log_folder(warehouse), warehouse.changes.finished() + 1
    )
    status_metrics = {
        status: count_where(col("status") == status)
        for status in (CONFIRMED, REVISED, DISPUTED)
    }
    revised_days = collect_set(when(col("status") == REVISED, struct(DAY_COLUMN)))[
        DAY_COLUMN
    ]
    counts = write_table(
        _compute_label_outcomes(warehouse, silver),
        log_folder,
        ["status"],
        days=revised_days,
        **status_metrics,
    )

    log_df = read_table_or_empty(warehouse.spark, log_folder, LABEL_LOG_SCHEMA)
    revisions_df = log_df.filter(col("status") == REVISED).select(
        "transaction_id", "new_is_fraud"
    )
    facts_df = warehouse.facts.read_days(counts.pop("days")).join(
        revisions_df, "transaction_id", "left"
    )
    write_table(
        facts_df.withColumn("is_fraud", coalesce("new_is_fraud", "is_fraud")),
        _staging_folder(warehouse),
    )
    _apply(warehouse)
    return counts


def label_log(warehouse: Warehouse) -> DataFrame:
    """Read the outcome for each matched fact, with the run number in ``load``. ``disputed`` facts need review."""
    return read_loads(
        warehouse.spark,
        _log_folder(warehouse),
        LABEL_LOG_SCHEMA,
        range(1, warehouse.changes.finished() + 1),
    )


def _compute_label_outcomes(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    join_key = struct(*star.NATURAL_KEY_COLUMNS).alias("transaction")
    labelled_df = star.to_gold_transactions(silver).dropna(subset=["is_fraud"])
    labels_df = materialize(
        labelled_df.groupBy(join_key).agg(
            *named(low=F.min("is_fraud"), high=F.max("is_fraud"))
        )
    )
    existing_star = warehouse.around(
        warehouse.facts.on_days_of(labels_df.select("transaction.*"))
    )
    facts_df = existing_star.facts_with_texts().select(
        "transaction_id", DAY_COLUMN, "is_fraud", join_key
    )
    matched_df = lookup_join(
        materialize(facts_df, "identities"), {"transaction": labels_df}, "inner"
    )

    consensus_label = when(col("low") == col("high"), col("low"))
    status = (
        when(consensus_label.isNull(), DISPUTED)
        .when(consensus_label == col("is_fraud"), CONFIRMED)
        .otherwise(REVISED)
    )
    outcome_cols = named(
        previous_is_fraud="is_fraud",
        new_is_fraud=coalesce(consensus_label, "is_fraud"),
        status=status,
    )
    return matched_df.select("transaction_id", DAY_COLUMN, *outcome_cols)


def _apply(warehouse: Warehouse) -> None:
    staged_df = warehouse.spark.read.parquet(_staging_folder(warehouse)).drop(
        "new_is_fraud"
    )
    with warehouse.changes.applying():
        replace_days(
            staged_df, warehouse.facts.folder, partition_by=[LOAD_COLUMN, DAY_COLUMN]
        )


def _log_folder(warehouse: Warehouse) -> str:
    return join_path(warehouse.folder, "label_log")


def _staging_folder(warehouse: Warehouse) -> str:
    return join_path(warehouse.folder, "label_staging")
