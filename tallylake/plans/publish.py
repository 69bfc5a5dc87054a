"""Publish a star schema for a warehouse that enforces key constraints and string length limits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    when,
)

from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import ACCOUNT_TABLE, FACT_TABLE, TYPE_TABLE, StarSchema
from tallylake.schemas import ACCOUNT_CODE_MAX_LENGTH, TYPE_MAX_LENGTH
from tallylake.session import run_concurrently
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import write_table

PUBLISHED, QUARANTINE = "published", "quarantine"
_TABLES = (TYPE_TABLE, ACCOUNT_TABLE, FACT_TABLE)


def publish_star(source: StarSchema, folder: str) -> JournalEntry:
    """Write valid rows to ``published`` and rejected rows, with their ``reason``, to ``quarantine``.

    The publication is marked as not ready before the first table is overwritten, and as ready after the last.
    Returns the final journal entry, which includes the row count of each table.
    """
    spark = source.facts.sparkSession
    types_df, rejected_types_df = _split_by_width(
        source.types, "transaction_type", TYPE_MAX_LENGTH
    )
    accounts_df, rejected_accounts_df = _split_by_width(
        source.accounts, "account_code", ACCOUNT_CODE_MAX_LENGTH
    )
    facts_df = _with_reject_reason(StarSchema(types_df, accounts_df, source.facts))
    is_rejected = col("reason").isNotNull()
    table_sets = {
        PUBLISHED: StarSchema(
            types_df, accounts_df, facts_df.filter(~is_rejected).drop("reason")
        ),
        QUARANTINE: StarSchema(
            rejected_types_df, rejected_accounts_df, facts_df.filter(is_rejected)
        ),
    }
    outputs = {
        join_path(name, table): df
        for name, tables in table_sets.items()
        for table, df in zip(_TABLES, tables)
    }

    _journal(spark, folder).append(ready=False)
    write_tasks = [
        partial(write_table, df, join_path(folder, name), rows=count("*"))
        for name, df in outputs.items()
    ]
    row_counts = {
        name: metrics["rows"]
        for name, metrics in zip(outputs, run_concurrently(spark, *write_tasks))
    }
    return _journal(spark, folder).append(ready=True, rows=row_counts)


def is_ready(spark: SparkSession, folder: str) -> bool:
    latest = _journal(spark, folder).latest()
    return bool(latest and latest["ready"])


def read_publication(
    spark: SparkSession, folder: str, name: str = PUBLISHED
) -> StarSchema:
    """Read the published or quarantined tables. Raises ``RuntimeError`` if the publication is not ready."""
    if not is_ready(spark, folder):
        raise RuntimeError(f"the set in {folder} is not ready")
    return StarSchema(
        *(spark.read.parquet(join_path(folder, name, table)) for table in _TABLES)
    )


def _journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, join_path(folder, "journal"))


def _split_by_width(
    dimension_df: DataFrame, column: str, max_length: int
) -> tuple[DataFrame, DataFrame]:
    is_within_limit = length(column) <= max_length
    return dimension_df.filter(is_within_limit), dimension_df.filter(
        ~is_within_limit
    ).withColumn("reason", lit("too_long"))


def _with_reject_reason(star_schema: StarSchema) -> DataFrame:
    """Return the facts with a ``reason`` column for the first foreign key violation, or null if there is none.

    Only distinct ids are joined to the dimensions. The facts are then joined to the orphaned ids, which are
    usually few enough to avoid shuffling the fact table.
    """
    facts_df = star_schema.facts

    def find_orphaned_ids(
        dimension_df: DataFrame, key: str, *foreign_keys: str
    ) -> DataFrame:
        referenced_ids_df = facts_df.select(
            explode(array(*foreign_keys)).alias(key)
        ).distinct()
        return materialize(
            referenced_ids_df.join(dimension_df, key, "anti").withColumn(
                "broken", lit(True)
            ),
            "broken-ids",
        )

    orphaned_types_df, orphaned_accounts_df = run_concurrently(
        facts_df.sparkSession,
        lambda: find_orphaned_ids(star_schema.types, "type_id", "type_id"),
        lambda: find_orphaned_ids(
            star_schema.accounts, "account_id", "orig_account_id", "dest_account_id"
        ),
    )
    checks = {
        "bad_type": ("type_id", orphaned_types_df),
        "bad_origin": ("orig_account_id", orphaned_accounts_df),
        "bad_destination": ("dest_account_id", orphaned_accounts_df),
    }
    flagged_df = lookup_join(
        facts_df,
        {key: ids_df.toDF(key, reason) for reason, (key, ids_df) in checks.items()},
    )
    first_reason = coalesce(*(when(col(reason), reason) for reason in checks))
    return flagged_df.select(*facts_df.columns, first_reason.alias("reason"))
