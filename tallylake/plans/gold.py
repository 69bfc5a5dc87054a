"""Full rebuild of the Gold star schema from Silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import DateType, IntegerType

from tallylake.functions.measures import count_where
from tallylake.operators.hash_ids import HashIdMapper
from tallylake.operators.lookup import lookup_join
from tallylake.plans import star
from tallylake.plans.silver_loads import open_silver
from tallylake.plans.star import ACCOUNT_TABLE, FACT_TABLE, TYPE_TABLE, StarSchema
from tallylake.schemas import (
    ACCOUNTS_SCHEMA,
    DAY_COLUMN,
    FACT_COLUMNS,
    build_fact_schema,
    build_schema,
    build_type_dimension_schema,
)
from tallylake.session import run_concurrently
from tallylake.sources.changes import ChangeLog
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import write_table

GOLD_SCHEMAS = {
    TYPE_TABLE: build_type_dimension_schema(IntegerType()),
    ACCOUNT_TABLE: ACCOUNTS_SCHEMA,
    FACT_TABLE: build_schema(
        build_fact_schema(IntegerType()), **{DAY_COLUMN: DateType()}
    ),
}
ACCOUNT_IDS = HashIdMapper("account_code", "account_id")


def read_gold(spark: SparkSession, gold_folder: str) -> StarSchema:
    """Read the output of ``build_gold``, including the facts' ``datetime`` column. Fails if a rebuild is incomplete."""
    ChangeLog(spark, gold_folder).require_ready()
    return StarSchema(*(_read(spark, gold_folder, table) for table in GOLD_SCHEMAS))


def build_gold(
    spark: SparkSession, silver_folder: str, gold_folder: str, stable_keys: bool = False
) -> dict[str, int]:
    """Overwrite the ``transaction_type``, ``account`` and ``transaction`` tables and return their row counts.

    Foreign keys come from the written dimensions, and the star schema is marked as not ready until all three tables
    are consistent. Account IDs are hashes of the account codes and transaction IDs are only guaranteed to be unique,
    so the facts are written to their daily partitions without a shuffle. ``stable_keys`` sorts both tables instead,
    making the IDs consecutive and deterministic across rebuilds.
    """
    silver = open_silver(spark, silver_folder)

    def write(
        table: str, df: DataFrame, *partition_by: str, **metrics: Column
    ) -> dict[str, int]:
        return write_table(
            df, join_path(gold_folder, table), partition_by, rows=count("*"), **metrics
        )

    def write_accounts() -> dict[str, int]:
        accounts_df = (
            star.build_account_dimension(silver)
            if stable_keys
            else ACCOUNT_IDS.dimension(star.distinct_accounts(silver))
        )
        return write(
            ACCOUNT_TABLE, accounts_df, spares=count_where(ACCOUNT_IDS.is_spare())
        )

    with ChangeLog(spark, gold_folder).applying():
        type_metrics, account_metrics = run_concurrently(
            spark,
            lambda: write(TYPE_TABLE, star.build_type_dimension(silver)),
            write_accounts,
        )
        dimensions = _read(spark, gold_folder, TYPE_TABLE), _read(
            spark, gold_folder, ACCOUNT_TABLE
        )
        if stable_keys:
            facts_df = star.build_facts_with_stable_ids(silver, *dimensions)
        else:
            facts_df = _facts_with_hash_ids(
                silver, *dimensions, any_spares=account_metrics["spares"] > 0
            )
        fact_metrics = write(FACT_TABLE, star.with_partition_date(facts_df), DAY_COLUMN)
    return {
        TYPE_TABLE: type_metrics["rows"],
        ACCOUNT_TABLE: account_metrics["rows"],
        FACT_TABLE: fact_metrics["rows"],
    }


def _facts_with_hash_ids(
    silver: DataFrame, types: DataFrame, accounts: DataFrame, any_spares: bool
) -> DataFrame:
    fallback_ids_df = (
        materialize(accounts.filter(ACCOUNT_IDS.is_spare()), "spare-ids")
        if any_spares
        else None
    )
    facts_df = lookup_join(
        star.to_gold_transactions(silver), {"transaction_type": types}
    )
    for role in star.ROLES:
        facts_df = ACCOUNT_IDS.assign(
            facts_df, f"{role}_account_code", f"{role}_account_id", fallback_ids_df
        )
    return facts_df.withColumn("transaction_id", monotonically_increasing_id()).select(
        *FACT_COLUMNS
    )


def _read(spark: SparkSession, gold_folder: str, table: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMAS[table]).parquet(join_path(gold_folder, table))
