"""Read lake layers by path, regardless of which job wrote them. Uncommitted writes are never visible."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.plans.gold import read_gold
from tallylake.plans.silver_loads import open_silver
from tallylake.plans.star import StarSchema
from tallylake.plans.warehouse import Warehouse
from tallylake.schemas import DAY_COLUMN, LAKE_TABLE_PATHS, TABLE_SCHEMAS
from tallylake.sources.storage import join_path, exists
from tallylake.sources.tables import LOAD_COLUMN

_STAR_TABLES = ("dwh_types", "dwh_accounts", "dwh_txns")


def open_star(spark: SparkSession, gold_path: str) -> StarSchema:
    """Read a star schema written by either a full rebuild or incremental loads."""
    return StarSchema(
        *(
            table.drop(LOAD_COLUMN, DAY_COLUMN)
            for table in _read_stored_star(spark, gold_path)
        )
    )


def open_facts(spark: SparkSession, gold_path: str) -> DataFrame:
    """Read the fact table with its ``datetime`` and ``load`` columns. Filtering on either prunes partitions."""
    facts = _read_stored_star(spark, gold_path).facts
    return (
        facts if LOAD_COLUMN in facts.columns else facts.withColumn(LOAD_COLUMN, lit(0))
    )


def read_facts_between(
    spark: SparkSession, gold_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the facts in an inclusive date range. Partitions outside the range are not scanned."""
    return (
        open_facts(spark, gold_path)
        .filter(col(DAY_COLUMN).between(start_date, end_date))
        .drop(LOAD_COLUMN)
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path: ``<name>.parquet``, or its layer path if the data directory is a lake."""
    path = join_path(data_dir, f"{name}.parquet")
    return (
        path
        if name not in LAKE_TABLE_PATHS or exists(spark, path)
        else join_path(data_dir, LAKE_TABLE_PATHS[name])
    )


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using the schema it was written with."""
    path = resolve_table_path(spark, data_dir, name)
    if name == "silver_txns":
        return open_silver(spark, path)
    if name in _STAR_TABLES and not path.endswith(".parquet"):
        return open_star(spark, path.rpartition("/")[0])[_STAR_TABLES.index(name)]
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet") or name == "bronze_txns":
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return read_stored_table(spark, data_dir, name).to(TABLE_SCHEMAS[name])


def read_warehouse(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the warehouse tables from a data directory."""
    return StarSchema(*(read_table(spark, data_dir, name) for name in _STAR_TABLES))


def _read_stored_star(spark: SparkSession, gold_path: str) -> StarSchema:
    warehouse = Warehouse(spark, gold_path)
    return warehouse.read() if warehouse.is_started() else read_gold(spark, gold_path)
