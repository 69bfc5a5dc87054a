"""Read and write Parquet tables that are unpartitioned, partitioned by day, or partitioned by incremental load."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from tallylake.functions.columns import named
from tallylake.schemas import DAY_COLUMN, build_schema
from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import join_path, exists, list_dir

LOAD_COLUMN = "load"
# High enough that most days of a month hash to their own shuffle partition, which AQE then balances into even tasks.
MIN_DAY_PARTITIONS = 256


def read_table_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns of the table in ``folder``, or return an empty DataFrame if it does not exist."""
    if exists(spark, folder):
        return (
            spark.read.schema(schema).parquet(str(folder)).select(*schema.fieldNames())
        )
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow embeds them in the query plan and avoids a Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = (), **figures: Column
) -> dict[str, Any]:
    """Overwrite the table in ``folder`` and return the aggregate metrics in ``figures``, observed during the write."""
    return _write(frame, folder, partition_by, "static", figures)


def store(frame: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    write_table(frame, folder, partition_by)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(str(folder))
        .select(*frame.columns)
    )


def replace_days(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (DAY_COLUMN,),
    **figures: Column,
) -> dict[str, Any]:
    """Overwrite only the day partitions present in ``frame``, using dynamic partition overwrite."""
    if any(name.startswith("part-") for name in list_dir(frame.sparkSession, folder)):
        raise ValueError(f"the table in {folder} is not divided by day")
    return _write(_rebalance_by_day(frame), folder, partition_by, "dynamic", figures)


def overwrite_partitioned_by_day(frame: DataFrame, folder: str) -> None:
    """Overwrite the entire table in ``folder``, partitioning it by day."""
    write_table(_rebalance_by_day(frame), folder, [DAY_COLUMN])


def day_partition_path(folder: str, day: date | str) -> str:
    return join_path(folder, f"{DAY_COLUMN}={day}")


def read_days(
    spark: SparkSession, folder: str, schema: StructType, days: Iterable[date | str]
) -> DataFrame:
    """Read the given day partitions without listing the files of other partitions."""
    existing_paths = {join_path(folder, name) for name in list_dir(spark, folder)}
    return _read_partitions(
        spark,
        folder,
        schema,
        sorted(
            existing_paths.intersection(day_partition_path(folder, day) for day in days)
        ),
    )


def load_partition_path(folder: str, load_id: int) -> str:
    """Return the partition path of an incremental load. Rewriting a load overwrites it, so retries are idempotent."""
    return join_path(folder, f"{LOAD_COLUMN}={load_id}")


def read_loads(
    spark: SparkSession, folder: str, schema: StructType, load_ids: Iterable[int]
) -> DataFrame:
    """Read the given load partitions, with the load ID in the ``load`` column.

    Only these partitions are listed, so other loads add no overhead and can safely be written concurrently.
    """
    partition_paths = [load_partition_path(folder, load_id) for load_id in load_ids]
    return _read_partitions(
        spark,
        folder,
        build_schema(schema, **{LOAD_COLUMN: IntegerType()}),
        partition_paths,
    )


def _read_partitions(
    spark: SparkSession, base_path: str, schema: StructType, partition_paths: list[str]
) -> DataFrame:
    if not partition_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", str(base_path))
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def _rebalance_by_day(frame: DataFrame) -> DataFrame:
    """Rebalance by day so that a small day is coalesced into one file and a skewed day is split across tasks."""
    return frame.hint(
        "rebalance",
        max(get_shuffle_partitions(frame.sparkSession), MIN_DAY_PARTITIONS),
        DAY_COLUMN,
    )


def _write(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    figures: dict[str, Column],
) -> dict[str, Any]:
    _check_safe_to_overwrite(frame.sparkSession, folder)
    # Observe metrics in the write stage, where Spark counts each task once even if it is retried.
    observation = Observation()
    if figures:
        frame = frame.observe(observation, *named(**figures))
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(list(partition_by)).parquet(str(folder))
    return observation.get if figures else {}


def _check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` holds non-table files, which Spark would delete when overwriting a mistyped path."""
    if exists(spark, join_path(folder, "_SUCCESS")):
        return
    for name in list_dir(spark, folder):
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise FileExistsError(
                f"{folder} is not a table that can be replaced: it holds {name}"
            )
