"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.schemas import TABLE_SCHEMAS

# DuckDB types that have a different name in Spark.
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its (column name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {name} as select * from read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(type_name, type_name.lower())
            for type_name in map(str, result.types)
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, set(df.dtypes) ^ set(expected_dtypes)
    assert_rows_equal(collect_rows(df), expected_rows)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
