"""Test data builders for each layer, and helpers for stress testing and fault injection."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.operators.lookup import (
    BROADCAST_MAX_VALUES_SETTING,
    TINY_TABLE_BYTES_SETTING,
)
from tallylake.operators.skew import MIN_SPLIT_ROWS_SETTING
from tallylake.schemas import RECORD_FIELDS
from tallylake.sources.journal import JournalEntry, Journal

RowDict = dict[str, Any]

# These settings make a few hundred rows exercise the large-table code paths: size-based
# broadcasting is disabled and hot keys are split.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TINY_TABLE_BYTES_SETTING: "0",
    BROADCAST_MAX_VALUES_SETTING: "0",
    MIN_SPLIT_ROWS_SETTING: "1",
}


def at(hours: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def make_record(**overrides: str | None) -> RowDict:
    """Build a valid raw record with optional overrides. All accounts and amounts in the tests are synthetic."""
    return {
        "step": "1",
        "type": "TRANSFER",
        "amount": "10.0",
        "nameOrig": "C1",
        "oldbalanceOrg": "30.0",
        "newbalanceOrig": "20.0",
        "nameDest": "C2",
        "oldbalanceDest": "5.0",
        "newbalanceDest": "15.0",
        "isFraud": "0",
        "isFlaggedFraud": "0",
    } | overrides


def make_raw_file(
    file_name: str, arrival_hours: float, *records: RowDict
) -> list[RowDict]:
    file_metadata = {"source_file": file_name, "arrived_at": at(arrival_hours)}
    return [
        file_metadata | {"line_no": line_no} | record
        for line_no, record in enumerate(records, start=2)
    ]


def to_csv_text(*records: RowDict, order: Sequence[str] = RECORD_FIELDS) -> str:
    lines = [order, *([record[name] or "" for name in order] for record in records)]
    return "".join(",".join(line) + "\n" for line in lines)


def make_silver_row(hours: float | None = 1, **overrides: Any) -> RowDict:
    timestamp = None if hours is None else at(hours)
    return {
        "type": "TRANSFER",
        "amount": 10.0,
        "name_orig": "C1",
        "old_balance_orig": 30.0,
        "new_balance_orig": 20.0,
        "name_dest": "C2",
        "old_balance_dest": 5.0,
        "new_balance_dest": 15.0,
        "is_fraud": False,
        "is_flagged_fraud": False,
        "txn_ts": timestamp,
        "datetime": timestamp and timestamp.date(),
    } | overrides


def make_fact_row(
    transaction_id: int,
    orig_account_id: int,
    dest_account_id: int,
    hours: float | None = 1,
    **overrides: Any
) -> RowDict:
    return {
        "transaction_id": transaction_id,
        "type_id": 1,
        "orig_account_id": orig_account_id,
        "dest_account_id": dest_account_id,
        "old_balance_orig": Decimal(30),
        "new_balance_orig": Decimal(20),
        "old_balance_dest": Decimal(5),
        "new_balance_dest": Decimal(15),
        "amount": Decimal(10),
        "is_fraud": False,
        "is_flagged_fraud": False,
        "transaction_date_time": None if hours is None else at(hours),
    } | overrides


def create_arrow_table(rows: Sequence[RowDict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[RowDict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(row_dicts, schema), schema)


def list_written_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Each write uses new file names, so an unchanged path was not rewritten."""
    return set(directory.rglob("*.parquet"))


def get_formatted_plan(rows: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would mix the plans of concurrent tests."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def roc_area(scores_df: DataFrame) -> float:
    """Compute ROC AUC, the probability that a fraud row outscores a non-fraud row, from the ranks of labelled rows."""
    labelled_pdf = (
        scores_df.where("is_fraud is not null").select("score", "is_fraud").toPandas()
    )
    num_positives = labelled_pdf.is_fraud.sum()
    num_negatives = (~labelled_pdf.is_fraud).sum()
    return (
        labelled_pdf.score.rank()[labelled_pdf.is_fraud].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_after_last_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed for the test")

    return rows.mapInArrow(fail_after_last_batch, rows.schema)


@contextmanager
def stopped_before_journaling(
    matches: Callable[[JournalEntry], bool],
) -> Iterator[None]:
    """Simulate a worst-case crash in the ``with`` block: after the data is written, before the matching journal entry."""
    original_append = Journal.append

    def failing_append(journal: Journal, **entry: Any) -> JournalEntry:
        if matches(entry):
            raise InterruptedError("stopped for the test")
        return original_append(journal, **entry)

    with patch.object(Journal, "append", failing_append), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
