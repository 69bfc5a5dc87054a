"""Statement and balance queries over the warehouse in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.accounts.balances import compute_daily_balances
from tallylake.accounts.statements import write_statements
from tallylake.lake import read_warehouse
from tallylake.sources.scratch import new_scratch_dir

REPORTING_PERIOD = date(2025, 1, 1), date(2025, 1, 31)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the statements of all accounts, with running totals."""
    return write_statements(
        read_warehouse(spark, data_dir), new_scratch_dir(spark, "statements")
    )


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's closing balance for every day of the reporting period."""
    return compute_daily_balances(read_warehouse(spark, data_dir), *REPORTING_PERIOD)
