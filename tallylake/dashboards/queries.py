"""Dashboard queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.dashboards import indicators, rankings
from tallylake.dashboards.snapshot import AccountSnapshot
from tallylake.lake import read_table, read_warehouse
from tallylake.sources.scratch import new_scratch_dir

FIRST_SNAPSHOT_CUTOFF = datetime(2025, 1, 25)


def fraud_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main dashboard table: volume, fraud and flag metrics by day and type."""
    return indicators.write_daily_indicators(
        read_warehouse(spark, data_dir), new_scratch_dir(spark, "indicators")
    )


def fraud_indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-down metrics with all subtotals over day, type and receiver kind."""
    return indicators.compute_drill_down_totals(read_warehouse(spark, data_dir))


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and fraud amount for each transaction type in the warehouse."""
    return indicators.compute_fraud_rate_by_type(read_warehouse(spark, data_dir))


def fraud_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud metrics by weekday and hour of day."""
    return indicators.aggregate_by_hour_of_week(read_table(spark, data_dir, "dwh_txns"))


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraud trend."""
    return indicators.compute_fraud_trend(read_table(spark, data_dir, "dwh_txns"))


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud rate for each order of magnitude of the amount."""
    return indicators.aggregate_by_amount_band(read_table(spark, data_dir, "dwh_txns"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily, weekly and month-to-date active account counts."""
    return indicators.estimate_active_accounts(
        read_table(spark, data_dir, "silver_txns")
    )


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 senders and top 100 receivers by fraud amount."""
    return rankings.rank_fraud_accounts(read_warehouse(spark, data_dir))


def top_merchants_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by revenue for each day."""
    return rankings.top_merchants(read_warehouse(spark, data_dir))


def dashboard_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial account snapshot, merge in the last week of the month and return the result."""
    facts = read_table(spark, data_dir, "dwh_txns")
    snapshot = AccountSnapshot(spark, new_scratch_dir(spark, "snapshot"))
    snapshot.refresh(facts, FIRST_SNAPSHOT_CUTOFF)
    snapshot.refresh(facts)
    return snapshot.read()
