"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.lake import read_stored_table, read_table, read_warehouse
from tallylake.quality import raw_checks, readback, silver_checks, warehouse_checks
from tallylake.schemas import TABLE_SCHEMAS


def bronze_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each documented value domain."""
    return raw_checks.check_domains(read_table(spark, data_dir, "bronze_txns"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw rows on the six data quality dimensions."""
    return raw_checks.compute_scorecard(read_table(spark, data_dir, "bronze_txns"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw records that were delivered more than once."""
    return raw_checks.find_duplicate_records(read_table(spark, data_dir, "bronze_txns"))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw file by cleaning outcome."""
    return raw_checks.audit_files(read_table(spark, data_dir, "bronze_txns"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that arrive on time for lateness thresholds from one hour to two weeks."""
    return raw_checks.compute_lateness(read_table(spark, data_dir, "bronze_txns"))


def flag_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the large-transfer rule with the stored flag and the fraud label."""
    return silver_checks.summarize_flag_rule_outcomes(
        read_table(spark, data_dir, "silver_txns")
    )


def money_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision that Silver's money columns would lose if stored as 32-bit floats."""
    return silver_checks.measure_float_precision_loss(
        read_table(spark, data_dir, "silver_txns")
    )


def silver_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver with the warehouse, counting matched and unmatched transactions per day."""
    return silver_checks.reconcile(
        read_table(spark, data_dir, "silver_txns"), read_warehouse(spark, data_dir)
    )


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's key and string length constraints."""
    return warehouse_checks.run_integrity_checks(read_warehouse(spark, data_dir))


def balance_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fact rows whose origin balance did not change by the transaction amount."""
    return warehouse_checks.find_balance_errors(read_warehouse(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer entries whose opening balance differs from the previous closing balance."""
    return warehouse_checks.find_balance_continuity_breaks(
        read_warehouse(spark, data_dir)
    )


def layer_readback_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every Silver and warehouse column, as stored in the files."""
    table_names = ("silver_txns", "dwh_txns", "dwh_accounts", "dwh_types")
    tables = {name: read_stored_table(spark, data_dir, name) for name in table_names}
    return readback.validate_table_schemas(tables, TABLE_SCHEMAS)
