"""Entry points that run the fraud queries against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.fraud import network, patterns
from tallylake.fraud.trails import trace_money_trails
from tallylake.lake import read_table, read_warehouse


def account_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drained accounts. Draining an account is the first stage of the typical fraud pattern."""
    return patterns.find_drained_accounts(read_table(spark, data_dir, "silver_txns"))


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transfer to its receiver's next cash-out within 24 hours."""
    return patterns.match_transfers_to_cashouts(read_warehouse(spark, data_dir))


def split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders that evaded the large-transfer flag by splitting an amount into smaller transfers."""
    return patterns.find_split_transfers(read_table(spark, data_dir, "silver_txns"))


def flag_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the large-transfer flag at every candidate threshold."""
    return patterns.compute_threshold_curve(read_table(spark, data_dir, "silver_txns"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts connected by fraudulent transfers."""
    return network.rings(read_table(spark, data_dir, "silver_txns"))


def account_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by its proximity to the receivers of known fraud in the transfer graph."""
    return network.propagate_risk(read_table(spark, data_dir, "silver_txns"))


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transfer and cash-out that fraudulent funds may have passed through."""
    return trace_money_trails(read_warehouse(spark, data_dir))
