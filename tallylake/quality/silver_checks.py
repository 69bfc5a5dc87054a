"""Silver checks: the source fraud flag, money precision, and reconciliation with the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from tallylake.functions.clock import day_of
from tallylake.functions.measures import count_where, build_measures
from tallylake.functions.money import to_money_total, cents, is_valid_money, total
from tallylake.functions.patterns import is_large_transfer
from tallylake.plans.star import NATURAL_KEY_COLUMNS, StarSchema, to_gold_transactions
from tallylake.profiling.columns import aggregate_per_column
from tallylake.schemas import LARGE_TRANSFER_THRESHOLD, MONEY_COLUMNS


def summarize_flag_rule_outcomes(
    silver_df: DataFrame, threshold: int = LARGE_TRANSFER_THRESHOLD
) -> DataFrame:
    """Return the row count and total amount for each combination of large-transfer rule, stored flag and fraud label."""
    rule_flag = coalesce(is_large_transfer("amount", threshold), lit(False)).alias(
        "rule_flag"
    )
    txns_df = silver_df.withColumn("amount", cents("amount"))
    return txns_df.groupBy(rule_flag, "is_flagged_fraud", "is_fraud").agg(
        *build_measures("txn_count", "amount_total")
    )


def measure_float_precision_loss(silver_df: DataFrame) -> DataFrame:
    """For each money column, measure how many Gold values would change, and by how much, if Silver used 32-bit floats."""
    errors = [
        (cents(f"float({name})") - cents(name)).alias(name) for name in MONEY_COLUMNS
    ]
    valid_flags = [
        is_valid_money(name).alias(f"{name}_usable") for name in MONEY_COLUMNS
    ]

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "value_count": count_where(f"{name}_usable"),
            "changed_count": count_where(col(name) != 0),
            "max_error": to_money_total(F.max(F.abs(name))),
            "net_error": total(name),
        }

    return aggregate_per_column(
        silver_df.select(*errors, *valid_flags), MONEY_COLUMNS, build_metrics
    )


def reconcile(silver_df: DataFrame, warehouse: StarSchema) -> DataFrame:
    """Match Silver and warehouse transactions one to one, and return daily matched and unmatched counts and total amounts.

    Both sides are counted per natural key instead of being joined, so duplicates cannot cause join fan-out.
    """

    def tag_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*NATURAL_KEY_COLUMNS, lit(name).alias("side"))

    sides = ("silver", "warehouse")
    combined_df = tag_side(to_gold_transactions(silver_df), "silver").unionByName(
        tag_side(warehouse.facts_with_texts(), "warehouse")
    )
    key_counts = combined_df.groupBy(*NATURAL_KEY_COLUMNS).agg(
        *(count_where(col("side") == name).alias(name) for name in sides)
    )
    matched = least(*sides)
    return key_counts.groupBy(day_of("transaction_date_time").alias("day")).agg(
        *(F.sum(name).alias(f"{name}_rows") for name in sides),
        F.sum(matched).alias("matched"),
        *(F.sum(col(name) - matched).alias(f"{name}_only") for name in sides),
        *(total(col("amount") * col(name)).alias(f"{name}_amount") for name in sides),
    )
