"""Top-N account rankings.

Accounts are ranked on a single metric, and the remaining metrics are then computed for the top N only.
Filtering on ``row_number`` lets Spark keep just the top rows of each task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    row_number,
    struct,
)

from tallylake.accounts.entries import build_account_entries
from tallylake.dashboards.indicators import fact_day, timed
from tallylake.functions.measures import build_measures, safe_divide
from tallylake.functions.text import is_merchant
from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import StarSchema
from tallylake.sources.scratch import materialize


def rank_fraud_accounts(star: StarSchema, top_n: int = 100) -> DataFrame:
    """Return the top sending (``orig``) and receiving (``dest``) accounts by fraud amount."""
    keys = ["role", "account_id"]
    fraud_by_account = build_account_entries(star.facts.filter("is_fraud")).groupBy(
        *keys
    )
    totals = fraud_by_account.agg(*build_measures("fraud_count", "fraud_amount"))
    top_df = _top_n_per_group(totals, "role", "fraud_amount", "fraud_rank", top_n)

    # Safe to broadcast: each of these DataFrames has at most 2 * top_n rows.
    counts = build_account_entries(star.facts).join(broadcast(top_df), keys)
    counts = counts.groupBy(*top_df.columns).agg(*build_measures("txn_count"))
    account_codes = star.accounts.join(broadcast(top_df), "account_id", "semi")
    return counts.join(broadcast(account_codes), "account_id", "left").select(
        "role",
        "fraud_rank",
        "account_id",
        "account_code",
        "fraud_count",
        "fraud_amount",
        "txn_count",
    )


def top_merchants(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return each day's top merchants by revenue, with distinct payer counts and share of that day's merchant revenue."""
    payments = timed(star.facts).select(
        "*", fact_day(), col("dest_account_id").alias("account_id")
    )
    revenue = payments.groupBy("day", "account_id").agg(*build_measures("amount_total"))
    revenue = revenue.join(
        star.accounts.filter(is_merchant("account_code")), "account_id"
    )
    day_totals = revenue.groupBy("day").agg(F.sum("amount_total").alias("day_total"))
    top_df = _top_n_per_group(revenue, "day", "amount_total", "day_rank", top_n).join(
        day_totals, "day"
    )

    join_key = struct("day", "account_id").alias("place")
    top_df = materialize(top_df.select("*", join_key), "top-merchants")
    counts = lookup_join(
        payments.select(join_key, "orig_account_id"),
        {"place": top_df.select("place")},
        "semi",
    ).groupBy("place")
    counts = counts.agg(
        *build_measures("txn_count"), count_distinct("orig_account_id").alias("payers")
    )
    day_share = safe_divide("amount_total", "day_total").alias("day_share")
    return top_df.join(counts, "place").select(
        "day",
        "day_rank",
        "account_id",
        "account_code",
        "txn_count",
        "payers",
        "amount_total",
        day_share,
    )


def _top_n_per_group(
    accounts: DataFrame, group_col: str, amount_col: str, rank_col: str, top_n: int
) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(desc(amount_col), "account_id")
    return accounts.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= top_n
    )
