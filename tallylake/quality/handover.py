"""Completeness check of a star schema against its source Silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode

from tallylake.functions.columns import named
from tallylake.functions.measures import count_where
from tallylake.functions.money import total
from tallylake.plans.star import StarSchema


def layer_counts_by_type(silver_df: DataFrame, star: StarSchema) -> DataFrame:
    """Return Silver row and fraud counts with the star's fact count, amount and distinct accounts, per unnormalized type."""
    silver_stats = silver_df.groupBy(col("type").alias("transaction_type"))
    silver_stats = silver_stats.agg(
        *named(silver_rows=count("*"), fraud_rows=count_where("is_fraud"))
    )
    fact_stats = star.facts.groupBy("type_id").agg(
        *named(fact_rows=count("*"), amount_total=total("amount"))
    )
    type_accounts = star.facts.select(
        "type_id", explode(array("orig_account_id", "dest_account_id"))
    ).distinct()
    account_counts = type_accounts.groupBy("type_id").agg(count("*").alias("accounts"))
    star_stats = (
        star.types.join(fact_stats, "type_id")
        .join(account_counts, "type_id")
        .drop("type_id")
    )
    return silver_stats.join(star_stats, "transaction_type", "full")
