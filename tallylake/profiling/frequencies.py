"""Distributions of fraud labels, transaction types, amounts and receivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct, when

from tallylake.functions.columns import named
from tallylake.functions.measures import build_measures, safe_divide
from tallylake.functions.money import cents, is_valid_money
from tallylake.functions.text import is_non_empty
from tallylake.operators.numbering import with_row_number
from tallylake.operators.quantiles import distribution

# Box plots exclude amounts at or above this limit, which would otherwise dominate the scale.
BOX_PLOT_LIMIT = 1_000_000


def class_shares(rows: DataFrame) -> DataFrame:
    """Return the count and share of each fraud label, excluding unlabelled rows."""
    counts = (
        rows.filter(col("is_fraud").isNotNull())
        .groupBy("is_fraud")
        .agg(*build_measures("txn_count"))
    )
    return _with_share(counts, "txn_count", "share")


def type_frequencies(rows: DataFrame) -> DataFrame:
    """Rank the unnormalized transaction types by row count."""
    return _rank_by_count(
        rows.groupBy("type").agg(*build_measures("txn_count")), "txn_count", "share"
    )


def fraud_type_frequencies(rows: DataFrame) -> DataFrame:
    """Rank the types that contain fraud by fraud count, and include their total row count for comparison."""
    counts = rows.groupBy("type").agg(*build_measures("fraud_count", "txn_count"))
    return _rank_by_count(
        counts.filter(col("fraud_count") > 0), "fraud_count", "fraud_share"
    )


def filter_box_plot_rows(rows: DataFrame, limit: float = BOX_PLOT_LIMIT) -> DataFrame:
    """Keep the labelled rows with a valid amount below ``limit``."""
    return rows.filter(
        col("is_fraud").isNotNull() & is_valid_money("amount") & (col("amount") < limit)
    )


def summarize_amounts_by_class(silver: DataFrame) -> DataFrame:
    """Return the count, total, mean, exact median and maximum of all valid amounts per fraud label."""
    valid_rows = silver.filter(col("is_fraud").isNotNull() & is_valid_money("amount"))
    amounts = valid_rows.select("is_fraud", cents("amount").alias("amount"))
    totals = amounts.groupBy("is_fraud").agg(
        *build_measures("txn_count", "amount_total", "amount_max")
    )
    medians = distribution(amounts, "amount", ["is_fraud"], {"amount_median": 0.5})
    mean = safe_divide("amount_total", "txn_count").alias("amount_mean")
    summary = totals.join(medians, "is_fraud")
    return summary.select(
        "is_fraud", "txn_count", "amount_total", mean, "amount_median", "amount_max"
    )


def find_heavy_hitters(
    rows: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-empty rows, without counting every distinct value.

    A frequent-items sketch yields about ``1 / min_share`` candidates with no false negatives. A second pass counts
    only those candidates, which removes false positives and makes the counts exact.
    """
    values = rows.filter(is_non_empty(column)).select(column)
    candidates = values.freqItems([column], support=0.8 * min_share).first()[0]
    candidate_key = when(col(column).isin(candidates), col(column)).alias(column)
    counts = values.groupBy(candidate_key).agg(count("*").alias("estimated_count"))
    collected = counts.agg(
        *named(counts=collect_list(struct("*")), total_count=F.sum("estimated_count"))
    )
    counts_with_total = collected.select(inline("counts"), "total_count")
    return counts_with_total.filter(
        col(column).isNotNull()
        & (safe_divide("estimated_count", "total_count") >= min_share)
    )


def _with_share(counts: DataFrame, count_column: str, share_column: str) -> DataFrame:
    return counts.withColumn(
        share_column,
        safe_divide(count_column, counts.agg(F.sum(count_column)).scalar()),
    )


def _rank_by_count(
    counts: DataFrame, count_column: str, share_column: str
) -> DataFrame:
    """Add each type's share and rank. Types are free text with unbounded cardinality, so ranking is distributed."""
    ranked = with_row_number(counts, [desc(count_column), "type"], "frequency_rank")
    return _with_share(ranked, count_column, share_column).select(
        *counts.columns, share_column, col("frequency_rank").cast("int")
    )
