"""Feature drift detection between training data and recent transactions. Does not require fraud labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, log10, struct, when

from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts
from tallylake.models.evaluation import TRAINING, VALIDATION, Fold
from tallylake.models.examples import (
    MISSING_SENTINEL,
    TRANSACTION_FEATURES,
    unpivot_features,
    feature_column,
    build_feature_transformer,
)

# Conventional population stability index (PSI) threshold at which drift warrants investigation.
PSI_THRESHOLD = 0.1
# Pseudocount added to every bin in both splits, so the PSI stays finite when a bin is empty in one of them.
SMOOTHING = 0.5
# PSI compares histograms. Monetary features use log10 bins of width 0.5, features in BIN_WIDTHS use fixed-width
# bins, and flags are not binned.
MONEY_FEATURES = ("amount", "dest_balance_before")
BIN_WIDTHS = {
    "hour_of_day": 3,
    "share_of_orig_balance": 0.25,
    "share_of_dest_balance": 0.25,
}


def compute_feature_drift(silver_df: DataFrame, fold: Fold) -> DataFrame:
    """Compute each model feature's PSI (``stability_index``) between a fold's training and validation splits.

    ``most_shifted_band`` is the lower edge of the bin that contributes most to the PSI, or -1 for missing values.
    """
    features_df = build_feature_transformer().transform(
        silver_df.withColumn("side", fold.side()).dropna(subset=["side"])
    )
    binned_counts_df = features_df.groupBy(
        "side", *map(_bin_feature, TRANSACTION_FEATURES)
    ).count()
    bins = binned_counts_df.select(
        "side", "count", unpivot_features(TRANSACTION_FEATURES)
    ).groupBy("feature", "value")
    bins = bins.agg(
        *(
            sum_counts("count", col("side") == split).alias(split)
            for split in (TRAINING, VALIDATION)
        )
    )

    smoothed_counts = (col(split) + SMOOTHING for split in (TRAINING, VALIDATION))
    expected, actual = (
        count / F.sum(count).over(Window.partitionBy("feature"))
        for count in smoothed_counts
    )
    metrics = named(
        training_rows=F.sum(TRAINING),
        recent_rows=F.sum(VALIDATION),
        stability_index=F.sum("shift"),
        most_shifted_band=F.max(struct("shift", "value"))["value"],
        has_drifted=F.sum("shift") >= PSI_THRESHOLD,
    )
    return (
        bins.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(*metrics)
    )


def _bin_feature(feature: str) -> Column:
    lower_edge = value = col(feature_column(feature))
    if feature in MONEY_FEATURES:
        lower_edge = when(value < 1, 0).otherwise(
            F.pow(10, floor(log10(value) * 2) / 2)
        )
    elif feature in BIN_WIDTHS:
        lower_edge = value - value % BIN_WIDTHS[feature]
    return (
        when(value == MISSING_SENTINEL, -1)
        .otherwise(lower_edge)
        .alias(feature_column(feature))
    )
