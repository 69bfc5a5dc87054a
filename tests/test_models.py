"""Tests for fraud model training examples, threshold metrics, feature importance and feature drift."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.lake import read_table
from tallylake.models import evaluation, queries
from tallylake.models.drift import compute_feature_drift
from tallylake.models.evaluation import Fold
from tallylake.models.examples import aggregate_examples
from tallylake.schemas import SILVER_SCHEMA
from tests.compare import assert_dataframes_equal, collect_rows
from tests.support import at, create_df, make_silver_row


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    return read_table(spark, sample_dir, "silver_txns")


def test_aggregate_examples_counts_every_labelled_row(spark, data_dir):
    silver_df = read_table(spark, data_dir, "silver_txns")
    label_counts_df = (
        aggregate_examples(silver_df)
        .groupBy("is_fraud")
        .agg(F.sum("copies").alias("count"))
    )
    assert_dataframes_equal(
        label_counts_df,
        silver_df.dropna(subset=["is_fraud"]).groupBy("is_fraud").count(),
    )


def test_threshold_metrics_count_scores_at_or_above_each_threshold(spark):
    rng = Random(2)
    scores = [
        0.0,
        1.0,
        0.07,
        0.29,
        0.57,
        0.58,
        np.nextafter(0.29, 0),
        *(rng.random() for _ in range(50)),
    ]
    examples = [
        (float(score), rng.random() < 0.3, rng.randrange(1, 9)) for score in scores
    ]
    metrics_df = evaluation.compute_threshold_metrics(
        create_df(spark, examples, "score double, is_fraud boolean, copies long")
    )

    def count_flagged(label, percent):
        return sum(
            weight
            for score, is_fraud, weight in examples
            if is_fraud == label and score >= percent / 100
        )

    def expected_metrics(percent):
        tp = count_flagged(True, percent)
        fp = count_flagged(False, percent)
        positives = count_flagged(True, 0)
        return (
            percent,
            positives,
            count_flagged(False, 0),
            tp,
            fp,
            tp / (tp + fp),
            tp / positives,
        )

    assert sorted(collect_rows(metrics_df)) == [
        expected_metrics(percent) for percent in range(101)
    ]


def test_feature_importances_are_normalized_and_rank_balance_share_highly(
    spark, sample_dir, silver
):
    ranking = sorted(queries.fraud_feature_importance(spark, sample_dir).collect())
    importances = [row.importance for row in ranking]
    assert [row.importance_rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert {row.subject for row in ranking} == {"transaction", "sender", "receiver"}
    (balance_share,) = (
        row for row in ranking if row.feature == "share_of_orig_balance"
    )
    assert (
        balance_share.importance_rank <= 5
        and balance_share.fraud_mean > balance_share.other_mean
    )
    (amount,) = (row for row in ranking if row.feature == "amount")
    assert amount.fraud_mean == pytest.approx(
        silver.where("is_fraud and abs(amount) < 1e16").toPandas().amount.mean()
    )


def test_drift_is_detected_only_in_shifted_features(spark):
    """Day one has 30 rows at night and 10 at noon. Day two has no rows at night and is unlabelled."""
    rows = (
        [make_silver_row(1)] * 30
        + [make_silver_row(12)] * 10
        + [make_silver_row(36, is_fraud=None)] * 20
        + [make_silver_row(None)]
    )
    drift = {
        feature: tuple(metrics)
        for feature, *metrics in collect_rows(
            compute_feature_drift(create_df(spark, rows, SILVER_SCHEMA), Fold(at(24)))
        )
    }
    training_dist = np.array([30.5, 10.5]) / 41
    recent_dist = np.array([0.5, 20.5]) / 21
    expected_psi = (
        (recent_dist - training_dist) * np.log(recent_dist / training_dist)
    ).sum()
    assert drift.pop("hour_of_day") == (40, 20, pytest.approx(expected_psi), 0.0, True)
    assert {(psi, has_drifted) for _, _, psi, _, has_drifted in drift.values()} == {
        (0.0, False)
    }


def test_drift_counts_every_timestamped_row(spark, data_dir):
    timestamped_count = (
        read_table(spark, data_dir, "silver_txns").dropna(subset=["txn_ts"]).count()
    )
    drift = queries.fraud_feature_drift(spark, data_dir).collect()
    assert {row.training_rows + row.recent_rows for row in drift} == {timestamped_count}
    assert all(0 <= row.stability_index < np.inf for row in drift)
