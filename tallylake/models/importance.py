"""Importance of transaction and account features in the fraud model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallylake.functions.columns import named
from tallylake.functions.measures import safe_divide
from tallylake.models import classifier
from tallylake.models.examples import (
    MISSING_SENTINEL,
    TRANSACTION_FEATURES,
    aggregate_examples,
    unpivot_features,
    share,
)
from tallylake.models.segments import account_activity
from tallylake.operators.lookup import lookup_join
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import create_small_df

# SQL expressions over the output of account_activity.
ACCOUNT_FEATURES = {
    "sent_count": "sent_count",
    "received_count": "received_count",
    "cash_out_share": share("cash_out_count", "nullif(sent_count, 0)"),
}
FEATURES_BY_SUBJECT = {
    "transaction": TRANSACTION_FEATURES,
    "sender": {f"sender_{name}": f"sender.{name}" for name in ACCOUNT_FEATURES},
    "receiver": {f"receiver_{name}": f"receiver.{name}" for name in ACCOUNT_FEATURES},
}
RANKING_SCHEMA = (
    "importance_rank int, feature string, subject string, importance double"
)


def compute_feature_importance(silver: DataFrame) -> DataFrame:
    """Fit a random forest on transaction, sender and receiver features, and return one ranked row per feature.

    ``importance`` is the feature's share of the total impurity decrease. ``fraud_mean`` and ``other_mean`` show the
    direction of its effect. Account features cover the whole period, so the model is explanatory, not predictive.
    """
    subjects = {
        name: subject
        for subject, group in FEATURES_BY_SUBJECT.items()
        for name in group
    }
    features = {
        name: FEATURES_BY_SUBJECT[subject][name] for name, subject in subjects.items()
    }
    examples_df = aggregate_examples(_with_account_features(silver), features=features)
    importances = (
        classifier.fit(examples_df, classifier.FOREST, features)
        .stages[-1]
        .featureImportances.toArray()
    )
    ranking = [
        {
            "importance_rank": rank,
            "feature": name,
            "subject": subjects[name],
            "importance": abs(neg_importance),
        }
        for rank, (neg_importance, name) in enumerate(
            sorted(zip(-importances, features)), start=1
        )
    ]
    ranking_df = create_small_df(silver.sparkSession, ranking, RANKING_SCHEMA)

    values_df = examples_df.select(
        unpivot_features(features), "is_fraud", "copies"
    ).filter(col("value") != MISSING_SENTINEL)
    is_fraud = col("is_fraud")
    means_df = values_df.groupBy("feature").agg(
        *named(
            fraud_mean=_weighted_mean_where(is_fraud),
            other_mean=_weighted_mean_where(~is_fraud),
        )
    )
    return ranking_df.join(means_df, "feature", "left").select(
        *ranking_df.columns, "fraud_mean", "other_mean"
    )


def _with_account_features(silver: DataFrame) -> DataFrame:
    feature_struct = struct(
        *(expr(sql).alias(name) for name, sql in ACCOUNT_FEATURES.items())
    )
    accounts_df = materialize(
        account_activity(silver).select(
            "account_code", feature_struct.alias("figures")
        ),
        "behaviour",
    )
    lookup_tables = {
        "name_orig": accounts_df.toDF("name_orig", "sender"),
        "name_dest": accounts_df.toDF("name_dest", "receiver"),
    }
    return lookup_join(silver, lookup_tables)


def _weighted_mean_where(condition: Column) -> Column:
    weight = when(condition, col("copies"))
    return safe_divide(F.sum(weight * col("value")), F.sum(weight))
