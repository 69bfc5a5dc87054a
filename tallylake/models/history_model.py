"""Fraud model that adds sender and receiver history to the transaction features."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallylake.functions.clock import timestamp_ntz_literal
from tallylake.functions.text import MERCHANT_PREFIX
from tallylake.models import classifier, features
from tallylake.models.classifier import Ensemble
from tallylake.models.evaluation import TRAINING, Fold, area_under
from tallylake.models.examples import TRANSACTION_FEATURES, aggregate_examples
from tallylake.models.store import load_model, save_model
from tallylake.session import run_concurrently
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import store

HISTORY_COLUMNS = (*features.VELOCITY_COLUMNS, *features.RECEIVER_COLUMNS)
FEATURES = {
    **TRANSACTION_FEATURES,
    "amount_log": "log1p(_amount)",
    "orig_balance_change": "_orig_after - _orig_before",
    "dest_balance_change": f"if(startswith(name_dest, '{MERCHANT_PREFIX}'), null, _dest_after - _dest_before)",
    **{name: name for name in HISTORY_COLUMNS},
}


def build_feature_table(silver: DataFrame, fold: Fold) -> DataFrame:
    """Add sender and receiver history features to the timestamped Silver rows.

    To avoid label leakage, only frauds before the start of the fold count as known.
    """
    velocity_df = materialize(features.with_sender_velocity(silver), "senders")
    return features.with_receiver_history(
        velocity_df, is_known=col("txn_ts") < timestamp_ntz_literal(fold.start)
    )


def train_and_score(
    silver: DataFrame, ensemble: Ensemble, fold: Fold, folder: str
) -> tuple[DataFrame, JournalEntry]:
    """Train a model and write the ``features``, the ``model``, its ``scores`` for the held-out rows, and a ``report``.

    Training and scoring share one feature table, and scoring reloads the saved model. Returns the written scores
    and the report, which lists the model's input features and its ROC and PR AUC.
    """
    spark = silver.sparkSession
    model_folder = join_path(folder, "model")
    features_df = store(
        build_feature_table(silver, fold), join_path(folder, "features")
    )
    examples_df = aggregate_examples(
        features_df.filter(fold.side() == TRAINING), features=FEATURES
    )
    save_model(spark, classifier.fit(examples_df, ensemble, FEATURES), model_folder)

    scored_df = classifier.score(
        load_model(spark, model_folder),
        features_df.filter(fold.is_validation()),
        HISTORY_COLUMNS,
    )
    output_cols = [
        "type",
        "name_orig",
        "name_dest",
        "txn_ts",
        "amount",
        *HISTORY_COLUMNS,
        "is_fraud",
    ]
    scores_df = store(
        scored_df.select(*output_cols, "score", "predicted_fraud"),
        join_path(folder, "scores"),
    )
    labelled_df = scores_df.dropna(subset=["is_fraud"]).withColumn("copies", lit(1))
    roc_auc, pr_auc = run_concurrently(
        spark, *(partial(area_under, labelled_df, curve) for curve in ("ROC", "PR"))
    )
    report = {
        "model": ensemble.kind,
        "inputs": list(FEATURES),
        "roc_area": roc_auc,
        "precision_recall_area": pr_auc,
    }
    return scores_df, Journal(spark, join_path(folder, "report")).append(**report)
