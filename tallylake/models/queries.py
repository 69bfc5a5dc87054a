"""Feature and model queries over the tables in a data directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.lake import read_table
from tallylake.models import evaluation, history_model
from tallylake.models.drift import compute_feature_drift
from tallylake.models.evaluation import Fold
from tallylake.models.importance import compute_feature_importance
from tallylake.models.scoring import score_deliveries
from tallylake.sources.scratch import new_scratch_dir

logger = logging.getLogger(__name__)

LAST_WEEK_FOLD = Fold(datetime(2025, 1, 25))
PREVIOUS_WEEK_FOLD = Fold(datetime(2025, 1, 18), LAST_WEEK_FOLD.start)


def fraud_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transaction and account features by their importance in the fraud model."""
    return compute_feature_importance(_read_silver(spark, data_dir))


def fraud_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the last week and the preceding period."""
    return compute_feature_drift(_read_silver(spark, data_dir), LAST_WEEK_FOLD)


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_txns")
