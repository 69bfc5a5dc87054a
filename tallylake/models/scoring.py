"""Batch scoring of newly delivered raw records with a saved model."""

from pyspark.sql import DataFrame

from tallylake.functions.clock import day_of
from tallylake.functions.columns import named
from tallylake.functions.measures import count_where, build_measures
from tallylake.functions.money import total
from tallylake.functions.text import canonical_type
from tallylake.models import classifier
from tallylake.models.store import load_model
from tallylake.plans import cleaning
from tallylake.session import run_concurrently
from tallylake.sources.storage import join_path
from tallylake.sources.tables import store, write_table


def score_deliveries(
    raw_df: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Clean and score raw records, and return the written scores.

    Writes ``scores``, ``quarantine`` (malformed rows) and ``predicted_by_day`` (for dashboards) to the output folder.
    """

    def write_scores() -> DataFrame:
        scored_df = classifier.score(
            load_model(raw_df.sparkSession, model_folder), cleaning.clean(raw_df)
        )
        return store(scored_df, join_path(output_folder, "scores"))

    def write_quarantine() -> None:
        write_table(
            cleaning.get_malformed_rows(raw_df), join_path(output_folder, "quarantine")
        )

    scores_df, _ = run_concurrently(raw_df.sparkSession, write_scores, write_quarantine)
    write_table(
        predicted_by_day(scores_df), join_path(output_folder, "predicted_by_day")
    )
    return scores_df


def predicted_by_day(scores_df: DataFrame) -> DataFrame:
    """Aggregate the count and amount of all transactions and of predicted frauds by day and canonical type."""
    return scores_df.groupBy(*named(day=day_of("txn_ts"), type=canonical_type())).agg(
        *build_measures("txn_count", "amount_total"),
        *named(
            predicted_count=count_where("predicted_fraud"),
            predicted_amount=total("amount", "predicted_fraud"),
        ),
    )
