"""Time-based validation and model selection for fraud models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint, struct, when

from tallylake.functions.clock import timestamp_ntz_literal
from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts, safe_divide
from tallylake.models import classifier
from tallylake.models.classifier import Ensemble
from tallylake.models.examples import aggregate_examples
from tallylake.models.store import save_model
from tallylake.session import run_concurrently
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import create_small_df, store

TRAINING, VALIDATION = "training", "validation"
SELECTION_SCHEMA = (
    "model string, max_depth int, fold int, train_rows bigint, validation_rows bigint,"
    " validation_frauds bigint, roc_area double, chosen boolean"
)


@dataclass(frozen=True)
class Fold:
    """A time-based split: train on rows before ``start`` and validate on rows in ``[start, end)``.

    A random split would leak data by putting the two legs of one fraud in different sets. Rows with a null
    timestamp are excluded from both sets.
    """

    start: datetime
    end: datetime | None = None

    def is_validation(self) -> Column:
        from_start = col("txn_ts") >= timestamp_ntz_literal(self.start)
        return (
            from_start
            if self.end is None
            else from_start & (col("txn_ts") < timestamp_ntz_literal(self.end))
        )

    def side(self) -> Column:
        return when(col("txn_ts") < timestamp_ntz_literal(self.start), TRAINING).when(
            self.is_validation(), VALIDATION
        )


def split_examples(silver: DataFrame, fold: Fold) -> tuple[DataFrame, DataFrame]:
    """Return the weighted training and validation examples, computed in a single scan of Silver."""
    return _split_train_validation(
        aggregate_examples(silver, fold.side().alias("side")), "side"
    )


def area_under(scored_examples: DataFrame, curve: str) -> float:
    """Compute the exact area under the ``ROC`` or precision-recall (``PR``) curve."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score",
        weightCol="copies",
        metricName=f"areaUnder{curve}",
        numBins=0,
    )
    return evaluator.evaluate(
        scored_examples.withColumn("label", col("is_fraud").cast("double"))
    )


def train_and_validate(
    silver: DataFrame, ensemble: Ensemble, fold: Fold, folder: str
) -> tuple[DataFrame, JournalEntry]:
    """Train a model and write the ``model``, its ``scores`` for all held-out rows, and a ``report`` of ROC and PR AUC.

    Returns the written scores and the report.
    """
    spark = silver.sparkSession
    train_df, validation_df = split_examples(silver, fold)
    model = classifier.fit(train_df, ensemble)
    scored_df = classifier.score(model, silver.filter(fold.is_validation()))
    scored_examples = classifier.score_examples(model, validation_df)
    scores_df, roc_auc, pr_auc, _ = run_concurrently(
        spark,
        partial(store, scored_df, join_path(folder, "scores")),
        partial(area_under, scored_examples, "ROC"),
        partial(area_under, scored_examples, "PR"),
        partial(save_model, spark, model, join_path(folder, "model")),
    )
    report = Journal(spark, join_path(folder, "report"))
    return scores_df, report.append(
        model=ensemble.kind, roc_area=roc_auc, precision_recall_area=pr_auc
    )


def compute_threshold_metrics(scored_examples: DataFrame) -> DataFrame:
    """Compute true and false positives, precision and recall at each inclusive score threshold 0%, 1%, ... 100%."""
    threshold_col = "threshold_percent"
    # Find the highest threshold each score meets. Use the division that defines the thresholds so rounding matches.
    nearest_percent = rint(col("score") * 100).cast("int")
    max_threshold = when(
        col("score") >= nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    counts_df = scored_examples.groupBy(max_threshold.alias(threshold_col)).agg(
        *named(
            frauds=sum_counts("copies", "is_fraud"),
            others=sum_counts("copies", ~col("is_fraud")),
        )
    )
    thresholds_df = counts_df.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias(threshold_col)
    )

    cumulative_window = Window.orderBy(desc(threshold_col))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    confusion_counts = named(
        positives=F.sum("frauds").over(total_window),
        negatives=F.sum("others").over(total_window),
        true_positives=F.sum("frauds").over(cumulative_window),
        false_positives=F.sum("others").over(cumulative_window),
    )
    metrics_df = (
        thresholds_df.join(counts_df, threshold_col, "left")
        .fillna(0)
        .select(threshold_col, *confusion_counts)
    )
    tp = col("true_positives")
    return metrics_df.withColumns(
        {
            "precision": safe_divide(tp, tp + col("false_positives")),
            "recall": safe_divide(tp, "positives"),
        }
    )


def select_model(
    silver: DataFrame,
    candidates: Sequence[Ensemble],
    folds: Sequence[Fold],
    model_folder: str,
) -> DataFrame:
    """Cross-validate the candidates, then refit the best on all labelled, timestamped rows and save it.

    The best candidate has the highest mean ROC AUC. A fold's AUC is null if its training or validation set lacks
    a class. Silver is scanned only once, and candidates with the same layout share each fold's training rows.
    Returns one row per candidate and fold.
    """
    spark = silver.sparkSession
    fold_cols = {number: f"fold_{number}" for number in range(1, len(folds) + 1)}
    split_labels = [
        fold.side().alias(column) for fold, column in zip(folds, fold_cols.values())
    ]
    examples_df = aggregate_examples(
        silver.filter(col("txn_ts").isNotNull()), *split_labels
    )
    fold_sizes = dict(
        zip(
            fold_cols,
            examples_df.agg(*map(_fold_size_aggregates, fold_cols.values())).first(),
        )
    )

    def evaluate_candidate(
        candidate: Ensemble, rows: DataFrame, validation_df: DataFrame
    ) -> float:
        return area_under(
            classifier.score_examples(
                classifier.fit_rows(rows, candidate), validation_df
            ),
            "ROC",
        )

    def evaluate_group(
        layout: tuple[int, int], fold: int
    ) -> dict[Ensemble, float | None]:
        layout_candidates = [
            candidate for candidate in candidates if candidate.layout() == layout
        ]
        size = fold_sizes[fold]
        if not (
            0 < size.train_frauds < size.train_rows
            and 0 < size.validation_frauds < size.validation_rows
        ):
            return dict.fromkeys(layout_candidates)
        train_df, validation_df = _split_train_validation(examples_df, fold_cols[fold])
        with classifier.training_rows(train_df, layout_candidates[0]) as rows:
            return dict(
                zip(
                    layout_candidates,
                    run_concurrently(
                        spark,
                        *(
                            partial(evaluate_candidate, candidate, rows, validation_df)
                            for candidate in layout_candidates
                        ),
                    ),
                )
            )

    trials = [(candidate, fold) for candidate in candidates for fold in fold_cols]
    groups = sorted({(candidate.layout(), fold) for candidate, fold in trials})
    aucs_by_group = dict(
        zip(
            groups,
            run_concurrently(
                spark, *(partial(evaluate_group, *group) for group in groups)
            ),
        )
    )
    aucs = {
        (candidate, fold): aucs_by_group[candidate.layout(), fold][candidate]
        for candidate, fold in trials
    }

    def mean_auc(candidate: Ensemble) -> float:
        return fmean(
            [
                aucs[candidate, fold]
                for fold in fold_cols
                if aucs[candidate, fold] is not None
            ]
            or [0.0]
        )

    best_candidate = max(candidates, key=mean_auc)
    save_model(spark, classifier.fit(examples_df, best_candidate), model_folder)
    results = [
        {
            "model": candidate.kind,
            "max_depth": candidate.max_depth,
            "fold": fold,
            **fold_sizes[fold].asDict(),
            "roc_area": aucs[candidate, fold],
            "chosen": candidate == best_candidate,
        }
        for candidate, fold in trials
    ]
    return create_small_df(spark, results, SELECTION_SCHEMA)


def _split_train_validation(
    examples_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    return examples_df.filter(col(column) == TRAINING), examples_df.filter(
        col(column) == VALIDATION
    )


def _fold_size_aggregates(column: str) -> Column:
    is_training = col(column) == TRAINING
    is_validation = col(column) == VALIDATION
    sizes = named(
        train_rows=sum_counts("copies", is_training),
        train_frauds=sum_counts("copies", is_training & col("is_fraud")),
        validation_rows=sum_counts("copies", is_validation),
        validation_frauds=sum_counts("copies", is_validation & col("is_fraud")),
    )
    return struct(*sizes)
