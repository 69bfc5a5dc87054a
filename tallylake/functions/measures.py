"""Shared aggregate measures, defined once to keep them consistent across fraud reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.functions.money import total


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def count_where(condition: ColumnOrName) -> Column:
    """Count the rows where the condition is true. Unlike ``count_if``, this evaluates the condition only once."""
    return count(when(as_column(condition), True))


def sum_counts(count_col: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    count_col = as_column(count_col)
    return coalesce(
        F.sum(count_col if where is None else when(as_column(where), count_col)), lit(0)
    )


_MEASURES = {
    "txn_count": lambda: count("*"),
    "labelled_count": lambda: count("is_fraud"),
    "fraud_count": lambda: count_where("is_fraud"),
    "flagged_count": lambda: count_where("is_flagged_fraud"),
    "amount_total": lambda: total("amount"),
    "amount_max": lambda: F.max("amount"),
    "fraud_amount": lambda: total("amount", where="is_fraud"),
    "fraud_rate": lambda: safe_divide(count_where("is_fraud"), count("is_fraud")),
}


def build_measures(*names: str) -> list[Column]:
    """Build the named aggregates over ``amount`` (rounded to cents), ``is_fraud`` and ``is_flagged_fraud``.

    ``fraud_rate`` is computed over labelled rows only, so unlabelled rows do not dilute it.
    """
    return [_MEASURES[name]().alias(name) for name in names]


def roll_up_measures(*names: str) -> list[Column]:
    """Build aggregates that roll up counts and monetary totals from ``build_measures`` to a coarser grain."""
    return [
        (sum_counts(name) if name.endswith("_count") else total(name)).alias(name)
        for name in names
    ]
