"""Transaction features and weighted training examples for the fraud models.

Features are not binned here; Spark ML chooses the candidate split thresholds. Rows with identical features and
label are collapsed into one example with a count, so heavily duplicated records take no extra storage.
"""

from collections.abc import Mapping

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tallylake.functions.columns import explode_rows
from tallylake.functions.money import HALF_CENT, MONEY_LIMIT
from tallylake.functions.text import MERCHANT_PREFIX, canonical_type_sql
from tallylake.schemas import KNOWN_TYPES
from tallylake.sources.scratch import materialize

# Replaces null features. It is below any possible difference of amounts, so one tree split isolates these rows.
MISSING_SENTINEL = -10 * MONEY_LIMIT


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio clamped to [0, 1]. It is 1 if the numerator is at least the denominator, even for 0 / 0."""
    return f"if({numerator} >= {denominator}, 1, if({numerator} <= 0, 0, {numerator} / {denominator}))"


# Cleaned inputs, followed by the SQL feature expressions that use them. Both fraud flags are excluded from the inputs.
_INPUT_EXPRESSIONS = {
    "_type": canonical_type_sql("type"),
    "_amount": f"if(abs(amount) < {MONEY_LIMIT}, double(amount), null)",
    "_orig_before": f"if(abs(old_balance_orig) < {MONEY_LIMIT}, old_balance_orig, null)",
    "_orig_after": f"if(abs(new_balance_orig) < {MONEY_LIMIT}, new_balance_orig, null)",
    "_dest_before": f"if(abs(old_balance_dest) < {MONEY_LIMIT}, old_balance_dest, null)",
    "_dest_after": f"if(abs(new_balance_dest) < {MONEY_LIMIT}, new_balance_dest, null)",
}
TRANSACTION_FEATURES = {
    **{f"is_{txn_type.lower()}": f"_type = '{txn_type}'" for txn_type in KNOWN_TYPES},
    "moves_money_out": "_type in ('TRANSFER', 'CASH_OUT')",
    "amount": "_amount",
    "amount_in_whole_thousands": "rint(_amount / 1000) * 1000 = _amount",
    "hour_of_day": "hour(txn_ts)",
    "share_of_orig_balance": share("_amount", "_orig_before"),
    "takes_whole_balance": f"abs(_amount - _orig_before) < {HALF_CENT}",
    "orig_balance_mismatch": f"abs(abs(_orig_after - _orig_before) - _amount) >= {HALF_CENT}",
    "dest_is_merchant": f"startswith(name_dest, '{MERCHANT_PREFIX}')",
    "dest_balance_before": "_dest_before",
    "share_of_dest_balance": share("_amount", "_dest_after"),
    "dest_balance_mismatch": f"abs(abs(_dest_after - _dest_before) - _amount) >= {HALF_CENT}",
}


def feature_column(feature: str) -> str:
    return f"feature_{feature}"


def unpivot_features(features: Mapping[str, str]) -> Column:
    """Return a generator expression for ``select`` that unpivots feature columns into ``feature`` and ``value``."""
    return explode_rows(
        *({"feature": lit(name), "value": feature_column(name)} for name in features)
    )


def build_feature_transformer(
    features: Mapping[str, str] = TRANSACTION_FEATURES,
) -> SQLTransformer:
    """Build the pipeline stage that adds each feature to Silver rows as a non-null double column."""
    inputs = ", ".join(f"{sql} as {name}" for name, sql in _INPUT_EXPRESSIONS.items())
    outputs = (
        f"coalesce(double({sql}), {MISSING_SENTINEL}) as {feature_column(name)}"
        for name, sql in features.items()
    )
    return SQLTransformer(
        statement=f"select *, {', '.join(outputs)} from (select *, {inputs} from __THIS__)"
    )


def aggregate_examples(
    silver: DataFrame,
    *group_cols: Column,
    features: Mapping[str, str] = TRANSACTION_FEATURES,
) -> DataFrame:
    """Aggregate labelled rows into a materialized table of features, ``is_fraud`` and a ``copies`` count.

    ``group_cols`` are extra grouping keys for rows that will be used separately, such as those of different weeks.
    """
    features_df = build_feature_transformer(features).transform(
        silver.filter(col("is_fraud").isNotNull())
    )
    grouped = features_df.groupBy(
        *group_cols, *map(feature_column, features), "is_fraud"
    )
    return materialize(grouped.agg(count("*").alias("copies")), "examples")
