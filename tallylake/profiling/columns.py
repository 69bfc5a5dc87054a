"""Column-level profiles. Each returns one row per column, identified by ``column_name``."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    substring,
    when,
)

from tallylake.functions.columns import ColumnOrName, named
from tallylake.functions.measures import sum_counts, count_where
from tallylake.functions.records import record_digest
from tallylake.functions.text import is_non_empty
from tallylake.operators.quantiles import SKETCH_ACCURACY, distribution
from tallylake.schemas import FIELD_MAX_LENGTHS, RECORD_FIELDS

SUMMARY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
LIKELY_TYPE_PERCENT = 99
KIND_COUNT_COLUMNS = ("missing_count", "integer_count", "number_count", "text_count")
# Possessive quantifiers prevent backtracking, so matching stays linear on long strings.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]{1,18}+ *+\z"


def aggregate_per_column(
    rows: DataFrame,
    columns: Iterable[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the aggregates that ``build_aggs`` returns for each column, in a single pass."""
    profiles = [
        struct(*named(column_name=lit(name), **build_aggs(name))) for name in columns
    ]
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_table(rows: DataFrame) -> DataFrame:
    """Return the ordinal position, data type, row count and non-null count of every column."""
    dtypes = dict(rows.dtypes)

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "ordinal": lit(rows.columns.index(name) + 1),
            "data_type": lit(dtypes[name]),
            "row_count": count("*"),
            "non_null_count": count(name),
        }

    return aggregate_per_column(rows, rows.columns, build_aggs)


def count_missing_by_stage(raw: DataFrame) -> DataFrame:
    """Count null, empty and non-empty values per record field, before (``raw``) and after (``distinct``) deduplication."""
    flag_by_metric = {"null_count": "n", "empty_count": "e", "filled_count": "f"}
    # Shuffle only the digest and a one-character flag per field, rather than the full values.
    field_flags = [
        when(col(name).isNull(), "n").when(col(name) == "", "e").otherwise("f")
        for name in RECORD_FIELDS
    ]
    record_counts = raw.groupBy(
        record_digest(), concat(*field_flags).alias("shape")
    ).agg(count("*").alias("copies"))
    pattern_counts = record_counts.groupBy("shape").agg(
        *named(raw=F.sum("copies"), distinct=count("*"))
    )
    profiles = [
        struct(
            *named(
                stage=lit(stage), column_name=lit(name), row_count=sum_counts(stage)
            ),
            *(
                sum_counts(stage, substring("shape", position, 1) == flag).alias(metric)
                for metric, flag in flag_by_metric.items()
            ),
        )
        for stage in ("raw", "distinct")
        for position, name in enumerate(RECORD_FIELDS, start=1)
    ]
    return pattern_counts.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def describe_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of finite values. Booleans count as 1 and 0."""
    values = _unpivot(rows, [col(name).cast("double") for name in columns])
    summary = _with_column_names(
        columns,
        distribution(values, "value", ["place"], SUMMARY_QUANTILES),
        "value_count",
    )
    return summary.select(
        "column_name", "value_count", "mean", "stddev", "min", *SUMMARY_QUANTILES, "max"
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, exact distinct count and mode of non-empty strings. Ties resolve to the smallest value."""
    values = _unpivot(rows, columns).filter(is_non_empty("value"))
    counts = values.groupBy("place", "value").agg(count("*").alias("rows"))
    aggs = named(
        value_count=F.sum("rows"),
        distinct_count=count("*"),
        top_value=F.min(struct(-col("rows"), "value"))["value"],
        top_count=F.max("rows"),
    )
    return _with_column_names(
        columns,
        counts.groupBy("place").agg(*aggs),
        "value_count",
        "distinct_count",
        "top_count",
    )


def text_widths(
    rows: DataFrame, max_lengths: Mapping[str, int] = FIELD_MAX_LENGTHS
) -> DataFrame:
    """Return each column's longest value and the number of values that exceed the data model's length limit."""

    def build_aggs(name: str) -> dict[str, Column]:
        length = F.length(name)
        longest = F.min(when(col(name).isNotNull(), struct(-length, name)))[name]
        return {
            "max_length": F.max(length),
            "longest_value": longest,
            "model_width": lit(max_lengths[name]),
            "too_long_count": count_where(length > max_lengths[name]),
        }

    return aggregate_per_column(rows, max_lengths, build_aggs)


def infer_types(rows: DataFrame, columns: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Infer the type that fits all non-empty values of a column (``inferred_type``) and over 99% of them (``likely_type``)."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            count_column: count_where(expr(f"`{name}` = {kind}"))
            for kind, count_column in enumerate(KIND_COUNT_COLUMNS)
        }

    classified = rows.select(*(classify_text(name).alias(name) for name in columns))
    return aggregate_per_column(classified, columns, build_aggs).withColumns(
        inferred_type_columns()
    )


def classify_text(name: str) -> Column:
    """Classify a string as missing, integer, number or text, returned as an index into ``KIND_COUNT_COLUMNS``."""
    return expr(f"""
        case when coalesce(`{name}`, '') = '' then 0 when `{name}` rlike r'{INTEGER_PATTERN}' then 1
            when `{name}` rlike r'{NUMBER_PATTERN}' then 2 else 3 end
    """)


def inferred_type_columns() -> dict[str, Column]:
    """Build the ``inferred_type`` and ``likely_type`` expressions from ``KIND_COUNT_COLUMNS``."""
    _, integer_count, number_count, text_count = map(col, KIND_COUNT_COLUMNS)
    non_empty_count = integer_count + number_count + text_count
    inferred_type = (
        when((text_count > 0) | (non_empty_count == 0), "string")
        .when(number_count > 0, "double")
        .otherwise("bigint")
    )
    likely_type = (
        when(100 * integer_count > LIKELY_TYPE_PERCENT * non_empty_count, "bigint")
        .when(
            100 * (integer_count + number_count)
            > LIKELY_TYPE_PERCENT * non_empty_count,
            "double",
        )
        .otherwise("string")
    )
    return {"inferred_type": inferred_type, "likely_type": likely_type}


def approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per column and percentile, in one pass with mergeable sketches. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "value_count": count(name),
            "estimates": percentile_approx(name, fractions, SKETCH_ACCURACY),
        }

    exploded_percentiles = posexplode(lit(list(percentiles))).alias("at", "percent")
    estimates = aggregate_per_column(rows, columns, build_aggs).select(
        "*", exploded_percentiles
    )
    return estimates.select(
        "column_name",
        "percent",
        "value_count",
        get("estimates", "at").alias("estimate"),
    )


def _unpivot(rows: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Unpivot the columns to one row per ``value``, with the index of its source column in ``place``."""
    return rows.select(posexplode(array(*columns)).alias("place", "value"))


def _with_column_names(
    columns: Sequence[str], summary: DataFrame, *count_columns: str
) -> DataFrame:
    """Replace the indexes in an unpivoted summary with column names. Columns without values get 0 in ``count_columns``."""
    one_row = summary.sparkSession.range(1, numPartitions=1)
    column_names = one_row.select(
        posexplode(lit(list(columns))).alias("place", "column_name")
    )
    return (
        column_names.join(summary, "place", "left")
        .drop("place")
        .fillna(0, subset=list(count_columns))
    )
