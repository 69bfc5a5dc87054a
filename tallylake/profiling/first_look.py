"""Profile CSV files with arbitrary headers, given the lines returned by ``read_lines``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    col,
    collect_list,
    desc,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from tallylake.functions.columns import evaluate_once, named
from tallylake.functions.measures import sum_counts, count_where
from tallylake.operators.lookup import lookup_join
from tallylake.profiling.columns import (
    KIND_COUNT_COLUMNS,
    inferred_type_columns,
    classify_text,
)
from tallylake.sources.csv_files import (
    normalized_line_text,
    is_well_quoted,
    split_csv_line,
)
from tallylake.sources.scratch import materialize

_COLUMN_KEY = ["source_file", "place"]


def first_look(lines: DataFrame, shown: int = 5) -> DataFrame:
    """Return one row per file and header field, with row counts, the inferred type, and the first and last values.

    A line is a record if it is correctly quoted and has as many fields as the header. Type inference uses all records.
    """
    valid_headers = _parse_headers(lines).filter(isnull("reason"))
    headers = materialize(
        valid_headers.select(
            "source_file", split_csv_line(col("header")).alias("names")
        ),
        "headers",
    )
    field_counts = headers.select("source_file", size("names").alias("width"))
    data_lines = lookup_join(
        lines.filter(col("line_no") > 1), {"source_file": field_counts}, "inner"
    ).withColumn("text", normalized_line_text())
    parsed = data_lines.withColumn(
        "values",
        evaluate_once(when(is_well_quoted(col("text")), split_csv_line(col("text")))),
    )
    is_record = array_size("values") == col("width")

    # A malformed line yields one row with a null ``place``, so the same pass also counts skipped lines.
    values = parsed.select(
        "source_file",
        posexplode_outer(when(is_record, col("values"))).alias("place", "value"),
    )
    kind_counts = materialize(
        values.groupBy(*_COLUMN_KEY, classify_text("value").alias("kind")).count(),
        "kinds",
    )
    count_aggs = (
        sum_counts("count", col("kind") == kind).alias(name)
        for kind, name in enumerate(KIND_COUNT_COLUMNS)
    )
    skipped_counts = kind_counts.filter(isnull("place")).select(
        "source_file", col("count").alias("skipped_lines")
    )

    header_fields = headers.select(
        "source_file", posexplode("names").alias("place", "column_name")
    )
    profile = header_fields.join(
        kind_counts.groupBy(*_COLUMN_KEY).agg(*count_aggs), _COLUMN_KEY, "left"
    ).join(skipped_counts, "source_file", "left")
    for name, order in {
        "head_values": asc("line_no"),
        "tail_values": desc("line_no"),
    }.items():
        profile = profile.join(
            _head_or_tail_values(parsed.filter(is_record), order, shown, name),
            _COLUMN_KEY,
            "left",
        )
    missing_count, *non_empty_counts = map(col, KIND_COUNT_COLUMNS)
    return profile.fillna(0).select(
        "source_file",
        *named(
            ordinal=col("place") + 1,
            column_name="column_name",
            record_count=sum(non_empty_counts, missing_count),
        ),
        *named(
            skipped_lines="skipped_lines",
            filled_count=sum(non_empty_counts),
            **inferred_type_columns(),
        ),
        "head_values",
        "tail_values",
    )


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Return the files that ``first_look`` skips because of a missing or invalid header, with the ``reason``."""
    header_counts = lines.groupBy("source_file").agg(
        count_where(col("line_no") == 1).alias("headers")
    )
    files_without_header = header_counts.filter("headers = 0").select(
        "source_file", lit("no_header").alias("reason")
    )
    return files_without_header.union(
        _parse_headers(lines).select("source_file", "reason").dropna()
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header = normalized_line_text()
    reason = when(header == "", "empty_header").when(
        ~is_well_quoted(header), "bad_quoting"
    )
    return lines.filter(col("line_no") == 1).select(
        "source_file", *named(header=header, reason=reason)
    )


def _head_or_tail_values(
    records: DataFrame, order: Column, shown: int, output_column: str
) -> DataFrame:
    """Concatenate the first or last ``shown`` values of each column in each file.

    Spark also applies the row number limit before the shuffle, so no single task processes a whole file.
    """
    row_number = F.row_number().over(Window.partitionBy("source_file").orderBy(order))
    top_rows = records.select(
        "source_file", "line_no", "text", row_number.alias("turn")
    ).filter(col("turn") <= shown)
    values = top_rows.select(
        "source_file",
        "line_no",
        posexplode(split_csv_line(col("text"))).alias("place", "value"),
    )
    ordered_values = sort_array(collect_list(struct("line_no", "value")))["value"]
    return values.groupBy(*_COLUMN_KEY).agg(
        array_join(ordered_values, "|").alias(output_column)
    )
