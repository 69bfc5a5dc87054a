"""Exploratory analysis of raw data: a preview, a working table for analysts and a profiling report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
)

from tallylake.functions.clock import step_to_timestamp
from tallylake.functions.columns import all_of, named
from tallylake.functions.parsing import parse_field
from tallylake.functions.records import record_time
from tallylake.operators.quantiles import box_plot, distribution
from tallylake.plans import cleaning
from tallylake.profiling import columns, frequencies
from tallylake.profiling.first_look import first_look, unreadable_files
from tallylake.schemas import (
    ARRIVAL_ORDER,
    LINE_POSITION_SCHEMA,
    RECORD_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
)
from tallylake.session import run_concurrently
from tallylake.sources.csv_files import LandedCsvParser, raw_format, read_lines
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import store

OVERVIEW_SECTION = "overview"


def preview(raw: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first (``head``) and last (``tail``) rows in arrival order, with a timestamp derived from the step.

    The rows are located using only the arrival columns. Their fields are then read only from the matching Parquet pages.
    """

    def take_rows(side: str, ascending: bool) -> DataFrame:
        positions = (
            raw.select(*ARRIVAL_ORDER)
            .orderBy(*ARRIVAL_ORDER, ascending=ascending)
            .take(rows)
        )
        candidates = raw.filter(
            all_of(
                col(key).isin([position[key] for position in positions])
                for key in LINE_POSITION_SCHEMA.names
            )
        )
        top_rows = candidates.orderBy(*ARRIVAL_ORDER, ascending=ascending).limit(rows)
        sorted_rows = top_rows.agg(
            sort_array(collect_list(struct(*ARRIVAL_ORDER, *RECORD_FIELDS))).alias(
                "rows"
            )
        )
        numbered = sorted_rows.select(posexplode("rows").alias("at", "row"))
        return numbered.select(*named(side=lit(side), ordinal=col("at") + 1), "row.*")

    return (
        take_rows("head", True)
        .unionByName(take_rows("tail", False))
        .drop("arrived_at")
        .withColumn("txn_ts", record_time())
    )


def fill_with_median(rows: DataFrame, column: str) -> DataFrame:
    """Impute nulls in a numeric column with its exact median, and flag them in ``<column>_was_missing``."""
    summary = distribution(rows, column, [], {"median": 0.5}).first()
    median = lit(summary["median"] if summary else None)
    return rows.withColumns(
        {
            column: coalesce(column, median),
            f"{column}_was_missing": col(column).isNull(),
        }
    )


def working_table(raw: DataFrame) -> DataFrame:
    """Cast and deduplicate all records, impute missing amounts, and add the log amount and timestamp.

    Missing or malformed values become null, including empty types and account codes. Unlike cleaning, this
    drops only duplicates, and detects them on parsed values instead of raw strings.
    """
    imputed = fill_with_median(
        materialize(_cast_and_deduplicate(raw), "working-table"), "amount"
    )
    return cleaning.with_amount_log(imputed).withColumn(
        "txn_ts", step_to_timestamp("step")
    )


def write_report(
    spark: SparkSession,
    raw_location: str,
    report_folder: str,
    file_format: str | None = None,
) -> dict[str, DataFrame]:
    """Profile raw data and write each section of the report as a small table. Returns the written sections.

    The data is parsed once and materialized as raw strings and typed values, so each section reads only the columns
    it needs. CSV files with any header get a ``first_look`` section; those with the record fields get all sections.
    """
    if raw_format(spark, raw_location, file_format) == "csv":
        lines = read_lines(spark, raw_location)
        parsed = _parse_and_materialize(
            LandedCsvParser(lines).records().select(*RECORD_FIELDS)
        )
        format_sections = {
            "first_look": partial(first_look, lines),
            "unreadable_files": partial(unreadable_files, lines),
        }
    else:
        parsed = _parse_and_materialize(spark.read.parquet(str(raw_location)))
        format_sections = {"column_types": partial(columns.infer_types, parsed)}
        if set(ARRIVAL_ORDER) <= set(parsed.columns):
            format_sections["preview"] = partial(preview, parsed)
    typed = parsed.select(
        *(nullif(field, lit("")).alias(field) for field in TEXT_FIELDS), "values.*"
    )

    def write_sections(**sections: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        def write_section(name: str) -> DataFrame:
            return store(sections[name](), join_path(report_folder, name))

        return dict(
            zip(
                sections,
                run_concurrently(
                    spark, *(partial(write_section, name) for name in sections)
                ),
            )
        )

    def write_raw_sections() -> dict[str, DataFrame]:
        return write_sections(
            overview=lambda: columns.count_missing_by_stage(parsed),
            numeric_summary=lambda: columns.describe_numeric(typed, TYPED_FIELDS),
            text_summary=lambda: columns.describe_text(parsed, TEXT_FIELDS),
            text_widths=lambda: columns.text_widths(parsed),
            **format_sections,
        )

    def write_deduplicated_sections() -> dict[str, DataFrame]:
        deduplicated = materialize(
            cleaning.rename_to_silver(typed.distinct()).select(
                "type", "amount", "is_fraud"
            )
        )
        return write_sections(
            class_shares=lambda: frequencies.class_shares(deduplicated),
            type_frequencies=lambda: frequencies.type_frequencies(deduplicated),
            fraud_type_frequencies=lambda: frequencies.fraud_type_frequencies(
                deduplicated
            ),
            amount_box_plot=lambda: box_plot(
                frequencies.filter_box_plot_rows(
                    fill_with_median(deduplicated, "amount")
                ),
                "amount",
                ["is_fraud"],
            ),
        )

    raw_sections, deduplicated_sections = run_concurrently(
        spark, write_raw_sections, write_deduplicated_sections
    )
    return raw_sections | deduplicated_sections


def _parse_and_materialize(raw: DataFrame) -> DataFrame:
    parsed_values = struct(*(parse_field(field).alias(field) for field in TYPED_FIELDS))
    available_columns = [
        name for name in (*ARRIVAL_ORDER, *RECORD_FIELDS) if name in raw.columns
    ]
    return materialize(
        raw.select(*available_columns, parsed_values.alias("values")), "parsed"
    )


def _cast_and_deduplicate(raw: DataFrame) -> DataFrame:
    text_columns = {field: nullif(field, lit("")) for field in TEXT_FIELDS}
    return cleaning.deduplicate_records(
        cleaning.convert_types(raw).withColumns(text_columns)
    )
