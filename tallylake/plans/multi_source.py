"""Build a single Silver table from sources that provide the same records in different formats."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, nullif, when

from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts, count_where
from tallylake.functions.records import is_complete
from tallylake.plans import cleaning
from tallylake.schemas import (
    FEED_SCHEMA,
    LANDING_LINES_SCHEMA,
    RECORD_FIELDS,
    SILVER_COLUMNS,
)
from tallylake.session import run_concurrently
from tallylake.sources.csv_files import LandedCsvParser, read_lines
from tallylake.sources.feed import DEAD, LANDED, decode_messages
from tallylake.sources.scratch import materialize
from tallylake.sources.tables import write_table

_PROVENANCE_COLUMNS = ("source_file", "line_no", "message_id")


class Source(NamedTuple):
    """An input source: raw records (``parquet``), landed files (``csv``), their stored ``lines`` or feed ``messages``."""

    name: str
    format: Literal["parquet", "csv", "lines", "messages"]
    location: str


def build_silver_from_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    silver_folder: str,
    quarantine_folder: str,
) -> dict[str, dict[str, int]]:
    """Clean and deduplicate records across all sources and overwrite Silver.

    Each row has a ``<name>_copies`` column per source with its number of occurrences in that source.
    CSV cannot distinguish empty strings from nulls, so empty strings become null in every source. Invalid files,
    lines, messages and malformed records are quarantined with their ``source``, ``place`` and ``reason``.

    Returns per-source counts of records ``read``, dropped as ``incomplete``, and quarantined (``set_aside``).
    """
    names = [source.name for source in sources]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(name.isidentifier() for name in names)
    ):
        raise ValueError(
            f"sources need distinct names that can be part of a column's name, not {names}"
        )
    records_df, unparsed_df = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(*(_open(spark, source) for source in sources))
    )
    source_counts = {name: count_where(col("source") == name) for name in names}

    count_columns = {name: f"{name}_copies" for name in names}
    deduplicated_df = records_df.groupBy(*RECORD_FIELDS).agg(
        *(source_counts[name].alias(count_columns[name]) for name in names)
    )
    metrics = {
        name: array(sum_counts(column), sum_counts(column, ~is_complete()))
        for name, column in count_columns.items()
    }
    observation = Observation()
    valid_df = cleaning.filter_valid_rows(
        deduplicated_df.observe(observation, *named(**metrics))
    )
    silver_df = cleaning.to_silver(valid_df, keep=list(count_columns.values())).select(
        *SILVER_COLUMNS, *count_columns.values()
    )

    rejected_df = unparsed_df.unionByName(
        cleaning.get_malformed_rows(records_df), allowMissingColumns=True
    )
    _, quarantine_metrics = run_concurrently(
        spark,
        lambda: write_table(silver_df, silver_folder),
        lambda: write_table(
            rejected_df, quarantine_folder, counts=array(*source_counts.values())
        ),
    )
    return {
        name: dict(
            zip(
                ("read", "incomplete", "set_aside"),
                (*observation.get[name], quarantined_count),
            )
        )
        for name, quarantined_count in zip(names, quarantine_metrics["counts"])
    }


def _open(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    """Return a source's parsed records, and its unparseable input with ``content`` and ``reason`` columns."""
    if source.format == "parquet":
        records_df = spark.read.parquet(source.location)
        unparsed_df = records_df.limit(0).withColumns(
            dict.fromkeys(("content", "reason"), lit(""))
        )
    elif source.format in ("csv", "lines"):
        read = (
            partial(read_lines, spark)
            if source.format == "csv"
            else spark.read.schema(LANDING_LINES_SCHEMA).parquet
        )
        parser = LandedCsvParser(read(source.location))
        records_df = parser.records()
        unparsed_df = parser.rejects().withColumnRenamed("line_text", "content")
    elif source.format == "messages":
        decoded_df = decode_messages(
            spark.read.schema(FEED_SCHEMA)
            .parquet(source.location)
            .dropDuplicates(["message_id"])
        )
        messages_df = materialize(
            decoded_df.withColumn(
                "payload", when(col("status") == DEAD, col("payload"))
            )
        )
        records_df, dead_letter_df = (
            messages_df.filter(col("status") == status) for status in (LANDED, DEAD)
        )
        unparsed_df = dead_letter_df.withColumnsRenamed(
            {"payload": "content", "status": "reason"}
        )
    else:
        raise ValueError(f"unknown format of the source {source.name}: {source.format}")

    def build_provenance(df: DataFrame) -> list[Column]:
        locator = concat_ws(
            ":", *(name for name in _PROVENANCE_COLUMNS if name in df.columns)
        )
        return named(source=lit(source.name), place=locator)

    normalized_fields = (nullif(field, lit("")).alias(field) for field in RECORD_FIELDS)
    return records_df.select(
        *build_provenance(records_df), *normalized_fields
    ), unparsed_df.select(*build_provenance(unparsed_df), "content", "reason")
