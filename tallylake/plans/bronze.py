"""Ingest landed CSV files into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallylake.schemas import LINE_POSITION_SCHEMA, RECORD_SCHEMA, build_schema
from tallylake.session import run_concurrently
from tallylake.sources.csv_files import LandedCsvParser
from tallylake.sources.tables import write_table

LANDED_RECORD_SCHEMA = build_schema(LINE_POSITION_SCHEMA, RECORD_SCHEMA)


def ingest_landed_files(
    lines_df: DataFrame, bronze_folder: str, quarantine_folder: str
) -> dict[str, int]:
    """Write landed records to Parquet as strings, and quarantine invalid lines and files with a reject reason.

    ``lines_df`` has ``source_file``, ``line_no`` and ``line_text``; use ``read_lines`` to load it from a folder.
    """
    parser = LandedCsvParser(lines_df)
    record_metrics, reject_metrics = run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(parser.records(), bronze_folder, records=count("*")),
        lambda: write_table(
            parser.rejects(), quarantine_folder, rejected_lines=count("*")
        ),
    )
    return record_metrics | reject_metrics
