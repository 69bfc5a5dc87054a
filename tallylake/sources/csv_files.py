"""Readers and parsers for raw record CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    count,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tallylake.functions.clock import to_utc_ntz
from tallylake.functions.columns import named
from tallylake.operators.lookup import lookup_join
from tallylake.schemas import CORRUPT_RECORD_COLUMN, RECORD_FIELDS, build_schema
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import find_first_file_name

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# A field is either fully enclosed in one pair of double quotes or contains no quotes.
FIELD_PATTERN = r'"[^"]*+"|[^",]*+'
LINE_PATTERN = (
    rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(RECORD_FIELDS) - 1}}}\z"
)
QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+"(?![^,])'
# Disable column pruning: Spark only detects a wrong field count when it parses every field.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}


def read_csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Read trusted CSV files that share one header, with all fields as strings. A header mismatch fails the job.

    A line with the wrong field count is preserved in ``broken_line``, and its record fields are null.
    For untrusted files, use ``read_lines`` and ``LandedCsvParser``, which also validate quoting and each header.
    """
    header = spark.read.csv(str(location), header=True).columns
    schema = build_schema(
        **dict.fromkeys([*header, CORRUPT_RECORD_COLUMN], StringType())
    )
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(str(location))
        .select(*checked_record_columns())
    )


def checked_record_columns() -> list[Column]:
    """Return the record columns (null if corrupt) and ``broken_line`` for rows read with ``CSV_OPTIONS``."""
    fields = {
        field: when(isnull(CORRUPT_RECORD_COLUMN), col(field))
        for field in RECORD_FIELDS
    }
    return [*named(**fields), col(CORRUPT_RECORD_COLUMN)]


def raw_format(
    spark: SparkSession, location: str, file_format: str | None = None
) -> str:
    """Return ``parquet`` or ``csv``, inferring the format from the first file name if none is given."""
    if file_format not in (None, "csv", "parquet"):
        raise ValueError(f"unknown file format: {file_format}")
    return file_format or (
        "csv"
        if "csv" in find_first_file_name(spark, location).lower().split(".")[-2:]
        else "parquet"
    )


def read_raw(
    spark: SparkSession, location: str, file_format: str | None = None
) -> DataFrame:
    """Read raw records from CSV or Parquet, as resolved by ``raw_format``."""
    is_csv = raw_format(spark, location, file_format) == "csv"
    return (
        read_csv_records(spark, location)
        if is_csv
        else spark.read.parquet(str(location))
    )


def file_arrival_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return to_utc_ntz("_metadata.file_modification_time")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory as ``source_file``, ``line_no`` (1-based), ``arrived_at`` and ``line_text``.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by the
    line count of the file's preceding blocks.
    """
    text_df = spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    block = struct(
        *named(file="_metadata.file_path", start="_metadata.file_block_start")
    )
    columns = named(
        block=block,
        serial=monotonically_increasing_id(),
        arrived_at=file_arrival_time(),
        line_text="value",
    )
    lines = materialize(text_df.select(*columns), "lines")
    block_stats = lines.groupBy("block").agg(
        *named(first_serial=F.min("serial"), lines=count("*"))
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("block.file").orderBy("block.start")
    ) - col("lines")
    block_offsets = materialize(
        block_stats.select(
            "block", (preceding_lines + 1 - col("first_serial")).alias("shift")
        )
    )
    return lookup_join(lines, {"block": block_offsets}, "inner").select(
        *named(source_file="block.file", line_no=col("serial") + col("shift")),
        "arrived_at",
        "line_text",
    )


class LandedCsvParser:
    """Parse the lines of landed CSV files into valid records and rejects.

    Each file has its own header, which must list exactly the eleven record fields, in any order.
    Spark's CSV reader is unsuitable: it applies one header to all files and silently repairs malformed quoting.
    """

    def __init__(self, lines: DataFrame):
        self._origin = [name for name in lines.columns if name != "line_text"]
        lines = lines.withColumn("text", normalized_line_text())
        self._lines = lookup_join(
            lines, {"source_file": materialize(_parse_valid_headers(lines), "headers")}
        )

    def records(self) -> DataFrame:
        """Return the valid data lines, each parsed into its eleven fields. Empty fields are null."""
        valid_df = self._lines.filter(
            col("positions").isNotNull()
            & (col("line_no") > 1)
            & _is_valid_line(col("text"))
        )
        split_df = valid_df.select(
            *self._origin, "positions", _fields(col("text")).alias("fields")
        )
        record_columns = [
            nullif(
                btrim(get("fields", col("positions")[field]), lit('"')), lit("")
            ).alias(field)
            for field in RECORD_FIELDS
        ]
        return split_df.select(*self._origin, *record_columns)

    def rejects(self) -> DataFrame:
        """Return the lines that are neither records nor valid headers, unmodified, with a rejection ``reason``."""
        text = col("text")
        has_invalid_header = col("positions").isNull()
        reason = (
            when(has_invalid_header, "bad_header")
            .when(text == "", "empty_line")
            .when(
                regexp_replace(text, QUOTED_FIELD_PATTERN, "").contains('"'),
                "bad_quoting",
            )
            .otherwise("wrong_field_count")
        )
        rejected_df = self._lines.filter(has_invalid_header | ~_is_valid_line(text))
        return rejected_df.select(*self._origin, "line_text", reason.alias("reason"))


def normalized_line_text() -> Column:
    """Strip a trailing carriage return from ``line_text``, and the byte-order mark from line 1."""
    text = col("line_text")
    text = when(
        col("line_no") == 1, regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    ).otherwise(text)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def is_well_quoted(line: Column) -> Column:
    """Check whether a line has valid quoting, regardless of its field count."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )


def split_csv_line(line: Column) -> Column:
    """Split a line with valid quoting into fields and strip their quotes."""
    unquoted = transform(_fields(line), lambda field: btrim(field, lit('"')))
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``positions`` of the record fields for each file with a valid header."""
    first_lines = lines.filter((col("line_no") == 1) & _is_valid_line(col("text")))
    headers = first_lines.select(
        "source_file", split_csv_line(col("text")).alias("names")
    )
    positions = [
        (array_position("names", field) - 1).cast("int").alias(field)
        for field in RECORD_FIELDS
    ]
    valid_headers = headers.filter(sort_array("names") == lit(sorted(RECORD_FIELDS)))
    return valid_headers.select("source_file", struct(*positions).alias("positions"))


def _is_valid_line(line: Column) -> Column:
    return line.rlike(LINE_PATTERN)


def _fields(line: Column) -> Column:
    """Split a valid line into fields, preserving their quotes."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(line.contains('"'), quoted).otherwise(split(line, ","))
