"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.money import money_or_null
from tallylake.functions.text import canonical_type
from tallylake.lake import read_table, resolve_table_path
from tallylake.plans import cleaning
from tallylake.profiling import categories, columns, exploration, frequencies
from tallylake.profiling.first_look import first_look
from tallylake.schemas import MONEY_COLUMNS, TEXT_FIELDS, TYPED_FIELDS
from tallylake.sources.scratch import new_scratch_dir

PROFILE_PERCENTS = (1, 25, 50, 75, 99)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report for the raw records and return its overview of shape and missing values."""
    bronze_path = resolve_table_path(spark, data_dir, "bronze_txns")
    return exploration.write_report(
        spark, bronze_path, new_scratch_dir(spark, "report"), "parquet"
    )[exploration.OVERVIEW_SECTION]


def exploration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records prepared for exploratory analysis."""
    return exploration.working_table(read_table(spark, data_dir, "bronze_txns"))


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five raw rows."""
    return exploration.preview(read_table(spark, data_dir, "bronze_txns"))


def csv_first_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types, and first and last values of each landed CSV file, regardless of its header."""
    return first_look(read_table(spark, data_dir, "landing_lines"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the valid steps, money values and flags in the raw records."""
    return columns.describe_numeric(
        cleaning.convert_types(read_table(spark, data_dir, "bronze_txns")), TYPED_FIELDS
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the most frequent value for the raw transaction types and account codes."""
    return columns.describe_text(
        read_table(spark, data_dir, "bronze_txns"), TEXT_FIELDS
    )


def text_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the maximum lengths of the raw types and account codes with the warehouse column limits."""
    return columns.text_widths(read_table(spark, data_dir, "bronze_txns"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each raw field and count the values that do not conform to it."""
    return columns.infer_types(read_table(spark, data_dir, "bronze_txns"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the transaction type and both accounts of every raw row as category codes."""
    categorical_cols = ["type", "name_orig", "name_dest"]
    renamed_df = cleaning.rename_to_silver(read_table(spark, data_dir, "bronze_txns"))
    dictionaries = categories.write_dictionaries(
        renamed_df, categorical_cols, new_scratch_dir(spark, "categories")
    )
    return categories.encode(
        renamed_df.select("source_file", "line_no", *categorical_cols), dictionaries
    ).drop(*categorical_cols)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class imbalance of the fraud label in Silver."""
    return frequencies.class_shares(read_table(spark, data_dir, "silver_txns"))


def type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transaction types in Silver by descending frequency."""
    return frequencies.type_frequencies(read_table(spark, data_dir, "silver_txns"))


def fraud_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the Silver transaction types that contain fraud, most affected first."""
    return frequencies.fraud_type_frequencies(
        read_table(spark, data_dir, "silver_txns")
    )


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amounts of fraudulent and non-fraudulent transactions."""
    return frequencies.summarize_amounts_by_class(
        read_table(spark, data_dir, "silver_txns")
    )


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for the five money columns in Silver."""
    money_df = read_table(spark, data_dir, "silver_txns").withColumns(
        {name: money_or_null(name) for name in MONEY_COLUMNS}
    )
    return columns.approximate_quantiles(money_df, MONEY_COLUMNS, PROFILE_PERCENTS)


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the destination accounts that appear in at least 0.5% of raw rows."""
    return frequencies.find_heavy_hitters(
        cleaning.rename_to_silver(read_table(spark, data_dir, "bronze_txns")),
        "name_dest",
    )
