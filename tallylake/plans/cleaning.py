"""DataFrame transformations that clean raw string records into Silver rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, xxhash64
from pyspark.sql.types import StringType

from tallylake.functions.clock import STEP_ORIGIN, day_of, step_to_timestamp
from tallylake.functions.columns import all_of, evaluate_once, named
from tallylake.functions.measures import sum_counts, count_where
from tallylake.functions.money import log_amount
from tallylake.functions.parsing import parse_field
from tallylake.functions.records import (
    DIGEST_COLUMN,
    is_complete,
    is_plain,
    is_well_formed,
    malformed_fields,
    missing_fields,
    record_digest,
)
from tallylake.functions.text import (
    UNKNOWN,
    canonical_type,
    is_non_empty,
    is_known_type,
)
from tallylake.operators.histories import SkewAwareWindow, sum_before
from tallylake.operators.lookup import lookup_join
from tallylake.schemas import (
    ARRIVAL_ORDER,
    CORRUPT_RECORD_COLUMN,
    DAY_COLUMN,
    FLAG_FIELDS,
    MONEY_FIELDS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    SILVER_COLUMNS,
    SILVER_COLUMN_MAPPING,
    TEXT_FIELDS,
)
from tallylake.sources.scratch import materialize


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows in which any of ``columns`` is null or an empty string."""
    string_cols = _text_columns(df)
    return df.filter(
        all_of(
            is_non_empty(name) if name in string_cols else col(name).isNotNull()
            for name in columns
        )
    )


def deduplicate_records(raw_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of the eleven record fields, ignoring arrival metadata."""
    return raw_df.select(*RECORD_FIELDS).distinct()


def fill_unknown_text(df: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Fill null types and account codes with ``UNKNOWN``. Empty and blank strings are left unchanged."""
    return df.fillna(UNKNOWN, subset=list(columns))


def normalize_type_labels(df: DataFrame) -> DataFrame:
    """Normalize ``type`` to its canonical spelling, keep the original as ``raw_type`` and add an ``is_known`` flag."""
    normalized_df = df.withColumns({"raw_type": col("type"), "type": canonical_type()})
    return normalized_df.withColumn("is_known", is_known_type("type"))


def convert_types(
    df: DataFrame, money_type: str = "double", validated: bool = False
) -> DataFrame:
    """Cast the step, money and flag fields, where present, to numeric and boolean types.

    Malformed strings become null; set ``validated`` to skip that check for rows that have already passed it.
    ``money_type="float"`` halves the size of money columns but loses cent precision above about 131,000.
    """
    target_types = {
        "step": "double",
        **dict.fromkeys(MONEY_FIELDS, money_type),
        **dict.fromkeys(FLAG_FIELDS, "boolean"),
    }
    string_cols = _text_columns(df)
    cast_exprs = {
        field: (
            parse_field(field, validated) if field in string_cols else col(field)
        ).cast(target_type)
        for field, target_type in target_types.items()
        if field in df.columns
    }
    return df.withColumns(cast_exprs)


def with_event_time(df: DataFrame, origin: datetime = STEP_ORIGIN) -> DataFrame:
    """Replace the hour counter ``step`` with the timestamp ``txn_ts`` and its date, ``datetime``."""
    event_time = step_to_timestamp(
        parse_field("step") if "step" in _text_columns(df) else "step", origin
    )
    return (
        df.withColumn("txn_ts", event_time)
        .withColumn("datetime", day_of("txn_ts"))
        .drop("step")
    )


def with_amount_log(rows: DataFrame) -> DataFrame:
    return rows.withColumn("amount_log", log_amount("amount"))


def rename_to_silver(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(SILVER_COLUMN_MAPPING)


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that are complete and have no malformed fields."""
    return raw_df.filter(is_complete() & (is_plain() | is_well_formed()))


def to_silver(
    valid_df: DataFrame, keep: Sequence[str] = (), money_type: str = "double"
) -> DataFrame:
    """Cast and rename valid rows to the Silver schema, with the ``keep`` columns first."""
    typed_df = with_event_time(convert_types(valid_df, money_type, validated=True))
    return rename_to_silver(typed_df).select(*keep, *SILVER_COLUMNS)


def clean(raw_df: DataFrame) -> DataFrame:
    """Validate, deduplicate and convert raw records to Silver rows.

    Deduplication compares the raw strings, so the same amount in two formats yields two rows.
    """
    return to_silver(deduplicate_records(filter_valid_rows(raw_df)))


def to_silver_with_digest(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert all valid rows to Silver, including duplicates, and add the ``record_digest`` of their raw strings."""
    return to_silver(
        filter_valid_rows(raw_df).withColumn(DIGEST_COLUMN, record_digest()),
        keep=[*keep, DIGEST_COLUMN],
    )


def deduplicate_by_first_arrival(
    raw_df: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Return deduplicated Silver rows, each with its digest and the arrival metadata of its first occurrence.

    Uses an aggregate rather than a window so that large groups of duplicates are reduced before the shuffle. Spark
    cannot prune the aggregated struct, so pass only the Silver ``columns`` you need. The day column is always included.
    """
    value_cols = [name for name in columns if name != DAY_COLUMN]
    grouped = to_silver_with_digest(raw_df, keep=ARRIVAL_ORDER).groupBy(
        DIGEST_COLUMN, DAY_COLUMN
    )
    return grouped.agg(
        F.min(struct(*ARRIVAL_ORDER, *value_cols)).alias("first")
    ).select(DIGEST_COLUMN, "first.*", DAY_COLUMN)


def is_corrupt_line(raw_df: DataFrame) -> Column:
    """Check whether a row comes from a CSV line that does not match its header. Its record fields are then all null."""
    return (
        isnotnull(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else lit(False)
    )


def reject_struct(raw_df: DataFrame) -> Column:
    """Return a struct of the row, ``bad_fields`` and ``reason`` for corrupt lines and complete but malformed rows."""

    def build_reject(bad_fields: Column, reason: str) -> Column:
        return struct(
            *raw_df.columns, *named(bad_fields=bad_fields, reason=lit(reason))
        )

    corrupt_case = when(
        is_corrupt_line(raw_df), build_reject(lit(None).cast("string"), "broken_line")
    )
    return corrupt_case.when(
        is_complete() & ~is_well_formed(), build_reject(malformed_fields(), "malformed")
    )


def get_malformed_rows(raw_df: DataFrame) -> DataFrame:
    """Return corrupt lines and complete but malformed rows in their raw form, with ``reason`` and ``bad_fields``."""
    candidates_df = raw_df.filter(is_corrupt_line(raw_df) | ~is_plain())
    return (
        candidates_df.select(evaluate_once(reject_struct(raw_df)).alias("reject"))
        .dropna()
        .select("reject.*")
    )


def flag_duplicate_candidates(raw_df: DataFrame) -> DataFrame:
    """Add a ``may_repeat`` flag that is true for every duplicated row, with rare false positives from hash collisions.

    This shuffles only an 8-byte hash per row, so the more expensive exact comparison can be limited to the candidates.
    """
    hashed_df = raw_df.withColumn("hash", xxhash64(*RECORD_FIELDS))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter("count > 1"), "repeated"
    )
    return lookup_join(hashed_df, {"hash": duplicate_hashes_df}).select(
        *raw_df.columns, isnotnull("count").alias("may_repeat")
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every raw row excluded from Silver, with the first applicable ``reason`` and its ``bad_fields``.

    Reasons in order of precedence: ``incomplete``, ``duplicate`` (an identical row arrived earlier), ``malformed``.
    """
    invalid_fields = when(is_complete(), malformed_fields()).otherwise(missing_fields())
    flagged_df = flag_duplicate_candidates(raw_df).withColumn(
        "faults", evaluate_once(invalid_fields)
    )
    candidates_df = materialize(
        flagged_df.filter(col("may_repeat") | is_non_empty("faults")), "suspects"
    )
    ranked_df = SkewAwareWindow(candidates_df, RECORD_FIELDS, ARRIVAL_ORDER).accumulate(
        candidates_df, earlier=sum_before(lit(1))
    )
    reason = (
        when(~is_complete(), "incomplete")
        .when(col("earlier") > 0, "duplicate")
        .when(is_non_empty("faults"), "malformed")
    )
    rejected_df = ranked_df.withColumn("reason", reason).dropna(subset=["reason"])
    bad_fields = when(col("reason") != "duplicate", col("faults")).alias("bad_fields")
    return rejected_df.select(
        "source_file", "line_no", "reason", bad_fields, *RECORD_FIELDS
    )


def compute_row_funnel(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the number of records remaining after each cleaning stage."""
    group_keys = named(
        digest=record_digest(), complete=is_complete(), well_formed=is_well_formed()
    )
    return (
        raw_df.groupBy(*group_keys)
        .agg(count("*").alias("copies"))
        .agg(*funnel_aggregates())
    )


def funnel_aggregates() -> list[Column]:
    """Return the funnel aggregates over distinct records with ``copies``, ``complete`` and ``well_formed`` columns."""
    return named(
        rows_read=sum_counts("copies"),
        rows_complete=sum_counts("copies", where="complete"),
        rows_distinct=count_where("complete"),
        rows_valid=count_where(col("complete") & col("well_formed")),
    )


def _text_columns(df: DataFrame) -> set[str]:
    return {field.name for field in df.schema if isinstance(field.dataType, StringType)}
