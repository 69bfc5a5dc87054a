"""Validation predicates and keys over the eleven string fields of a raw record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from tallylake.functions.clock import day_of, step_to_timestamp
from tallylake.functions.parsing import fast_path_check_sql, is_valid_sql, parse_field
from tallylake.schemas import (
    ARRIVAL_ORDER,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    TYPED_FIELDS,
)

DIGEST_COLUMN = "record_digest"


def is_complete() -> Column:
    """Return true if no required field is null or empty. Never null."""
    return expr(" and ".join(map(_is_filled_sql, REQUIRED_FIELDS)))


def has_malformed_fields(fields: Sequence[str]) -> Column:
    """Return true if any of the given step, money or flag fields is non-empty and has an invalid format. Never null."""
    return expr(" or ".join(map(_is_malformed_sql, fields)))


def is_well_formed() -> Column:
    """Return true if no field is malformed. Never null."""
    return ~has_malformed_fields(TYPED_FIELDS)


def is_plain() -> Column:
    """Return a fast-path check that only well-formed records pass, though some of them fail it. Never null."""
    return expr(fast_path_check_sql(TYPED_FIELDS))


def missing_fields() -> Column:
    """Return the comma-separated names of the required fields that are null or empty."""
    return _concat_matching_names(
        {field: f"not {_is_filled_sql(field)}" for field in REQUIRED_FIELDS}
    )


def malformed_fields() -> Column:
    """Return the comma-separated names of the malformed fields."""
    return _concat_matching_names(
        {field: _is_malformed_sql(field) for field in TYPED_FIELDS}
    )


def record_time() -> Column:
    """Return the timestamp of the record's step, or null if the step is missing or invalid."""
    return step_to_timestamp(parse_field("step"))


def record_day() -> Column:
    return day_of(record_time())


def arrival_sort_key() -> Column:
    """Return a struct that sorts raw rows in arrival order."""
    return struct(*ARRIVAL_ORDER)


def record_digest() -> Column:
    """Return the SHA-256 of the eleven raw fields, used as a 32-byte record key in shuffles, ledgers and state.

    The pipe character escapes itself and marks nulls and field boundaries, so distinct records never serialize identically.
    """
    escaped_fields = ", ".join(
        f"coalesce(replace({field}, '|', '||'), '|0')" for field in RECORD_FIELDS
    )
    return expr(f"unhex(sha2(concat_ws('|,', {escaped_fields}), 256))")


def _is_filled_sql(field: str) -> str:
    return f"({field} is not null and {field} <> '')"


def _is_malformed_sql(field: str) -> str:
    return f"({_is_filled_sql(field)} and not {is_valid_sql(field)})"


def _concat_matching_names(conditions: Mapping[str, str]) -> Column:
    name_exprs = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {name_exprs})")
