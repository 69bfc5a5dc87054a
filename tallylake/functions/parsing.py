"""Strict parsing of raw strings into numbers and boolean flags.

A plain cast is too permissive for monetary values: it accepts ``NaN``, ``Infinity``, ``73d`` and hexadecimal
forms, and in ANSI mode it fails the whole job on the first invalid string.

The checks are written in Spark SQL so that a whole record's validation is passed to Spark as one expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tallylake.functions.money import MONEY_LIMIT
from tallylake.schemas import FLAG_FIELDS, TEXT_FIELDS

# Restricted to these characters, a cast accepts exactly the plain decimal numbers, optionally padded with spaces.
NUMERIC_CHARS_PATTERN = r"\A[0123456789.eE+ -]*\z"
# Accepted boolean literals, ignoring surrounding spaces and ASCII case.
FLAG_PATTERN = r"(?i)\A *+(?:1|t|true|y|yes|0|f|false|n|no) *+\z"
STEP_LIMIT = 1e6


def is_valid_sql(field: str) -> str:
    """Build a SQL predicate that validates a step, money or flag field. It is null only if the field is null."""
    if field in FLAG_FIELDS:
        return f"({field} = '0' or {field} rlike r'{FLAG_PATTERN}')"
    return f"({field} rlike r'{NUMERIC_CHARS_PATTERN}' and (abs(try_cast({field} as double)) < {_limit_literal(field)}) is true)"


def fast_path_check_sql(fields: Sequence[str]) -> str:
    """Build a non-null SQL predicate that is true if all the fields have a simple format that guarantees validity.

    This costs one regex match per record instead of a match and a cast per field. False does not imply invalid.
    """
    concat_args = ", ';', ".join(fields)
    return f"(concat({concat_args}) rlike r'\\A{';'.join(map(_fast_path_pattern, fields))}\\z') is true"


def parse_field(field: str, validated: bool = False) -> Column:
    """Parse a raw field into its typed value, or null if it is missing or malformed.

    ``validated`` skips the format check for rows that have already passed it.
    """
    if field in TEXT_FIELDS:
        return col(field)
    if field in FLAG_FIELDS:
        value = f"{field} <> '0' and try_cast({field} as boolean)"
        is_valid = is_valid_sql(field)
    else:
        value = f"try_cast({field} as double)"
        limit = _limit_literal(field)
        # The cast appears twice in the condition, so subexpression elimination evaluates it once and reuses it for the result.
        is_valid = f"{value} > -{limit} and {value} < {limit} and {field} rlike r'{NUMERIC_CHARS_PATTERN}'"
    return expr(value if validated else f"if({is_valid}, {value}, null)")


def _fast_path_pattern(field: str) -> str:
    """Return a regex for a single-digit flag, or an unsigned decimal with too few digits to round up to its limit."""
    if field in FLAG_FIELDS:
        return "[01]"
    return r"\d{1,5}" if field == "step" else r"\d{1,15}(?:\.\d+)?"


def _limit_literal(field: str) -> str:
    return f"{STEP_LIMIT if field == 'step' else MONEY_LIMIT:e}"
