"""String expressions for transaction type labels and account codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.schemas import KNOWN_TYPES

UNKNOWN = "UNKNOWN"
MERCHANT_PREFIX = "M"


def is_non_empty(column: ColumnOrName) -> Column:
    """Return true unless the string is null or empty. Whitespace-only strings count as non-empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def canonical_type(column: str = "type") -> Column:
    """Normalize a type label: trim spaces, uppercase a-z and replace ``-`` with ``_``. Other characters are unchanged."""
    return expr(canonical_type_sql(column))


def canonical_type_sql(column: str) -> str:
    """Return ``canonical_type`` as a SQL string, which can be persisted with a model."""
    normalized = (
        f"translate(trim({column}), '{ascii_lowercase}-', '{ascii_uppercase}_')"
    )
    # Nearly all labels are already canonical, and a comparison is far cheaper than translate().
    return f"if({column} in {KNOWN_TYPES}, {column}, {normalized})"


def is_known_type(label: ColumnOrName) -> Column:
    """Return true if the label exactly matches a documented type, and false otherwise, including for null."""
    label = as_column(label)
    return label.isNotNull() & label.isin(*KNOWN_TYPES)


def is_merchant(account_code: ColumnOrName) -> Column:
    return as_column(account_code).startswith(MERCHANT_PREFIX)
