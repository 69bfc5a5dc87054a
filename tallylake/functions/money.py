"""Monetary expressions. Silver stores doubles, which are rounded to exact cents before being summed or compared."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log1p, when

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

# Values of this magnitude or greater overflow the warehouse's decimal(18,2).
MONEY_LIMIT = 1e16
# The smallest value that rounds to a cent.
HALF_CENT = 0.005


def is_valid_money(column: str) -> Column:
    """Return true if the double is finite and within ``MONEY_LIMIT``. Spark orders NaN above every number."""
    return expr(f"{column} > -{MONEY_LIMIT} and {column} < {MONEY_LIMIT}")


def money_or_null(column: str) -> Column:
    """Replace NaN, infinite and out-of-range values with null."""
    return when(is_valid_money(column), col(column))


def cents(column: str) -> Column:
    """Convert a double to a two-place decimal, rounding half away from zero. Invalid amounts become null.

    Spark casts a double to a decimal via its string representation. Nearly all amounts are a whole number of
    cents with at most 15 digits, for which an arithmetic fast path gives the same result several times faster.
    """
    value_sql = f"double({column})"
    cents_sql = f"rint({value_sql} * 100)"
    is_whole_cents_sql = f"abs({value_sql}) < 1e13 and {cents_sql} / 100 = {value_sql}"
    fast_path_sql = f"cast(bigint({cents_sql}) as decimal(15, 0)) * 0.01"
    return expr(
        f"if({is_whole_cents_sql}, {fast_path_sql}, try_cast({value_sql} as {MONEY_TYPE.simpleString()}))"
    )


def to_money_total(amount: ColumnOrName) -> Column:
    """Cast a monetary sum to the type used in reports, replacing null with 0."""
    return coalesce(as_column(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Compute the exact sum of the non-null amounts, optionally filtered by the ``where`` condition."""
    amount = as_column(amount)
    return to_money_total(
        F.sum(amount if where is None else when(as_column(where), amount))
    )


def log_amount(amount: ColumnOrName) -> Column:
    """Return ln(amount + 1) to compress the long tail of amounts, or null for amounts of -1 and below."""
    return log1p(as_column(amount).cast("double"))
