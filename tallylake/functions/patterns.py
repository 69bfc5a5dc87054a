"""Fraud indicators that can be evaluated on a single transaction."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.functions.money import HALF_CENT, MONEY_LIMIT
from tallylake.functions.text import canonical_type
from tallylake.schemas import LARGE_TRANSFER_THRESHOLD

TRANSFER = "TRANSFER"
CASH_OUT = "CASH_OUT"
CASH_IN = "CASH_IN"


def is_large_transfer(
    amount: ColumnOrName, threshold: int = LARGE_TRANSFER_THRESHOLD
) -> Column:
    """Apply the source's flagging rule: a transfer whose ``amount``, rounded to cents, is strictly above ``threshold``."""
    return (canonical_type() == TRANSFER) & (as_column(amount) > threshold)


def is_origin_drained() -> Column:
    """Return true if a Silver row's origin balance, rounded to cents, went from positive to zero.

    The condition compares the raw doubles to allow predicate pushdown to the Parquet scan.
    """
    old_balance = col("old_balance_orig")
    new_balance = col("new_balance_orig")
    return (
        (new_balance > -HALF_CENT)
        & (new_balance < HALF_CENT)
        & (old_balance >= HALF_CENT)
        & (old_balance < MONEY_LIMIT)
    )
