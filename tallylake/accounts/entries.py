"""Expand transactions into ledger entries: one for the sending account and one for the receiving account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.functions.text import is_merchant

# Sort order of an account's entries. In a self-transfer, the debit sorts before the credit.
ENTRY_ORDER = ("transaction_date_time", "transaction_id", "is_receipt")


def build_account_entries(facts: DataFrame) -> DataFrame:
    """Explode each fact into two rows with ``role`` (orig or dest), ``is_receipt`` and that side's account and balances."""
    entries = facts.withColumn("is_receipt", explode(lit([False, True])))
    return entries.withColumns(
        {
            "role": select_by_role(lit("orig"), lit("dest")),
            "account_id": select_by_role("orig_account_id", "dest_account_id"),
            "old_balance": select_by_role("old_balance_orig", "old_balance_dest"),
            "new_balance": select_by_role("new_balance_orig", "new_balance_dest"),
        }
    )


def select_by_role(sender_col: ColumnOrName, receiver_col: ColumnOrName) -> Column:
    return when(col("is_receipt"), as_column(receiver_col)).otherwise(
        as_column(sender_col)
    )


def get_customer_ids(accounts: DataFrame) -> DataFrame:
    """Return the ids of non-merchant accounts, the only ones with known balances."""
    return accounts.filter(~is_merchant("account_code")).select("account_id")
