"""Star schema checks for key, length and balance constraints, which are not otherwise enforced."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, struct, when

from tallylake.accounts.entries import (
    ENTRY_ORDER,
    build_account_entries,
    get_customer_ids,
)
from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts, count_where
from tallylake.functions.patterns import CASH_IN
from tallylake.operators.histories import SkewAwareWindow, max_before
from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import StarSchema
from tallylake.schemas import (
    ACCOUNT_CODE_MAX_LENGTH,
    KNOWN_TYPES,
    MONEY_TOTAL_TYPE,
    TYPE_MAX_LENGTH,
)


def run_integrity_checks(star: StarSchema) -> DataFrame:
    """Count the violations of each primary key, natural key, foreign key and string length constraint."""
    types, accounts, facts = star
    checks = {
        "transaction_id_unique": _count_duplicate_keys(facts, "transaction_id"),
        "account_id_unique": _count_duplicate_keys(accounts, "account_id"),
        "account_code_unique": _count_duplicate_keys(accounts, "account_code"),
        "type_id_unique": _count_duplicate_keys(types, "type_id"),
        "transaction_type_unique": _count_duplicate_keys(types, "transaction_type"),
        "type_id_present": _count_orphan_rows(facts, "type_id", types, "type_id"),
        "orig_account_id_present": _count_orphan_rows(
            facts, "orig_account_id", accounts, "account_id"
        ),
        "dest_account_id_present": _count_orphan_rows(
            facts, "dest_account_id", accounts, "account_id"
        ),
        "account_code_width": accounts.agg(
            count_where(length("account_code") > ACCOUNT_CODE_MAX_LENGTH)
        ),
        "transaction_type_width": types.agg(
            count_where(length("transaction_type") > TYPE_MAX_LENGTH)
        ),
    }
    results = [
        count_df.toDF("violations").select(lit(name).alias("check_name"), "*")
        for name, count_df in checks.items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("violations") == 0
    )


def find_balance_errors(star: StarSchema) -> DataFrame:
    """Find the transactions of a known type whose origin balance did not change by exactly the amount."""
    signed_amount = when(col("type") == CASH_IN, col("amount")).otherwise(
        -col("amount")
    )
    expected = col("old_balance_orig") + signed_amount
    difference = col("new_balance_orig") - expected
    mismatched_df = star.facts_of_types(*KNOWN_TYPES).filter(difference != 0)
    return mismatched_df.select(
        "transaction_id",
        "type",
        "orig_account_id",
        "amount",
        "old_balance_orig",
        "new_balance_orig",
        *named(
            expected_balance=expected.cast(MONEY_TOTAL_TYPE),
            difference=difference.cast(MONEY_TOTAL_TYPE),
        ),
        "is_fraud",
    )


def find_balance_continuity_breaks(star: StarSchema) -> DataFrame:
    """Find the customer entries whose old balance differs from the new balance of the account's previous entry.

    Each break indicates a missing or out-of-order record. Entries are filtered to the breaks before the join
    with the account dimension.
    """
    entries = build_account_entries(star.facts).dropna(
        subset=["transaction_date_time", "old_balance", "new_balance"]
    )
    previous_entry = max_before(struct(*ENTRY_ORDER, "new_balance"))
    lagged_df = SkewAwareWindow(entries, ["account_id"], ENTRY_ORDER).accumulate(
        entries, previous=previous_entry
    )
    gap = col("old_balance") - col("previous.new_balance")
    return lookup_join(
        lagged_df.filter(gap != 0),
        {"account_id": get_customer_ids(star.accounts)},
        "inner",
        outline=entries,
    ).select(
        "account_id",
        "transaction_id",
        "role",
        "transaction_date_time",
        "old_balance",
        *named(
            previous_transaction_id="previous.transaction_id",
            previous_balance="previous.new_balance",
            gap=gap.cast(MONEY_TOTAL_TYPE),
        ),
    )


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().agg(sum_counts(col("count") - 1))


def _count_orphan_rows(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    """Count the fact rows with no matching dimension row, pre-aggregating by key to avoid join skew."""
    key_counts = facts.groupBy(col(foreign_key).alias(primary_key)).count()
    return key_counts.join(dimension, primary_key, "anti").agg(sum_counts("count"))
