"""The star schema: a type dimension, an account dimension and the transaction fact table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tallylake.functions.clock import day_of
from tallylake.functions.columns import named
from tallylake.functions.money import cents
from tallylake.functions.text import canonical_type
from tallylake.operators.lookup import lookup_join
from tallylake.operators.numbering import with_row_number
from tallylake.schemas import DAY_COLUMN, FACT_COLUMNS, FLAG_COLUMNS, MONEY_COLUMNS

TYPE_TABLE = "transaction_type"
ACCOUNT_TABLE = "account"
FACT_TABLE = "transaction"
ROLES = ("orig", "dest")
DIMENSION_VALUE_COLUMNS = ("transaction_type", "orig_account_code", "dest_account_code")
# Natural key for matching Silver rows to facts. The flags are excluded because they can be revised.
NATURAL_KEY_COLUMNS = (
    *DIMENSION_VALUE_COLUMNS,
    *MONEY_COLUMNS,
    "transaction_date_time",
)
NATURAL_FACT_ORDER = (
    "transaction_date_time",
    "type_id",
    "orig_account_id",
    "dest_account_id",
    *MONEY_COLUMNS,
    *FLAG_COLUMNS,
)


class StarSchema(NamedTuple):
    types: DataFrame
    accounts: DataFrame
    facts: DataFrame

    def facts_with_texts(self) -> DataFrame:
        """Return all facts with the dimension value next to each foreign key, or null if the key has no match."""
        account_lookups = {
            f"{role}_account_id": _prefix_with_role(self.accounts, role)
            for role in ROLES
        }
        lookups = {
            "type_id": self.types.select("type_id", "transaction_type"),
            **account_lookups,
        }
        value_columns = dict(zip(lookups, DIMENSION_VALUE_COLUMNS))
        columns = [
            column
            for name in self.facts.columns
            for column in (name, value_columns.get(name))
            if column
        ]
        return lookup_join(self.facts, lookups).select(*columns)

    def facts_of_types(self, *types: str) -> DataFrame:
        """Filter facts to the given canonical types, regardless of spelling, and add the canonical ``type``."""
        canonical_types = self.types.select(
            "type_id", canonical_type("transaction_type").alias("type")
        )
        return lookup_join(
            self.facts,
            {"type_id": canonical_types.filter(col("type").isin(*types))},
            "inner",
        )


def with_partition_date(facts: DataFrame) -> DataFrame:
    """Add the ``datetime`` partition column. It is null for facts without a timestamp."""
    return facts.withColumn(DAY_COLUMN, day_of("transaction_date_time"))


def distinct_types(silver: DataFrame) -> DataFrame:
    return silver.select(col("type").alias("transaction_type")).distinct()


def distinct_accounts(silver: DataFrame) -> DataFrame:
    """Return the distinct origin and destination account codes, using one scan and one shuffle."""
    return silver.select(
        explode(array("name_orig", "name_dest")).alias("account_code")
    ).distinct()


def build_type_dimension(silver: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct, unnormalized types, starting at 1 in sorted order."""
    numbered = with_row_number(distinct_types(silver), ["transaction_type"], "type_id")
    return numbered.select(col("type_id").cast("int"), "transaction_type")


def build_account_dimension(silver: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct, unnormalized account codes, starting at 1 in sorted order."""
    return with_row_number(distinct_accounts(silver), ["account_code"], "account_id")


def to_gold_transactions(silver: DataFrame) -> DataFrame:
    """Convert Silver rows to Gold column names and types, without resolving dimension values to ids."""
    return silver.select(
        *named(
            transaction_type="type",
            orig_account_code="name_orig",
            dest_account_code="name_dest",
        ),
        *(cents(name).alias(name) for name in MONEY_COLUMNS),
        *FLAG_COLUMNS,
        col("txn_ts").alias("transaction_date_time"),
    )


def with_dimension_ids(
    transactions: DataFrame,
    types: DataFrame,
    accounts: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    """Resolve foreign keys and return facts without ``transaction_id``. Dimension values must be unique."""
    lookups = {
        "transaction_type": types,
        **{f"{role}_account_code": _prefix_with_role(accounts, role) for role in ROLES},
    }
    facts = lookup_join(transactions, lookups, row_count=row_count)
    return facts.select(*(name for name in FACT_COLUMNS if name != "transaction_id"))


def build_facts_with_stable_ids(
    silver: DataFrame, types: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build facts numbered from 1 in ``NATURAL_FACT_ORDER``, so ids are deterministic across rebuilds."""
    facts = with_dimension_ids(to_gold_transactions(silver), types, accounts)
    return with_row_number(facts, NATURAL_FACT_ORDER, "transaction_id").select(
        *FACT_COLUMNS
    )


def _prefix_with_role(accounts: DataFrame, role: str) -> DataFrame:
    return accounts.select(
        *(col(name).alias(f"{role}_{name}") for name in ("account_id", "account_code"))
    )
