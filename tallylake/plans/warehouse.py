"""An incrementally loaded star schema whose surrogate keys are never changed or reused."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallylake.operators.lookup import salted_join
from tallylake.operators.skew import estimate_salt_counts
from tallylake.plans import star
from tallylake.plans.key_merge import remap_facts_to_canonical_ids
from tallylake.plans.keyed_tables import DimensionTable, FactTable
from tallylake.plans.star import ACCOUNT_TABLE, FACT_TABLE, TYPE_TABLE, StarSchema
from tallylake.schemas import (
    ACCOUNTS_SCHEMA,
    MONEY_COLUMNS,
    WAREHOUSE_FACTS_SCHEMA,
    WAREHOUSE_TYPES_SCHEMA,
)
from tallylake.session import run_concurrently
from tallylake.sources.changes import ChangeLog
from tallylake.sources.storage import join_path

_FOREIGN_KEYS = ("orig_account_id", "dest_account_id", "type_id")
_MEASURES_COLUMN = "figures"
_MATCH_KEY_COLUMNS = (*_FOREIGN_KEYS, _MEASURES_COLUMN)


class Warehouse:
    """The three incremental Gold tables under one folder. Every step is safe to retry after an interruption."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.changes = ChangeLog(spark, folder)
        self.types = DimensionTable(
            spark, join_path(folder, TYPE_TABLE), WAREHOUSE_TYPES_SCHEMA
        )
        self.accounts = DimensionTable(
            spark, join_path(folder, ACCOUNT_TABLE), ACCOUNTS_SCHEMA
        )
        self.facts = FactTable(
            spark, join_path(folder, FACT_TABLE), WAREHOUSE_FACTS_SCHEMA
        )

    def is_started(self) -> bool:
        return self.facts.is_started()

    def read(self) -> StarSchema:
        """Read all tables, including the ``load`` column and the facts' ``datetime`` partition column."""
        return self.around(self.facts.read())

    def around(self, facts: DataFrame) -> StarSchema:
        """Return a star schema of the given facts and both stored dimensions."""
        self.changes.require_ready()
        return StarSchema(self.types.read(), self.accounts.read(), facts)

    def adopt(self, existing: StarSchema) -> None:
        """Initialize the warehouse with a copy of an existing star schema."""
        run_concurrently(
            self.spark,
            lambda: self.types.adopt(existing.types, existing.facts.select("type_id")),
            lambda: self.adopt_accounts(existing),
            lambda: self.facts.adopt(existing.facts),
        )

    def adopt_accounts(self, existing: StarSchema) -> None:
        self.accounts.adopt(
            existing.accounts,
            existing.facts.select("orig_account_id", "dest_account_id"),
        )

    def load(self, silver: DataFrame) -> dict[str, int]:
        """Insert the Silver rows that have no matching fact, and return the inserted row count per table."""
        transactions = star.to_gold_transactions(silver)
        inserted_counts, existing_keys, (salt_counts,) = run_concurrently(
            self.spark,
            lambda: self._extend_dimensions(silver),
            lambda: self._identities(self.facts.on_days_of(transactions)),
            lambda: estimate_salt_counts(
                transactions.select(_measures_struct()), [_MEASURES_COLUMN]
            ),
        )
        new_facts = salted_join(
            self._with_ids(transactions).select("*", _measures_struct()),
            existing_keys,
            _MATCH_KEY_COLUMNS,
            salt_counts,
            "anti",
        )
        return inserted_counts | {FACT_TABLE: self.facts.append(new_facts)}

    def append(
        self, silver: DataFrame, silver_load: int, row_count: int | None = None
    ) -> None:
        """Append all rows of a numbered Silver load, unless that load has already been appended.

        Passing ``row_count`` avoids a scan. It only affects how the work is partitioned.
        """
        if self.facts.state().get("silver_load", 0) < silver_load:
            self._extend_dimensions(silver)
            self.facts.append(
                self._with_ids(star.to_gold_transactions(silver), row_count),
                silver_load=silver_load,
            )

    def _extend_dimensions(self, silver: DataFrame) -> dict[str, int]:
        new_type_count, new_account_count = run_concurrently(
            self.spark,
            lambda: self.types.upsert(star.distinct_types(silver)),
            lambda: self.accounts.upsert(star.distinct_accounts(silver)),
        )
        return {TYPE_TABLE: new_type_count, ACCOUNT_TABLE: new_account_count}

    def _with_ids(
        self, transactions: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        return star.with_dimension_ids(
            transactions, self.types.ids(), self.accounts.ids(), row_count
        )

    def _identities(self, facts: DataFrame) -> DataFrame:
        """Return the distinct match keys of stored facts. Matching on ids avoids a join to fetch dimension values."""
        canonical_facts = remap_facts_to_canonical_ids(self.around(facts))
        return canonical_facts.select(*_FOREIGN_KEYS, _measures_struct()).distinct()


def _measures_struct() -> Column:
    """Pack the money columns and timestamp into one struct, so that comparing them is null-safe."""
    return struct(*MONEY_COLUMNS, "transaction_date_time").alias(_MEASURES_COLUMN)
