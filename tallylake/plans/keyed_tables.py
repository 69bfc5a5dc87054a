"""Incrementally loaded tables whose surrogate keys are never changed or reused."""

from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, shiftright
from pyspark.sql.types import DateType, StructType

from tallylake.operators.numbering import with_row_number
from tallylake.plans.key_merge import deduplicate_dimension
from tallylake.plans.silver import day_partition_filter
from tallylake.plans.star import with_partition_date
from tallylake.schemas import DAY_COLUMN, build_schema
from tallylake.sources import day_index
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import (
    LOAD_COLUMN,
    load_partition_path,
    read_loads,
    write_table,
)

BOOTSTRAP_LOAD = 0
MAX_ID = 2**63 - 1
# To find free IDs, positive IDs are grouped into 65,536 buckets by dropping this many low-order bits.
_ID_BUCKET_BITS = 47


class KeyedTable:
    """A table partitioned by load number whose first column is a surrogate key.

    The journal tracks the last committed load, the row count and the free ID range, so a load never reads
    or rewrites earlier ones. An interrupted load is invisible to readers and is overwritten on retry.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = schema[0].name
        self._journal = Journal(spark, join_path(folder, "_journal"))

    def is_started(self) -> bool:
        return len(self._journal) > 0

    def state(self) -> JournalEntry:
        initial_state = {
            "load": BOOTSTRAP_LOAD,
            "rows": 0,
            "next_id": 1,
            "last_free_id": MAX_ID,
            "adopted": False,
        }
        return self._journal.latest() or initial_state

    def read(self) -> DataFrame:
        """Read all committed loads, with the load number in the ``load`` column."""
        state = self.state()
        return self._read(
            list(
                range(
                    BOOTSTRAP_LOAD if state["adopted"] else BOOTSTRAP_LOAD + 1,
                    state["load"] + 1,
                )
            )
        )

    def adopt(self, rows: DataFrame, foreign_keys_df: DataFrame | None = None) -> None:
        """Bootstrap the table from a copy of existing rows. Does nothing if it is already initialized.

        New IDs also avoid every value in ``foreign_keys_df``, so an orphaned foreign key never resolves to a new row.
        """
        if self.is_started():
            return
        used_ids_df = rows.select(col(self.key).cast("long").alias("id"))
        if foreign_keys_df is not None:
            used_ids_df = used_ids_df.union(
                foreign_keys_df.select(explode(array(*foreign_keys_df.columns)))
            )
        state = (
            self.state()
            | {"adopted": True}
            | dict(zip(("next_id", "last_free_id"), _find_free_id_range(used_ids_df)))
        )
        self._journal.append(**state | self._write(self._typed(rows), state))

    def append(self, rows: DataFrame, **metadata: Any) -> int:
        """Append rows with the next free IDs and return the row count. ``metadata`` is stored in the table state."""
        state = self.state() | metadata
        state["load"] += 1
        write_result = self._write(
            self._typed(with_row_number(rows, [], self.key, state["next_id"])), state
        )
        updated_counters = {
            name: state[name] + write_result["rows"] for name in ("rows", "next_id")
        }
        if updated_counters["next_id"] > state["last_free_id"] + 1:
            raise OverflowError(f"the free range of {self.key} is used up")
        self._journal.append(**state | write_result | updated_counters)
        return write_result["rows"]

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self.schema
            )
        )

    def _read(self, loads: list[int]) -> DataFrame:
        return read_loads(self.spark, self.folder, self.schema, loads)

    def _write(self, rows: DataFrame, state: JournalEntry) -> JournalEntry:
        """Write the load identified by ``state``. Returns its ``rows`` count and any other fields to journal."""
        return write_table(
            rows, load_partition_path(self.folder, state["load"]), rows=count("*")
        )


class DimensionTable(KeyedTable):
    """A keyed table of IDs and natural keys. Bootstrapped rows may have several IDs for one natural key."""

    @property
    def text(self) -> str:
        return self.schema[1].name

    def upsert(self, natural_keys_df: DataFrame) -> int:
        """Insert the natural keys missing from the dimension and return their count. The input must be distinct."""
        return self.append(natural_keys_df.join(self.ids(), self.text, "anti"))

    def ids(self) -> DataFrame:
        """Return one row per natural key, with its smallest ID."""
        dimension_df = self.read().drop(LOAD_COLUMN)
        return (
            deduplicate_dimension(dimension_df, self.key, self.text)
            if self.state()["adopted"]
            else dimension_df
        )


class FactTable(KeyedTable):
    """A keyed table of transactions. Each load is partitioned by day, and the journal indexes the loads by day."""

    def read_days(self, days: list[date | None]) -> DataFrame:
        """Read the facts for ``days``, where None selects null timestamps. Loads of other days are pruned before file listing."""
        return self._read(
            day_index.find_loads_for_days(self.state().get("day_index", {}), days)
        ).filter(day_partition_filter(days))

    def on_days_of(self, transactions_df: DataFrame) -> DataFrame:
        """Read the facts in the same day partitions as the given transactions."""
        return self.read_days(
            with_partition_date(transactions_df)
            .agg(day_index.distinct_days(col(DAY_COLUMN)))
            .first()[0]
        )

    def _read(self, loads: list[int]) -> DataFrame:
        return read_loads(
            self.spark,
            self.folder,
            build_schema(self.schema, **{DAY_COLUMN: DateType()}),
            loads,
        )

    def _write(self, rows: DataFrame, state: JournalEntry) -> JournalEntry:
        metrics = {"rows": count("*"), "days": day_index.distinct_days(col(DAY_COLUMN))}
        write_result = write_table(
            with_partition_date(rows),
            load_partition_path(self.folder, state["load"]),
            [DAY_COLUMN],
            **metrics,
        )
        index = day_index.add_load_to_index(
            state.get("day_index", {}), state["load"], write_result["days"]
        )
        return {"rows": write_result["rows"], "day_index": index}


def _find_free_id_range(used_ids_df: DataFrame) -> tuple[int, int]:
    """Return the inclusive bounds of the widest unused range of positive IDs, ignoring gaps within a bucket."""
    bucket_bounds_df = (
        used_ids_df.filter("id > 0")
        .groupBy(shiftright("id", _ID_BUCKET_BITS))
        .agg(F.min("id"), F.max("id"))
    )
    used_ranges = [
        (0, 0),
        *sorted(row[1:] for row in bucket_bounds_df.collect()),
        (MAX_ID + 1, None),
    ]
    gaps = (
        (prev_max + 1, next_min - 1)
        for (_, prev_max), (next_min, _) in pairwise(used_ranges)
    )
    return max(gaps, key=lambda gap: gap[1] - gap[0])
