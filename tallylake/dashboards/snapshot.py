"""Per-account aggregate snapshot that dashboards read instead of the fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    greatest,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tallylake.accounts.entries import build_account_entries
from tallylake.functions.clock import timestamp_ntz_literal
from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts
from tallylake.functions.money import total
from tallylake.schemas import DAY_COLUMN, MONEY_TOTAL_TYPE, build_schema
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import LOAD_COLUMN, create_empty_df, write_table

_TIME_COLUMN = "transaction_date_time"
SNAPSHOT_SCHEMA = build_schema(
    account_id=LongType(),
    sent_count=LongType(),
    sent_amount=MONEY_TOTAL_TYPE,
    received_count=LongType(),
    received_amount=MONEY_TOTAL_TYPE,
    fraud_count=LongType(),
    last_ts=TimestampNTZType(),
    refresh_status=StringType(),
)


class AccountSnapshot:
    """Versioned per-account totals. Readers see a new version only after it is committed to the journal."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, join_path(folder, "journal"))

    def read(self) -> DataFrame:
        return self._version(self._journal.latest())

    def refresh(
        self,
        facts_df: DataFrame,
        cut_off: datetime | None = None,
        facts_version: int = 0,
    ) -> JournalEntry:
        """Write a new version by merging unprocessed facts into the latest version that has a cut-off.

        With ``cut_off``, the version covers the current facts timestamped before it and becomes the base for later
        refreshes. Without it, the version covers all facts and is never used as a base. Late-arriving facts are
        detected by a high watermark on ``load`` or, if that column is absent, on ``transaction_id``, which must then
        increase as facts are added. The refresh is therefore idempotent and matches a full rebuild. Pass a different
        ``facts_version`` to force a full rebuild after stored facts have been modified or renumbered.
        """
        latest = self._journal.latest() or {"version": 0, "base": None}
        base = (
            latest["base"]
            if latest["base"] and latest["base"]["facts_version"] == facts_version
            else None
        )
        watermark_col = col(
            LOAD_COLUMN if LOAD_COLUMN in facts_df.columns else "transaction_id"
        )
        if base:
            since = datetime.fromisoformat(base["cut_off"])
            if cut_off and cut_off < since:
                raise ValueError(
                    f"the snapshot already covers the times before {since}"
                )
            facts_df = _filter_unprocessed_facts(
                facts_df,
                since,
                lit(True) if base["turn"] is None else watermark_col > base["turn"],
            )
        if cut_off:
            facts_df = facts_df.filter(
                col(_TIME_COLUMN) < timestamp_ntz_literal(cut_off)
            )

        next_version = latest["version"] + 1
        metrics = write_table(
            _merge_totals(self._version(base), facts_df),
            self._folder_of(next_version),
            accounts=count("*"),
        )
        if cut_off:
            high_watermark = facts_df.agg(
                greatest(F.max(watermark_col), lit(base and base["turn"]))
            ).first()[0]
            base = {
                "version": next_version,
                "cut_off": cut_off,
                "turn": high_watermark,
                "facts_version": facts_version,
            }
        return self._journal.append(
            version=next_version, cut_off=cut_off, base=base, **metrics
        )

    def _version(self, entry: JournalEntry | None) -> DataFrame:
        if entry is None:
            return create_empty_df(self.spark, SNAPSHOT_SCHEMA)
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
            self._folder_of(entry["version"])
        )

    def _folder_of(self, version: int) -> str:
        return join_path(self.folder, f"version-{version}")


def _filter_unprocessed_facts(
    facts_df: DataFrame, since: datetime, is_late: Column
) -> DataFrame:
    if DAY_COLUMN in facts_df.columns:
        # This coarser filter enables partition pruning of the days already processed.
        facts_df = facts_df.filter(
            is_late | isnull(DAY_COLUMN) | (col(DAY_COLUMN) >= since.date())
        )
    return facts_df.filter(
        is_late
        | isnull(_TIME_COLUMN)
        | (col(_TIME_COLUMN) >= timestamp_ntz_literal(since))
    )


def _merge_totals(base_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Merge new account entries into the existing totals in a single aggregation."""
    is_receipt = col("is_receipt")
    is_self_transfer = col("orig_account_id") == col("dest_account_id")
    new_entries_df = build_account_entries(facts_df).select(
        "account_id",
        *named(
            sent_count=(~is_receipt).cast("long"),
            sent_amount=when(~is_receipt, col("amount")),
            received_count=is_receipt.cast("long"),
            received_amount=when(is_receipt, col("amount")),
            fraud_count=(col("is_fraud") & ~(is_receipt & is_self_transfer)).cast(
                "long"
            ),
            last_ts=_TIME_COLUMN,
            is_fresh=lit(True),
        ),
    )
    combined_df = (
        base_df.drop("refresh_status")
        .withColumn("is_fresh", lit(False))
        .unionByName(new_entries_df)
    )
    status = (
        when(bool_and("is_fresh"), "new")
        .when(bool_or("is_fresh"), "updated")
        .otherwise("unchanged")
    )
    return combined_df.groupBy("account_id").agg(
        *named(
            sent_count=sum_counts("sent_count"),
            sent_amount=total("sent_amount"),
            received_count=sum_counts("received_count"),
            received_amount=total("received_amount"),
            fraud_count=sum_counts("fraud_count"),
            last_ts=F.max("last_ts"),
            refresh_status=status,
        )
    )
