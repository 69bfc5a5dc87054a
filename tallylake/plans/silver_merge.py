"""Upsert redelivered records into a day-partitioned Silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    struct,
    when,
)

from tallylake.functions.clock import day_of
from tallylake.functions.columns import named
from tallylake.functions.measures import count_where
from tallylake.functions.records import record_day
from tallylake.operators.lookup import lookup_join
from tallylake.plans import cleaning
from tallylake.plans.silver import day_partition_filter, read_silver
from tallylake.schemas import (
    ARRIVAL_ORDER,
    DAY_COLUMN,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    SILVER_COLUMNS,
)
from tallylake.session import run_concurrently
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.scratch import materialize
from tallylake.sources.storage import join_path
from tallylake.sources.tables import load_partition_path, replace_days, write_table

# Natural key of a transaction. The flags are excluded because they can be revised.
MERGE_KEY_COLUMNS = ("name_orig", "name_dest", "type", *MONEY_COLUMNS, "txn_ts")
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


class SilverMerger:
    """Upserts records into Silver, rewriting only the day partitions that change.

    The new partition contents are staged in the progress folder and journaled before any partition is
    overwritten, so a merge interrupted during the overwrite is completed by the next call.
    """

    def __init__(self, spark: SparkSession, silver_folder: str, progress_folder: str):
        self.spark = spark
        self.silver_folder = silver_folder
        self.quarantine_folder = join_path(progress_folder, "quarantine")
        self._changes_folder = join_path(progress_folder, "changes")
        self._kept_folder = join_path(progress_folder, "kept")
        self._journal = Journal(spark, join_path(progress_folder, "journal"))

    def merge(self, raw: DataFrame) -> JournalEntry:
        """Update existing transactions with the flags from their latest delivery in ``raw``, and insert new ones.

        Returns the journal entry with the ``inserted``, ``updated`` and ``unchanged`` row counts.
        """
        latest = self._journal.latest()
        if latest and not latest["applied"]:
            self._apply(latest)
        merge_number = latest["merge"] + 1 if latest else 1
        stored_df = read_silver(self.spark, self.silver_folder)
        merge_metrics, stored_count, _ = run_concurrently(
            self.spark,
            lambda: self._prepare(raw, stored_df, merge_number),
            stored_df.count,
            lambda: write_table(
                cleaning.get_malformed_rows(raw),
                load_partition_path(self.quarantine_folder, merge_number),
            ),
        )
        unchanged_count = stored_count - merge_metrics[UPDATED]
        return self._apply(
            self._journal.append(
                merge=merge_number,
                applied=False,
                unchanged=unchanged_count,
                **merge_metrics
            )
        )

    def read_with_actions(self) -> DataFrame:
        """Read the full table with an ``action`` column holding each row's outcome in the latest merge."""
        stored_df = read_silver(self.spark, self.silver_folder).withColumn(
            "action", lit(UNCHANGED)
        )
        latest = self._journal.latest()
        if latest is None:
            return stored_df
        return stored_df.filter(~day_partition_filter(latest["days"])).unionByName(
            self._merged_days(latest["merge"])
        )

    def _prepare(self, raw: DataFrame, stored: DataFrame, number: int) -> JournalEntry:
        incoming_df = cleaning.to_silver(
            cleaning.filter_valid_rows(raw), keep=ARRIVAL_ORDER
        )
        incoming_days = raw.agg(collect_set(record_day())).first()[
            0
        ]  # Safe to collect: bounded by the valid step range
        # Include the null partition, which holds stored rows whose day is missing.
        candidates_df = stored.filter(
            day_partition_filter([*incoming_days, None])
            & day_of("txn_ts").isin(incoming_days)
        )
        change_metrics = write_table(
            _changes(incoming_df, candidates_df),
            load_partition_path(self._changes_folder, number),
            inserted=count_where("is_new"),
            folders=array_distinct(flatten(collect_set("folders"))),
        )
        affected_days = [
            partition[DAY_COLUMN] for partition in change_metrics["folders"]
        ]
        revisions_df = materialize(
            self._stored_changes(number)
            .filter("not is_new")
            .select("transaction", "flags")
        )
        update_metrics = write_table(
            _apply_revisions(
                stored.filter(day_partition_filter(affected_days)), revisions_df
            ),
            load_partition_path(self._kept_folder, number),
            updated=count_where(col("action") == UPDATED),
        )
        return {
            "days": affected_days,
            INSERTED: change_metrics[INSERTED],
            UPDATED: update_metrics[UPDATED],
        }

    def _apply(self, entry: JournalEntry) -> JournalEntry:
        replace_days(
            self._merged_days(entry["merge"]).drop("action"), self.silver_folder
        )
        return self._journal.append(**entry | {"applied": True})

    def _stored_changes(self, number: int) -> DataFrame:
        return self.spark.read.parquet(
            load_partition_path(self._changes_folder, number)
        )

    def _merged_days(self, number: int) -> DataFrame:
        new_rows_df = (
            self._stored_changes(number)
            .filter("is_new")
            .select("transaction.*", "flags.*")
        )
        inserted_df = new_rows_df.withColumns(
            {DAY_COLUMN: day_of("txn_ts"), "action": lit(INSERTED)}
        )
        return self.spark.read.parquet(
            load_partition_path(self._kept_folder, number)
        ).unionByName(inserted_df)


def _changes(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per ``transaction`` that ``is_new`` or whose stored ``flags`` differ from its latest delivery.

    Both inputs are unioned and aggregated once, so partial aggregation collapses large groups of duplicates before
    the shuffle. ``folders`` lists the affected day partitions, since a row with a missing day is stored in the
    null partition rather than under its transaction date.
    """
    flags = struct(*FLAG_COLUMNS)
    source_df = incoming_df.select(
        *MERGE_KEY_COLUMNS,
        struct(*ARRIVAL_ORDER, flags.alias("flags")).alias("delivery")
    )
    target_df = stored.select(
        *MERGE_KEY_COLUMNS, *named(held=flags, folder=struct(DAY_COLUMN))
    )
    grouped = source_df.unionByName(target_df, allowMissingColumns=True).groupBy(
        *MERGE_KEY_COLUMNS
    )
    grouped = grouped.agg(
        *named(
            flags=F.max("delivery")["flags"],
            low=F.min("held"),
            high=F.max("held"),
            folders=collect_set("folder"),
        )
    )
    is_new = col("low").isNull()
    flags_changed = (col("low") != col("flags")) | (col("high") != col("flags"))
    partitions = when(
        is_new, array(struct(day_of("txn_ts").alias(DAY_COLUMN)))
    ).otherwise(col("folders"))
    changed_df = grouped.filter(col("flags").isNotNull() & (is_new | flags_changed))
    return changed_df.select(
        "flags",
        *named(
            transaction=struct(*MERGE_KEY_COLUMNS), is_new=is_new, folders=partitions
        )
    )


def _apply_revisions(stored: DataFrame, revisions_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        stored.withColumn("transaction", struct(*MERGE_KEY_COLUMNS)),
        {"transaction": revisions_df},
    )
    flags_changed = col("flags") != struct(*FLAG_COLUMNS)
    updated_flags = {
        name: when(flags_changed, col("flags")[name]).otherwise(col(name))
        for name in FLAG_COLUMNS
    }
    action = when(flags_changed, UPDATED).otherwise(UNCHANGED)
    return joined_df.withColumns({**updated_flags, "action": action}).select(
        *SILVER_COLUMNS, "action"
    )
