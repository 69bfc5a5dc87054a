"""Multi-layer pipelines that can resume from the last completed layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from tallylake.plans.bronze import ingest_landed_files
from tallylake.plans.gold import build_gold
from tallylake.plans.silver import build_silver
from tallylake.plans.silver_loads import IncrementalSilver, get_load_metrics
from tallylake.plans.warehouse import Warehouse
from tallylake.schemas import MONEY_TOTAL_TYPE, build_schema
from tallylake.sources.csv_files import read_lines
from tallylake.sources.inputs import compute_fingerprint, list_data_files
from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
_INCREMENTAL_TABLES = ("facts", "accounts", "types")
RUN_LOG_SCHEMA = build_schema(
    load=IntegerType(),
    first_arrival=TimestampNTZType(),
    last_arrival=TimestampNTZType(),
    files=LongType(),
    rows_read=LongType(),
    amount_added=MONEY_TOTAL_TYPE,
    **{
        f"{table}_{metric}": LongType()
        for table in _INCREMENTAL_TABLES
        for metric in ("added", "total")
    },
)


def build_all_layers(
    spark: SparkSession, source: str | DataFrame, lake_folder: str
) -> dict[str, dict[str, int]]:
    """Build ``bronze``, ``silver`` and ``gold`` from landed CSV files (a folder or a DataFrame of lines).

    Each layer is built from the previous layer's written output and then journaled, so a restart resumes at the
    first incomplete layer. If the input has changed, all layers are rebuilt. Returns the row counts per layer.
    """
    bronze_folder, silver_folder, gold_folder = (
        join_path(lake_folder, layer) for layer in (BRONZE, SILVER, GOLD)
    )
    quarantine_folder = join_path(lake_folder, "quarantine")

    def get_lines() -> DataFrame:
        return source if isinstance(source, DataFrame) else read_lines(spark, source)

    steps = {
        BRONZE: lambda: ingest_landed_files(
            get_lines(), bronze_folder, join_path(quarantine_folder, "lines")
        ),
        SILVER: lambda: build_silver(
            spark,
            bronze_folder,
            silver_folder,
            join_path(quarantine_folder, "records"),
            "parquet",
        ),
        GOLD: lambda: build_gold(spark, silver_folder, gold_folder),
    }
    journal = Journal(spark, join_path(lake_folder, "journal"))
    fingerprint = compute_fingerprint(
        source if isinstance(source, DataFrame) else list_data_files(spark, source)
    )
    state = journal.latest()
    if state is None or state["input"] != fingerprint:
        state = journal.append(input=fingerprint, layer=None, counts={})
    for layer, build in steps.items():
        if layer not in state["counts"]:
            state = journal.append(
                input=fingerprint,
                layer=layer,
                counts=state["counts"] | {layer: build()},
            )
    return state["counts"]


class IncrementalLake:
    """Silver and Gold layers under one folder, refreshed incrementally from raw data by periodic runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.silver = IncrementalSilver(spark, join_path(folder, SILVER))
        self.gold = Warehouse(spark, join_path(folder, GOLD))
        self._log = Journal(spark, join_path(folder, "run_log"))

    def refresh(self, bronze: str | DataFrame, cut_off: datetime) -> list[JournalEntry]:
        """Load the unprocessed files that arrived before ``cut_off`` into Silver and then Gold.

        Gold follows Silver's journal, so any load that an interrupted run wrote only to Silver is processed first.
        Returns the new run log entries, one per load.
        """
        self.silver.load(bronze, cut_off)
        return [
            self._model(load_entry)
            for load_entry in self.silver.journal.entries(skip=len(self._log))
        ]

    def run_log(self) -> DataFrame:
        return self._log.as_table(RUN_LOG_SCHEMA)

    def _model(self, load_entry: JournalEntry) -> JournalEntry:
        self.gold.append(
            self.silver.read([load_entry["load"]]),
            silver_load=load_entry["load"],
            row_count=load_entry["rows_added"],
        )
        # Compute deltas against the previous log entry so that rows added by an interrupted attempt are included.
        previous_entry = self._log.latest() or {}
        metrics = {}
        for table in _INCREMENTAL_TABLES:
            row_count = getattr(self.gold, table).state()["rows"]
            metrics |= {
                f"{table}_total": row_count,
                f"{table}_added": row_count - previous_entry.get(f"{table}_total", 0),
            }
        return self._log.append(**get_load_metrics(load_entry), **metrics)
