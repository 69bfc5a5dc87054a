"""Multi-hop tracing of funds from fraudulent transfers.

Funds received in a transfer can leave through any transfer or cash-out by the receiver in the next 24 hours.
Joining inflows to outflows would cross join the transactions of a high-volume account. Instead, the
24-hour window is split into the rest of the calendar day and the start of the next. An outflow then
matches inflows with an earlier time of day on the same day, or a later time of day on the previous day,
which reduces to two running minimums over the same rows.
"""

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, least, pmod, when

from tallylake.fraud.patterns import get_transfers_and_cashouts
from tallylake.functions.clock import MICROS_PER_DAY, day_of
from tallylake.functions.columns import named
from tallylake.functions.patterns import TRANSFER
from tallylake.operators.histories import SkewAwareWindow, min_after, min_before
from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import StarSchema
from tallylake.sources import day_index
from tallylake.sources.scratch import new_scratch_dir
from tallylake.sources.tables import (
    LOAD_COLUMN,
    load_partition_path,
    read_loads,
    store,
    write_table,
)

_DETAIL_COLUMNS = ("type", "orig_account_id", "dest_account_id", "amount", "is_fraud")


def trace_money_trails(star: StarSchema) -> DataFrame:
    """Return every transaction that funds from a fraudulent transfer may have passed through.

    ``hops`` is the shortest path length from a fraudulent transfer, and ``source_id`` is the smallest id among the
    fraudulent transfers at that distance. The search is breadth-first, and each level is written before the next starts.
    Transactions are partitioned by day, so a hop reads only the days of the frontier's inflows and the day after each.
    """
    time_cols = named(
        day=day_of("transaction_date_time"), position=pmod("time", MICROS_PER_DAY)
    )
    spark = star.facts.sparkSession
    projected_df = get_transfers_and_cashouts(star).select(
        "transaction_id", *_DETAIL_COLUMNS, *time_cols
    )
    txns_df = store(projected_df, new_scratch_dir(spark, "moves"), partition_by=["day"])
    is_transfer = col("type") == TRANSFER
    is_seed = is_transfer & col("is_fraud").eqNullSafe(True)
    sources_df = txns_df.withColumn("source_id", col("transaction_id"))
    outflows_df = txns_df.filter(~is_seed).selectExpr(
        "*", "struct(orig_account_id as account, day) as slot"
    )
    window = SkewAwareWindow(
        _build_timeline(outflows_df, _build_inflows(sources_df)), ["slot"], ["position"]
    )

    trails_dir = new_scratch_dir(spark, "trails")
    level_df = sources_df.filter(is_seed)
    levels_by_day = {}
    metric_exprs = {
        "days": collect_set("day"),
        "arrival_days": collect_set(when(is_transfer, col("day"))),
    }
    for hops in count():
        metrics = write_table(
            level_df, load_partition_path(trails_dir, hops), **metric_exprs
        )
        if not metrics["arrival_days"]:
            reached_df = read_loads(
                spark, trails_dir, sources_df.schema, range(hops + 1)
            )
            return reached_df.select(
                "transaction_id",
                col(LOAD_COLUMN).alias("hops"),
                "source_id",
                *_DETAIL_COLUMNS,
            )
        levels_by_day = day_index.add_load_to_index(
            levels_by_day, hops, metrics["days"]
        )
        scan_days = {
            *metrics["arrival_days"],
            *(day + timedelta(1) for day in metrics["arrival_days"] if day < date.max),
        }
        day_filter = col("day").isin(sorted(scan_days))
        frontier_df = read_loads(spark, trails_dir, sources_df.schema, [hops])
        visited_df = read_loads(
            spark,
            trails_dir,
            sources_df.schema,
            day_index.find_loads_for_days(levels_by_day, scan_days),
        ).filter(day_filter)
        next_hop_df = _find_next_hop(
            window, outflows_df.filter(day_filter), _build_inflows(frontier_df)
        )
        level_df = next_hop_df.join(visited_df, "transaction_id", "anti").select(
            *sources_df.columns
        )


def _build_inflows(txns_df: DataFrame) -> DataFrame:
    """Emit two rows per transfer: just before its time of day on the same day, and just after it on the next day."""
    exploded_df = txns_df.filter(f"type = '{TRANSFER}'").selectExpr(
        "*", "explode(array(0, 1)) as days_later"
    )
    return exploded_df.selectExpr(
        "struct(dest_account_id as account, day + days_later as day) as slot",
        "position + if(days_later = 0, -1, 1) as position",
        "if(days_later = 0, source_id, null) as opens",
        "if(days_later = 1, source_id, null) as closes",
    )


def _build_timeline(outflows_df: DataFrame, inflows_df: DataFrame) -> DataFrame:
    return outflows_df.unionByName(inflows_df, allowMissingColumns=True)


def _find_next_hop(
    window: SkewAwareWindow, outflows_df: DataFrame, inflows_df: DataFrame
) -> DataFrame:
    """Return the outflows within 24 hours after an inflow, each with the smallest matching ``source_id``."""
    candidates_df = lookup_join(
        outflows_df, {"slot": inflows_df.select("slot")}, "semi"
    )
    windowed_df = window.accumulate(
        _build_timeline(candidates_df, inflows_df),
        today=min_before("opens"),
        yesterday=min_after("closes"),
    )
    return windowed_df.withColumn("source_id", least("today", "yesterday")).dropna(
        subset=["transaction_id", "source_id"]
    )
