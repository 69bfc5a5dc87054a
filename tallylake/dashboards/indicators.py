"""Volume and fraud metrics by transaction type, day, hour and amount band."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    trunc,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from tallylake.functions.clock import day_of
from tallylake.functions.columns import named, explode_rows
from tallylake.functions.measures import (
    roll_up_measures,
    count_where,
    build_measures,
    safe_divide,
)
from tallylake.functions.money import to_money_total
from tallylake.functions.text import UNKNOWN, canonical_type, is_merchant
from tallylake.operators.lookup import lookup_join
from tallylake.plans.star import StarSchema
from tallylake.sources.tables import store

HOURS_PER_WEEK = 7 * 24
# 2**14 registers per sketch give a standard error below 1%.
HLL_LG_CONFIG_K = 14


def fact_day() -> Column:
    return day_of("transaction_date_time").alias("day")


def timed(facts: DataFrame) -> DataFrame:
    return facts.filter(col("transaction_date_time").isNotNull())


def compute_daily_indicators(star: StarSchema) -> DataFrame:
    """Aggregate volume, fraud and flag metrics by day and canonical type.

    Facts with a null timestamp or unknown type are included. Facts are pre-aggregated by type id before the dimension join.
    """
    measures = [
        "txn_count",
        "fraud_count",
        "flagged_count",
        "amount_total",
        "fraud_amount",
    ]
    by_type_id = star.facts.groupBy(fact_day(), "type_id").agg(
        *build_measures(*measures, "labelled_count")
    )
    joined_df = by_type_id.join(_get_canonical_types(star), "type_id", "left").fillna(
        UNKNOWN, subset=["transaction_type"]
    )
    fraud_rate = safe_divide(F.sum("fraud_count"), F.sum("labelled_count")).alias(
        "fraud_rate"
    )
    return joined_df.groupBy("day", "transaction_type").agg(
        *roll_up_measures(*measures), fraud_rate
    )


def write_daily_indicators(star: StarSchema, path: str) -> DataFrame:
    """Overwrite the daily indicators dashboard table and return it."""
    return store(compute_daily_indicators(star), path)


def aggregate_by_day_and_type(star: StarSchema) -> DataFrame:
    """Aggregate volume, fraud and exact distinct sender and receiver counts by day and unnormalized type."""
    return (
        lookup_join(star.facts, {"type_id": star.types})
        .groupBy(fact_day(), "transaction_type")
        .agg(
            *build_measures("txn_count", "fraud_count", "amount_total", "fraud_amount"),
            *named(
                senders=count_distinct("orig_account_id"),
                receivers=count_distinct("dest_account_id"),
            ),
        )
    )


def compute_drill_down_totals(star: StarSchema) -> DataFrame:
    """Compute a cube over day, type and receiver kind, where a null dimension value marks a subtotal.

    Distinct sender counts are not additive, so each grouping set is first aggregated per sender. The finest-grain
    rows are repartitioned by sender before expanding to the grouping sets, which keeps the 8x fan-out out of the shuffle.
    """
    sender_col = "orig_account_id"
    dims = ["day", "transaction_type", "receiver_kind"]
    receiver_kind = when(is_merchant("account_code"), "merchant").otherwise("customer")
    receivers = star.accounts.select(
        *named(dest_account_id="account_id", receiver_kind=receiver_kind)
    )
    facts = lookup_join(
        timed(star.facts),
        {"dest_account_id": receivers, "type_id": _get_canonical_types(star)},
        "inner",
    )
    measures = ["txn_count", "fraud_count", "amount_total", "fraud_amount"]
    base_df = (
        facts.select("*", fact_day())
        .groupBy(sender_col, *dims)
        .agg(*build_measures(*measures))
        .repartition(sender_col)
    )

    grouping_sets = [
        subset for size in range(len(dims) + 1) for subset in combinations(dims, size)
    ]
    cube_keys = explode_rows(
        *(
            {dim: when(lit(dim in subset), col(dim)) for dim in dims}
            for subset in grouping_sets
        )
    )
    by_sender = (
        base_df.select(sender_col, cube_keys, *measures)
        .groupBy(sender_col, *dims)
        .agg(*roll_up_measures(*measures))
    )
    sender_counts = named(
        senders=count("*"), fraud_senders=count_where(col("fraud_count") > 0)
    )
    return by_sender.groupBy(*dims).agg(*roll_up_measures(*measures), *sender_counts)


def compute_fraud_rate_by_type(star: StarSchema) -> DataFrame:
    """Compute the fraud rate and fraud amount for each row of the type dimension, including unused types."""
    count_cols = ["txn_count", "labelled_count", "fraud_count"]
    by_type_id = star.facts.groupBy("type_id").agg(
        *build_measures(*count_cols, "fraud_rate", "fraud_amount")
    )
    return star.types.join(by_type_id, "type_id", "left").fillna(
        0, subset=[*count_cols, "fraud_amount"]
    )


def aggregate_by_hour_of_week(facts: DataFrame) -> DataFrame:
    """Aggregate fraud metrics for all 168 hours of the week, including those without transactions. Monday is weekday 1."""
    ts_col = "transaction_date_time"
    hour = col("hour")
    by_hour = timed(facts).groupBy(
        (weekday(day_of(ts_col)) * 24 + F.hour(ts_col)).alias("hour")
    )
    measures = ["txn_count", "fraud_count", "fraud_amount"]
    by_hour = by_hour.agg(*build_measures(*measures, "fraud_rate"))
    all_hours = facts.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        col("id").cast("int").alias("hour")
    )
    all_hours = all_hours.select(
        "hour", *named(weekday=(hour / 24).cast("int") + 1, hour_of_day=hour % 24)
    )
    return (
        all_hours.join(by_hour, "hour", "left").drop("hour").fillna(0, subset=measures)
    )


def compute_fraud_trend(facts: DataFrame) -> DataFrame:
    """Compute daily fraud counts with the day-over-day change, rolling seven-day rate and cumulative fraud amount.

    Days without transactions are zero-filled. The window functions run after aggregation, over one row per calendar day.
    """
    measures = ["txn_count", "labelled_count", "fraud_count", "fraud_amount"]
    daily_df = timed(facts).groupBy(fact_day()).agg(*build_measures(*measures))
    day_window = Window.orderBy("day")
    daily_df = daily_df.withColumn(
        "until", coalesce(date_sub(lead("day").over(day_window), 1), "day")
    )
    exploded_df = daily_df.select(
        *measures, posexplode(sequence("day", "until")).alias("days_quiet", "day")
    )
    filled_df = exploded_df.withColumns(
        {
            name: when(col("days_quiet") == 0, col(name)).otherwise(0)
            for name in measures
        }
    )

    week_window = day_window.rowsBetween(-6, 0)
    trend_cols = named(
        fraud_change=col("fraud_count") - lag("fraud_count").over(day_window),
        fraud_rate_7d=safe_divide(
            F.sum("fraud_count").over(week_window),
            F.sum("labelled_count").over(week_window),
        ),
        fraud_amount_to_date=to_money_total(F.sum("fraud_amount").over(day_window)),
    )
    return filled_df.select("day", "txn_count", "fraud_count", *trend_cols)


def aggregate_by_amount_band(facts: DataFrame) -> DataFrame:
    """Build a log-scale histogram where ``band`` is the number of digits before the decimal point, or -1 if negative."""
    amount = col("amount")
    band = (
        when(amount < 0, -1)
        .when(amount < 1, 0)
        .otherwise(length(amount.cast("long").cast("string")))
    )
    by_band = facts.filter(amount.isNotNull()).groupBy(band.alias("band"))
    return by_band.agg(
        *build_measures("txn_count", "fraud_count", "amount_total", "fraud_rate")
    )


def estimate_active_accounts(silver: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and month-to-date distinct account counts.

    Only daily HyperLogLog sketches are shuffled; the longer periods are unions of those sketches.
    """
    role_and_code = posexplode(array("name_orig", "name_dest")).alias("role", "code")
    activity_df = silver.filter(col("txn_ts").isNotNull()).select(
        day_of("txn_ts").alias("day"), role_and_code
    )
    # Hash the codes first so that empty ones are counted; the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("code"), HLL_LG_CONFIG_K)
    daily_df = activity_df.groupBy("day").agg(
        *named(txn_count=count_where(col("role") == 0), sketch=sketch)
    )

    week_window = Window.orderBy(unix_date("day")).rangeBetween(-6, 0)
    month_window = Window.partitionBy(trunc("day", "month")).orderBy("day")
    estimates = named(
        accounts_day=hll_sketch_estimate("sketch"),
        accounts_7d=hll_sketch_estimate(hll_union_agg("sketch").over(week_window)),
        accounts_month=hll_sketch_estimate(hll_union_agg("sketch").over(month_window)),
    )
    return daily_df.select("day", "txn_count", *estimates)


def _get_canonical_types(star: StarSchema) -> DataFrame:
    return star.types.select(
        "type_id", canonical_type("transaction_type").alias("transaction_type")
    )
