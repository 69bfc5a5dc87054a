"""Detection of common fraud patterns and evaluation of the large-transfer threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, to_epoch_micros
from tallylake.functions.columns import named
from tallylake.functions.measures import sum_counts, build_measures, safe_divide
from tallylake.functions.money import to_money_total, cents, is_valid_money, total
from tallylake.functions.patterns import CASH_OUT, TRANSFER, is_origin_drained
from tallylake.functions.text import canonical_type
from tallylake.operators.histories import (
    SkewAwareWindow,
    min_after,
    sum_before,
    rolling_sum,
    with_expiry_rows,
)
from tallylake.plans.star import StarSchema
from tallylake.schemas import LARGE_TRANSFER_THRESHOLD, MONEY_TYPE
from tallylake.sources.scratch import materialize


def find_drained_accounts(silver_df: DataFrame) -> DataFrame:
    """Return accounts drained by a transfer or cash-out, with counts, total amount, receiver count and time range."""
    drains_df = silver_df.filter(
        canonical_type().isin(TRANSFER, CASH_OUT) & is_origin_drained()
    )
    return drains_df.groupBy("name_orig").agg(
        count("*").alias("drain_count"),
        *build_measures("fraud_count"),
        *named(
            drained_total=total(cents("old_balance_orig")),
            receivers=count_distinct("name_dest"),
            first_ts=F.min("txn_ts"),
            last_ts=F.max("txn_ts"),
        ),
    )


def get_transfers_and_cashouts(star: StarSchema) -> DataFrame:
    """Return transfers and cash-outs with a non-null timestamp, adding it as ``time`` in epoch microseconds."""
    txns_df = star.facts_of_types(TRANSFER, CASH_OUT).filter(
        col("transaction_date_time").isNotNull()
    )
    return txns_df.withColumn("time", to_epoch_micros("transaction_date_time"))


def match_transfers_to_cashouts(star: StarSchema) -> DataFrame:
    """Match each transfer to its receiver's next cash-out within 24 hours.

    This is an as-of join: transfers and cash-outs share one window, partitioned by the intermediary account, in
    which each transfer looks ahead. That avoids a per-account cross join of transfers and cash-outs.
    """
    is_transfer = col("type") == TRANSFER
    timeline_df = get_transfers_and_cashouts(star).withColumns(
        {
            "account_id": when(is_transfer, col("dest_account_id")).otherwise(
                col("orig_account_id")
            ),
            # Offset cash-outs by one microsecond so that transfers with the same timestamp can match them.
            "position": col("time") + when(is_transfer, 0).otherwise(1),
        }
    )
    cashout = when(~is_transfer, struct("time", "transaction_id", "amount", "is_fraud"))
    matched_df = SkewAwareWindow(timeline_df, ["account_id"], ["position"]).accumulate(
        timeline_df, cashout=min_after(cashout)
    )
    delay_micros = col("cashout.time") - col("time")
    return matched_df.filter(is_transfer & (delay_micros <= MICROS_PER_DAY)).select(
        *named(
            transfer_id="transaction_id",
            cashout_id="cashout.transaction_id",
            account_id="account_id",
            transfer_amount="amount",
            cashout_amount="cashout.amount",
            hours_between=delay_micros / MICROS_PER_HOUR,
            same_amount=coalesce(col("amount") == col("cashout.amount"), lit(False)),
            both_fraud=coalesce(col("is_fraud") & col("cashout.is_fraud"), lit(False)),
        )
    )


def find_split_transfers(
    silver_df: DataFrame, threshold: int = LARGE_TRANSFER_THRESHOLD
) -> DataFrame:
    """Detect structuring: transfers too small to be flagged that total more than ``threshold`` within 24 hours.

    Returns one row per sender and window end time, with aggregates over the rolling window (both bounds inclusive).
    """
    transfers_df = silver_df.filter(
        (canonical_type() == TRANSFER) & col("txn_ts").isNotNull()
    )
    unflagged_df = transfers_df.withColumn("amount", cents("amount")).filter(
        f"amount > 0 and amount <= {threshold}"
    )
    measure_names = ("txn_count", "fraud_count", "amount_total")
    totals_by_ts_df = materialize(
        unflagged_df.groupBy("name_orig", "txn_ts").agg(
            *build_measures(*measure_names)
        ),
        "instants",
    )

    timeline_df = with_expiry_rows(
        totals_by_ts_df.withColumn("time", to_epoch_micros("txn_ts")),
        "time",
        MICROS_PER_DAY,
    )
    rolling_aggs = {f"recent_{name}": rolling_sum(name) for name in measure_names}
    rolling_df = (
        SkewAwareWindow(timeline_df, ["name_orig"], ["position"])
        .accumulate(timeline_df, **rolling_aggs)
        .filter(~col("expired"))
    )
    window_totals_df = rolling_df.withColumns(
        {name: col(name) + zeroifnull(f"recent_{name}") for name in measure_names}
    )
    above_threshold_df = window_totals_df.filter(
        col("amount_total") > threshold
    ).withColumn("amount_total", to_money_total("amount_total"))
    return above_threshold_df.select(*totals_by_ts_df.columns)


def compute_threshold_curve(
    silver_df: DataFrame, threshold: int = LARGE_TRANSFER_THRESHOLD
) -> DataFrame:
    """Compute the precision and recall of flagging transfers above each distinct amount and above ``threshold``."""
    transfers_df = silver_df.filter(
        (canonical_type() == TRANSFER)
        & col("is_fraud").isNotNull()
        & is_valid_money("amount")
    )
    # Add the threshold as an unlabelled row so that it appears on the curve without affecting any count.
    threshold_df = silver_df.sparkSession.range(1, numPartitions=1).select(
        lit(threshold).cast(MONEY_TYPE).alias("amount")
    )
    combined_df = transfers_df.withColumn("amount", cents("amount")).unionByName(
        threshold_df, allowMissingColumns=True
    )
    totals_by_amount_df = materialize(
        combined_df.groupBy("amount").agg(
            *build_measures("labelled_count", "fraud_count", "fraud_amount")
        )
    )

    sort_keyed_df = totals_by_amount_df.withColumn("negated", -col("amount"))
    cumulative_df = SkewAwareWindow(sort_keyed_df, [], ["negated"]).accumulate(
        sort_keyed_df,
        flagged_count=sum_before("labelled_count"),
        fraud_caught=sum_before("fraud_count"),
        fraud_amount_caught=sum_before("fraud_amount"),
    )
    return cumulative_df.fillna(0, subset=["flagged_count", "fraud_caught"]).select(
        col("amount").alias("threshold"),
        "flagged_count",
        "fraud_caught",
        *named(
            fraud_amount_caught=to_money_total("fraud_amount_caught"),
            precision=safe_divide("fraud_caught", "flagged_count"),
            recall=safe_divide(
                "fraud_caught",
                totals_by_amount_df.agg(sum_counts("fraud_count")).scalar(),
            ),
        ),
    )
