"""Daily closing balances."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallylake.accounts.entries import (
    ENTRY_ORDER,
    build_account_entries,
    get_customer_ids,
)
from tallylake.functions.clock import day_of, timestamp_ntz_literal
from tallylake.functions.columns import named
from tallylake.plans.star import StarSchema


def compute_daily_balances(
    star: StarSchema, first_day: date, last_day: date
) -> DataFrame:
    """Return each customer's closing balance for every day of the period, starting from their first entry.

    Days without entries are forward-filled with the last balance, even if it predates the period. Entries are
    first aggregated to one row per account and day, with all earlier days collapsed into one row, so the size
    of each window partition is bounded by the length of the period.
    """
    end_ts = timestamp_ntz_literal(
        datetime.combine(last_day + timedelta(days=1), time.min)
    )
    entries = build_account_entries(
        star.facts.filter(col("transaction_date_time") < end_ts)
    ).dropna(subset=["new_balance"])
    active_day = greatest(
        day_of("transaction_date_time"), lit(first_day - timedelta(days=1))
    )
    closing_balances = entries.groupBy(
        "account_id", active_day.alias("active_day")
    ).agg(*named(last=F.max(struct(*ENTRY_ORDER, "new_balance")), entries=count("*")))
    closing_balances = closing_balances.join(
        get_customer_ids(star.accounts), "account_id"
    )

    next_active_day = lead("active_day").over(
        Window.partitionBy("account_id").orderBy("active_day")
    )
    intervals = closing_balances.withColumns(
        {
            "since": greatest("active_day", lit(first_day)),
            "until": coalesce(date_sub(next_active_day, 1), lit(last_day)),
        }
    )
    daily_df = intervals.filter(col("since") <= col("until")).withColumn(
        "day", explode(sequence("since", "until"))
    )
    return daily_df.select(
        "account_id",
        "day",
        *named(
            closing_balance="last.new_balance",
            last_active_day=day_of("last.transaction_date_time"),
            entry_count=when(col("day") == col("active_day"), col("entries")).otherwise(
                0
            ),
        ),
    )
