"""DuckDB reference queries for the expected dashboard tables."""

from tallylake.functions.sql_terms import (
    ACCOUNT_ENTRIES_SQL,
    DENORMALIZED_FACTS_SQL,
    FRAUD_RATE_SQL,
    FRAUD_COUNT_SQL,
    canonicalize_sql,
    safe_divide_sql,
    total,
)

_FRAUD_AMOUNT = total("amount", "is_fraud")

FRAUD_INDICATORS_SQL = f"""
select transaction_date_time::date as day, coalesce({canonicalize_sql("transaction_type")}, 'UNKNOWN') as transaction_type,
    count(*) as txn_count, {FRAUD_COUNT_SQL} as fraud_count, count(*) filter (is_flagged_fraud) as flagged_count,
    {total("amount")} as amount_total, {_FRAUD_AMOUNT} as fraud_amount, {FRAUD_RATE_SQL} as fraud_rate
from {DENORMALIZED_FACTS_SQL} group by 1, 2
"""

FRAUD_INDICATOR_TOTALS_SQL = f"""
with used as (
    select * replace ({canonicalize_sql("transaction_type")} as transaction_type), transaction_date_time::date as day,
        if(dest_account_code like 'M%', 'merchant', 'customer') as receiver_kind
    from {DENORMALIZED_FACTS_SQL}
    where transaction_date_time is not null and transaction_type is not null and dest_account_code is not null
)
select day, transaction_type, receiver_kind, count(*) as txn_count, {FRAUD_COUNT_SQL} as fraud_count,
    {total("amount")} as amount_total, {_FRAUD_AMOUNT} as fraud_amount, count(distinct orig_account_id) as senders,
    count(distinct orig_account_id) filter (is_fraud) as fraud_senders
from used group by cube (day, transaction_type, receiver_kind) having count(*) > 0
"""

FRAUD_RATE_BY_TYPE_SQL = f"""
select type_id, transaction_type, count(transaction_id) as txn_count, count(is_fraud) as labelled_count,
    {FRAUD_COUNT_SQL} as fraud_count, {FRAUD_RATE_SQL} as fraud_rate, {_FRAUD_AMOUNT} as fraud_amount
from dwh_types left join dwh_txns using (type_id) group by 1, 2
"""

FRAUD_BY_HOUR_OF_WEEK_SQL = f"""
select (slot // 24 + 1)::int as weekday, (slot % 24)::int as hour_of_day, count(transaction_id) as txn_count,
    {FRAUD_COUNT_SQL} as fraud_count, {_FRAUD_AMOUNT} as fraud_amount, {FRAUD_RATE_SQL} as fraud_rate
from range(168) slots(slot)
left join dwh_txns on slot = (isodow(transaction_date_time) - 1) * 24 + hour(transaction_date_time)
group by slot
"""

FRAUD_TREND_SQL = f"""
with calendar as (
    select unnest(generate_series(
        min(transaction_date_time)::date, max(transaction_date_time)::date, interval 1 day
    ))::date as day
    from dwh_txns
), daily as (
    select day, count(transaction_id) as txn_count, count(is_fraud) as labelled, {FRAUD_COUNT_SQL} as fraud_count,
        {_FRAUD_AMOUNT} as loss
    from calendar left join dwh_txns on day = transaction_date_time::date group by day
)
select day, txn_count, fraud_count, fraud_count - lag(fraud_count) over (order by day) as fraud_change,
    {safe_divide_sql("sum(fraud_count) over seven", "sum(labelled) over seven")} as fraud_rate_7d,
    sum(loss) over (order by day)::decimal(28, 2) as fraud_amount_to_date
from daily window seven as (order by day rows 6 preceding)
"""

FRAUD_BY_AMOUNT_BAND_SQL = f"""
select (case when amount < 0 then -1 when amount < 1 then 0 else strpos(amount::varchar, '.') - 1 end)::int as band,
    count(*) as txn_count, {FRAUD_COUNT_SQL} as fraud_count, {total("amount")} as amount_total, {FRAUD_RATE_SQL} as fraud_rate
from dwh_txns where amount is not null group by 1
"""

TOP_FRAUD_ACCOUNTS_SQL = f"""
select role, row_number() over (partition by role order by fraud_amount desc, account_id)::int as fraud_rank,
    * exclude (role)
from (
    select role, account_id, account_code, {FRAUD_COUNT_SQL} as fraud_count, {_FRAUD_AMOUNT} as fraud_amount,
        count(*) as txn_count
    from {ACCOUNT_ENTRIES_SQL} group by 1, 2, 3
)
where fraud_count > 0 qualify fraud_rank <= 100
"""

TOP_MERCHANTS_PER_DAY_SQL = f"""
select day, row_number() over (partition by day order by amount_total desc, account_id)::int as day_rank,
    * exclude (day), {safe_divide_sql("amount_total", "sum(amount_total) over (partition by day)")} as day_share
from (
    select transaction_date_time::date as day, dest_account_id as account_id, dest_account_code as account_code,
        count(*) as txn_count, count(distinct orig_account_id) as payers, {total("amount")} as amount_total
    from {DENORMALIZED_FACTS_SQL} where transaction_date_time is not null and dest_account_code like 'M%' group by 1, 2, 3
)
qualify day_rank <= 10
"""

REFRESHED_SNAPSHOT_SQL = f"""
select account_id, count(*) filter (role = 'orig') as sent_count, {total("amount", "role = 'orig'")} as sent_amount,
    count(*) filter (role = 'dest') as received_count, {total("amount", "role = 'dest'")} as received_amount,
    count(distinct transaction_id) filter (is_fraud) as fraud_count, max(transaction_date_time) as last_ts,
    case count(*) filter (transaction_date_time < '2025-01-25')
        when 0 then 'new' when count(*) then 'unchanged' else 'updated' end as refresh_status
from {ACCOUNT_ENTRIES_SQL} group by account_id
"""
