"""DuckDB reference queries for the expected feature tables and the rows that the models score."""

from tallylake.functions.sql_terms import (
    SILVER_IN_CENTS_SQL,
    canonicalize_sql,
    cents,
    clean_records_sql,
    safe_divide_sql,
    total,
)

_TXNS_BY_ROLE = f"""(
    select *, name_orig as account_code, true as sent from {SILVER_IN_CENTS_SQL}
    union all
    select *, name_dest, false from {SILVER_IN_CENTS_SQL}
)"""
_PRECEDING_WINDOW = "order by txn_ts range between {since} preceding and interval 1 microsecond preceding"

TRANSACTION_FEATURES_SQL = f"""
select name_orig, name_dest, txn_ts, {canonicalize_sql()} as type, amount,
    case when amount > -1 then ln(amount::double + 1) end as amount_log, hour(txn_ts)::int as hour_of_day,
    name_dest like 'M%' as dest_is_merchant,
    (new_balance_orig::decimal(27, 2) - old_balance_orig)::decimal(28, 2) as orig_balance_change,
    if(dest_is_merchant, null, new_balance_dest::decimal(27, 2) - old_balance_dest)::decimal(28, 2)
        as dest_balance_change,
    case when old_balance_orig > 0 then {safe_divide_sql("amount", "old_balance_orig")} end as balance_share, is_fraud
from {SILVER_IN_CENTS_SQL}
"""

ACCOUNT_FEATURES_SQL = f"""
select account_code, account_code like 'M%' as is_merchant,
    count(*) filter (sent) as sent_count, {total("amount", "sent")} as sent_amount,
    max(amount) filter (sent) as sent_max,
    count(*) filter (sent and {canonicalize_sql()} = 'CASH_OUT') as cash_out_count,
    count(*) filter (not sent) as received_count, {total("amount", "not sent")} as received_amount,
    count(distinct name_dest) filter (sent) as receivers, count(distinct name_orig) filter (not sent) as senders,
    count(distinct txn_ts::date) as active_days
from {_TXNS_BY_ROLE} group by account_code
"""

SENDER_VELOCITY_FEATURES_SQL = f"""
select name_orig, name_dest, txn_ts, amount, count(*) over recent as count_24h,
    coalesce(sum(amount) over recent, 0)::decimal(28, 2) as amount_24h,
    (epoch_us(txn_ts) - epoch_us(max(txn_ts) over history)) / 3600000000 as hours_since_previous,
    txn_ts = min(txn_ts) over (partition by name_orig, name_dest) as new_receiver
from {SILVER_IN_CENTS_SQL} where txn_ts is not null
window recent as (partition by name_orig {_PRECEDING_WINDOW.format(since="interval 24 hours")}),
    history as (partition by name_orig {_PRECEDING_WINDOW.format(since="unbounded")})
"""

RECEIVER_HISTORY_FEATURES_SQL = f"""
select name_orig, name_dest, txn_ts, amount, count(*) over history as prior_count,
    count(if(is_fraud, 1, null)) over history as prior_fraud_count,
    count(distinct name_orig) over history as prior_senders, (avg(amount) over history)::double as prior_mean_amount
from {SILVER_IN_CENTS_SQL} where txn_ts is not null
window history as (partition by name_dest {_PRECEDING_WINDOW.format(since="unbounded")})
"""

ACCOUNT_VOLUMES_SQL = f"""
select account_code, count(*) filter (sent) as sent_count, count(*) filter (not sent) as received_count,
    {total("amount", "sent and amount > 0")} as sent_amount,
    {total("amount", "not sent and amount > 0")} as received_amount
from {_TXNS_BY_ROLE} group by account_code
"""

HELD_OUT_ROWS_SQL = f"""
select type, name_orig, name_dest, amount, txn_ts, is_fraud from {SILVER_IN_CENTS_SQL} where txn_ts >= '2025-01-25'
"""

DELIVERED_ROWS_SQL = f"""
select type, name_orig, name_dest, {cents("amount")} as amount, txn_ts, is_fraud from {clean_records_sql("bronze_txns")}
"""

HELD_OUT_HISTORIES_SQL = f"""
select type, name_orig, name_dest, txn_ts, amount, count_24h, amount_24h, hours_since_previous, new_receiver,
    prior_count, coalesce(known_frauds, 0) as prior_fraud_count, prior_senders, prior_mean_amount, is_fraud
from ({HELD_OUT_ROWS_SQL})
join (select distinct * exclude (amount) from ({SENDER_VELOCITY_FEATURES_SQL})) using (name_orig, name_dest, txn_ts)
join (select distinct * exclude (amount) from ({RECEIVER_HISTORY_FEATURES_SQL})) using (name_orig, name_dest, txn_ts)
left join (
    select name_dest, count(*) as known_frauds from silver_txns where is_fraud and txn_ts < '2025-01-25' group by all
) using (name_dest)
"""
