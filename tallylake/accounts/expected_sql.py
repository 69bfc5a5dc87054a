"""DuckDB reference queries for the expected statements and daily balances."""

from tallylake.functions.sql_terms import ACCOUNT_ENTRIES_SQL

ACCOUNT_STATEMENT_SQL = f"""
select account_id, row_number() over history as entry_no, account_code, transaction_id, role, transaction_date_time,
    transaction_type, counterparty_code, amount, new_balance as balance_after,
    coalesce(sum(if(role = 'orig', amount, null)) over history, 0)::decimal(28, 2) as sent_to_date,
    coalesce(sum(if(role = 'dest', amount, null)) over history, 0)::decimal(28, 2) as received_to_date
from {ACCOUNT_ENTRIES_SQL}
window history as (partition by account_id order by transaction_date_time nulls first, transaction_id, role desc)
"""

ACCOUNT_DAILY_BALANCE_SQL = f"""
with kept as (
    select *, transaction_date_time::date as active_day,
        unnest(generate_series(greatest(active_day, date '2025-01-01'), date '2025-01-31', interval 1 day))::date as day
    from {ACCOUNT_ENTRIES_SQL}
    where transaction_date_time < '2025-02-01' and new_balance is not null and account_code not like 'M%'
)
select account_id, day, last(new_balance order by transaction_date_time, transaction_id, role desc) as closing_balance,
    max(active_day) as last_active_day, count(*) filter (active_day = day) as entry_count
from kept group by account_id, day
"""
