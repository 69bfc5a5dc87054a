"""Reference DuckDB SQL that defines the expected results of the fraud queries."""

from tallylake.functions.sql_terms import (
    DENORMALIZED_FACTS_SQL,
    FRAUD_COUNT_SQL,
    SILVER_IN_CENTS_SQL,
    canonicalize_sql,
    join_terms,
    safe_divide_sql,
    total,
)

ACCOUNT_DRAINS_SQL = f"""
select name_orig, count(*) as drain_count, {FRAUD_COUNT_SQL} as fraud_count, {total("old_balance_orig")} as drained_total,
    count(distinct name_dest) as receivers, min(txn_ts) as first_ts, max(txn_ts) as last_ts
from {SILVER_IN_CENTS_SQL}
where {canonicalize_sql()} in ('TRANSFER', 'CASH_OUT') and old_balance_orig > 0 and new_balance_orig = 0
group by name_orig
"""

TRANSFER_CASHOUT_PAIRS_SQL = f"""
with moves as (select *, {canonicalize_sql("transaction_type")} as type, transaction_date_time as ts from {DENORMALIZED_FACTS_SQL})
select t.transaction_id as transfer_id, c.transaction_id as cashout_id, t.dest_account_id as account_id,
    t.amount as transfer_amount, c.amount as cashout_amount,
    (epoch_us(c.ts) - epoch_us(t.ts)) / 3600000000 as hours_between,
    coalesce(t.amount = c.amount, false) as same_amount, coalesce(t.is_fraud and c.is_fraud, false) as both_fraud
from moves t join moves c on c.orig_account_id = t.dest_account_id and c.ts between t.ts and t.ts + interval 24 hours
where t.type = 'TRANSFER' and c.type = 'CASH_OUT'
qualify row_number() over (partition by t.transaction_id order by c.ts, c.transaction_id) = 1
"""

SPLIT_TRANSFERS_SQL = f"""
select distinct name_orig, txn_ts, count(*) over span as txn_count,
    count(if(is_fraud, 1, null)) over span as fraud_count, (sum(amount) over span)::decimal(28, 2) as amount_total
from {SILVER_IN_CENTS_SQL}
where {canonicalize_sql()} = 'TRANSFER' and txn_ts is not null and amount > 0 and amount <= 200000
window span as (partition by name_orig order by txn_ts range interval 24 hours preceding)
qualify amount_total > 200000
"""

FLAG_THRESHOLD_CURVE_SQL = f"""
with used as (
    select amount, is_fraud from {SILVER_IN_CENTS_SQL}
    where {canonicalize_sql()} = 'TRANSFER' and is_fraud is not null and amount is not null
    union all
    select 200000, null
), curve as (
    select distinct amount as threshold, count(is_fraud) over above as flagged_count,
        count(if(is_fraud, 1, null)) over above as fraud_caught,
        coalesce(sum(if(is_fraud, amount, null)) over above, 0)::decimal(28, 2) as fraud_amount_caught
    from used window above as (order by amount desc groups between unbounded preceding and 1 preceding)
)
select *, {safe_divide_sql("fraud_caught", "flagged_count")} as "precision",
    {safe_divide_sql("fraud_caught", f"(select {FRAUD_COUNT_SQL} from used)")} as recall
from curve
"""

FRAUD_RINGS_SQL = f"""
with recursive links as (
    select name_orig, name_dest, amount from {SILVER_IN_CENTS_SQL} where is_fraud and {canonicalize_sql()} = 'TRANSFER'
), neighbours as (
    select name_orig as one, name_dest as other from links union select name_dest, name_orig from links
), reached(account_code, member) as (
    select one, one from neighbours
    union
    select other, member from reached join neighbours on one = account_code where member < other
), members as (
    select account_code, min(member) as ring from reached group by account_code
), rings as (
    select ring, count(distinct account_code) as ring_size, count(name_orig) as ring_transfers,
        {total("amount")} as ring_amount
    from members left join links on name_orig = account_code group by ring
)
select account_code, rings.* from members join rings on members.ring = rings.ring
"""


def _risk_iteration_sql(step: int) -> str:
    return f"""
    risk_{step} as materialized (
        select account_code, is_seed, 0.15 * base + 0.85 * coalesce(received, 0) as risk
        from bases left join (
            select coalesce(target, account_code) as account_code, sum(risk / coalesce(targets, 1)) as received
            from risk_{step - 1} left join edges on source = account_code group by 1
        ) using (account_code)
    )"""


ACCOUNT_RISK_SPREAD_SQL = f"""
with edges as materialized (
    select name_orig as source, name_dest as target, coalesce(bool_or(is_fraud), false) as fraud,
        count(*) over (partition by name_orig) as targets
    from silver_txns where {canonicalize_sql()} = 'TRANSFER' and name_orig <> name_dest group by 1, 2
), accounts as (
    select account_code, bool_or(fraud) as is_seed
    from (select target as account_code, fraud from edges union all select source, false from edges) group by 1
), bases as materialized (
    select *, if(is_seed, 1 / (select count(*) from accounts where is_seed), 0)::double as base from accounts
), risk_0 as (
    select account_code, is_seed, base as risk from bases
), {join_terms(range(1, 11), _risk_iteration_sql)}
select * from risk_10
"""
