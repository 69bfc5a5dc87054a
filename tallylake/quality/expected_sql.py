"""DuckDB SQL for the expected results of the data quality checks."""

from tallylake.functions.sql_terms import (
    ACCOUNT_ENTRIES_SQL,
    ARRIVAL_ORDER_SQL,
    IS_COMPLETE_SQL,
    DENORMALIZED_FACTS_SQL,
    RECORD_FIELDS_SQL,
    KNOWN_TYPES_SQL,
    RECORD_TIME_SQL,
    SILVER_AS_FACTS_SQL,
    SILVER_IN_CENTS_SQL,
    IS_WELL_FORMED_SQL,
    canonicalize_sql,
    cents,
    join_terms,
    filled,
    malformed,
    safe_divide_sql,
    total,
    value,
)
from tallylake.plans.star import NATURAL_KEY_COLUMNS
from tallylake.schemas import MONEY_COLUMNS, MONEY_FIELDS, TABLE_SCHEMAS

_UNION_ALL = " union all "

_DOMAIN_RULES = {
    "type_domain": f"{filled('type')} and {canonicalize_sql()} not in {KNOWN_TYPES_SQL}",
    "step_range": f"{malformed('step')} or {value('step')} not in (select unnest(range(1, 745))::double)",
    "money_format": join_terms(MONEY_FIELDS, malformed, " or "),
    "flag_domain": "isFraud not in ('', '0', '1') or isFlaggedFraud not in ('', '0', '1')",
    "merchant_balance": f"nameDest like 'M%' and ({value('oldbalanceDest')} <> 0 or {value('newbalanceDest')} <> 0)",
    "text_width": "length(type) > 10 or length(nameOrig) > 15 or length(nameDest) > 15",
}
_PASSING_ROWS = {
    "completeness": f"bronze_txns where {IS_COMPLETE_SQL}",
    "validity": f"bronze_txns where {IS_WELL_FORMED_SQL}",
    "uniqueness": f"(select distinct {RECORD_FIELDS_SQL} from bronze_txns)",
    "consistency": f"bronze_txns where type in {KNOWN_TYPES_SQL}",
    "accuracy": (
        f"bronze_txns where abs({cents(value('oldbalanceOrg'))}::decimal(28, 2) - {cents(value('newbalanceOrig'))})"
        f" = {cents(value('amount'))}"
    ),
    "timeliness": f"bronze_txns where arrived_at between {RECORD_TIME_SQL} and {RECORD_TIME_SQL} + interval 24 hours",
}
_VIOLATIONS = {
    "transaction_id_unique": "count(*) - count(distinct transaction_id) from dwh_txns",
    "account_id_unique": "count(*) - count(distinct account_id) from dwh_accounts",
    "account_code_unique": "count(*) - count(distinct account_code) from dwh_accounts",
    "type_id_unique": "count(*) - count(distinct type_id) from dwh_types",
    "transaction_type_unique": "count(*) - count(distinct transaction_type) from dwh_types",
    "type_id_present": f"count(*) from {DENORMALIZED_FACTS_SQL} where transaction_type is null",
    "orig_account_id_present": f"count(*) from {DENORMALIZED_FACTS_SQL} where orig_account_code is null",
    "dest_account_id_present": f"count(*) from {DENORMALIZED_FACTS_SQL} where dest_account_code is null",
    "account_code_width": "count(*) from dwh_accounts where length(account_code) > 15",
    "transaction_type_width": "count(*) from dwh_types where length(transaction_type) > 10",
}


def _precision_loss_sql(name: str) -> str:
    return f"""
    select '{name}' as column_name, count(*) as value_count, count(*) filter (error <> 0) as changed_count,
        coalesce(max(abs(error)), 0)::decimal(28, 2) as max_error, {total("error")} as net_error
    from (select {cents(name)} as exact, {cents(f"{name}::float::double")} - exact as error from silver_txns)
    where exact is not null
    """


def _readback_sql(table: str) -> str:
    return _UNION_ALL.join(f"""
        select '{table}' as table_name, '{field.name}' as column_name, {ordinal} as ordinal,
            '{field.dataType.simpleString()}' as data_type, count(*) as row_count, count({field.name}) as non_null_count
        from {table}
        """ for ordinal, field in enumerate(TABLE_SCHEMAS[table], start=1))


_DOMAIN_COUNTS = [
    f"select '{name}', count(*) from bronze_txns where {rule}"
    for name, rule in _DOMAIN_RULES.items()
]
BRONZE_DOMAIN_CHECKS_SQL = f"""
select *, (select count(*) from bronze_txns) as rows_checked, violations = 0 as passed
from ({_UNION_ALL.join(_DOMAIN_COUNTS)})
    checks(check_name, violations)
"""

QUALITY_SCORECARD_SQL = f"""
select dimension, checked, passed, {safe_divide_sql("passed", "checked")} as score
from (
    select *, (select count(*) from bronze_txns) as checked
    from ({join_terms(_PASSING_ROWS, lambda name: f"select '{name}', count(*) from {_PASSING_ROWS[name]}", _UNION_ALL)})
        scores(dimension, passed)
)
"""

DUPLICATE_RECORDS_SQL = f"""
select first(source_file order by {ARRIVAL_ORDER_SQL}) as source_file, first(line_no order by {ARRIVAL_ORDER_SQL}) as line_no,
    count(*) as copies, count(distinct source_file) as files,
    min(arrived_at) as first_arrived_at, max(arrived_at) as last_arrived_at
from bronze_txns group by {RECORD_FIELDS_SQL} having count(*) > 1
"""

FILE_LOAD_AUDIT_SQL = f"""
with judged as (
    select source_file, arrived_at as arrival, {RECORD_TIME_SQL} as txn_ts, case
        when not {IS_COMPLETE_SQL} then 'incomplete'
        when row_number() over (partition by {RECORD_FIELDS_SQL} order by {ARRIVAL_ORDER_SQL}) > 1 then 'duplicate'
        when not {IS_WELL_FORMED_SQL} then 'malformed' else 'loaded' end as fate
    from bronze_txns
)
select source_file, min(arrival) as arrived_at, count(*) as row_count,
    count(*) filter (fate = 'incomplete') as incomplete, count(*) filter (fate = 'duplicate') as duplicates,
    count(*) filter (fate = 'malformed') as malformed, count(*) filter (fate = 'loaded') as loaded,
    count(*) filter (fate = 'loaded' and arrival > txn_ts + interval 24 hours) as loaded_late,
    min(txn_ts) filter (fate = 'loaded') as oldest_ts
from judged group by source_file
"""

ARRIVAL_LATENESS_SQL = f"""
select limit_hours, count(*) filter (arrived_at between ts and ts + to_hours(limit_hours)) as on_time,
    count(*) filter (arrived_at > ts + to_hours(limit_hours)) as late, count(*) filter (arrived_at < ts) as ahead,
    {safe_divide_sql("on_time", "count(ts)")} as on_time_share
from unnest([1, 3, 6, 12, 24, 48, 96, 168, 336]) limits(limit_hours)
left join (select arrived_at, {RECORD_TIME_SQL} as ts from bronze_txns) on ts is not null
group by limit_hours
"""

FLAG_RULE_CHECK_SQL = f"""
select coalesce({canonicalize_sql()} = 'TRANSFER' and amount > 200000, false) as rule_flag, is_flagged_fraud, is_fraud,
    count(*) as txn_count, {total("amount")} as amount_total
from {SILVER_IN_CENTS_SQL} group by 1, 2, 3
"""

MONEY_PRECISION_AUDIT_SQL = join_terms(MONEY_COLUMNS, _precision_loss_sql, _UNION_ALL)

SILVER_WAREHOUSE_RECONCILIATION_SQL = f"""
with silver as (select {", ".join(NATURAL_KEY_COLUMNS)} from {SILVER_AS_FACTS_SQL}),
warehouse as (select {", ".join(NATURAL_KEY_COLUMNS)} from {DENORMALIZED_FACTS_SQL}),
sides as (
    select 'silver' as side, * from silver
    union all select 'warehouse', * from warehouse
    union all select 'both', * from (from silver intersect all from warehouse)
)
select transaction_date_time::date as day, count(*) filter (side = 'silver') as silver_rows,
    count(*) filter (side = 'warehouse') as warehouse_rows, count(*) filter (side = 'both') as matched,
    silver_rows - matched as silver_only, warehouse_rows - matched as warehouse_only,
    {total("amount", "side = 'silver'")} as silver_amount, {total("amount", "side = 'warehouse'")} as warehouse_amount
from sides group by 1
"""

WAREHOUSE_INTEGRITY_CHECKS_SQL = f"""
select *, violations = 0 as passed
from ({join_terms(_VIOLATIONS, lambda name: f"select '{name}', {_VIOLATIONS[name]}", _UNION_ALL)}) checks(check_name, violations)
"""

BALANCE_ARITHMETIC_CHECK_SQL = f"""
with checked as (
    select *, {canonicalize_sql("transaction_type")} as type,
        (old_balance_orig::decimal(27, 2) + if(type = 'CASH_IN', amount, -amount))::decimal(28, 2) as expected_balance
    from {DENORMALIZED_FACTS_SQL}
)
select transaction_id, type, orig_account_id, amount, old_balance_orig, new_balance_orig, expected_balance,
    (new_balance_orig - expected_balance)::decimal(28, 2) as difference, is_fraud
from checked where type in {KNOWN_TYPES_SQL} and new_balance_orig <> expected_balance
"""

BALANCE_CONTINUITY_BREAKS_SQL = f"""
select account_id, transaction_id, role, transaction_date_time, old_balance,
    lag(transaction_id) over history as previous_transaction_id, lag(new_balance) over history as previous_balance,
    (old_balance::decimal(27, 2) - previous_balance)::decimal(28, 2) as gap
from {ACCOUNT_ENTRIES_SQL}
where transaction_date_time is not null and old_balance is not null and new_balance is not null
    and account_code not like 'M%'
window history as (partition by account_id order by transaction_date_time, transaction_id, role desc)
qualify gap <> 0
"""

LAYER_READBACK_CHECK_SQL = join_terms(
    ("silver_txns", "dwh_txns", "dwh_accounts", "dwh_types"), _readback_sql, _UNION_ALL
)
