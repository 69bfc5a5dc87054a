"""DuckDB reference queries for the expected output of the layer jobs. Surrogate keys with unspecified values are omitted."""

from tallylake.functions.sql_terms import (
    ARRIVAL_ORDER_SQL,
    SILVER_PROJECTION_SQL,
    IS_COMPLETE_SQL,
    DENORMALIZED_FACTS_SQL,
    RECORD_FIELDS_SQL,
    FRAUD_COUNT_SQL,
    KNOWN_TYPES_SQL,
    SILVER_AS_FACTS_SQL,
    IS_WELL_FORMED_SQL,
    canonicalize_sql,
    cents,
    clean_records_sql,
    join_terms,
    filled,
    malformed,
    total,
)
from tallylake.plans.star import NATURAL_KEY_COLUMNS
from tallylake.schemas import RECORD_FIELDS, REQUIRED_FIELDS, TEXT_FIELDS, TYPED_FIELDS
from tallylake.streaming.expected_sql import LANDED_MESSAGES_SQL

_CSV_FIELD = '("[^"]*"|[^",]*)'
_FIRST_ARRIVALS = f"""(
    select arrived_at, source_file, line_no, {SILVER_PROJECTION_SQL}
    from (
        select * from bronze_txns where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}
        qualify row_number() over (partition by {RECORD_FIELDS_SQL} order by {ARRIVAL_ORDER_SQL}) = 1
    )
)"""

LANDING_TO_BRONZE_SQL = rf"""
with trimmed as (
    select source_file, line_no,
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', '') as line
    from landing_lines
), good as (
    select source_file, line_no,
        [replace(field, '"', '') for field in regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] as fields
    from trimmed where regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD}){{10}}')
), headers as (
    select source_file, fields as header from good where line_no = 1 and list_has_all(fields, {list(RECORD_FIELDS)})
)
select source_file, line_no,
    {join_terms(RECORD_FIELDS, lambda name: f"nullif(fields[list_position(header, '{name}')], '') as {name}")}
from good join headers using (source_file) where line_no > 1
"""

BRONZE_TO_SILVER_SQL = f"select * from {clean_records_sql('bronze_txns')}"

COMPLETE_RECORDS_SQL = f"select * from bronze_txns where {IS_COMPLETE_SQL}"

DISTINCT_RECORDS_SQL = f"select distinct {RECORD_FIELDS_SQL} from bronze_txns"

FILL_UNKNOWN_TEXT_SQL = f"""
select * exclude (arrived_at) replace ({join_terms(TEXT_FIELDS, lambda name: f"coalesce({name}, 'UNKNOWN') as {name}")})
from bronze_txns
"""

TYPED_RECORDS_SQL = f"""
select *, case when amount > -1 then ln(amount + 1) end as amount_log
from (select source_file, line_no, {SILVER_PROJECTION_SQL} from ({FILL_UNKNOWN_TEXT_SQL}))
"""

NORMALIZE_TYPE_LABELS_SQL = f"""
select source_file, line_no, raw_type, {canonicalize_sql("raw_type")} as type,
    coalesce({canonicalize_sql("raw_type")} in {KNOWN_TYPES_SQL}, false) as is_known
from (select source_file, line_no, type as raw_type from bronze_txns)
"""

CLEANING_ROW_FUNNEL_SQL = f"""
select (select count(*) from bronze_txns) as rows_read,
    (select count(*) from bronze_txns where {IS_COMPLETE_SQL}) as rows_complete,
    (select count(*) from ({DISTINCT_RECORDS_SQL}) where {IS_COMPLETE_SQL}) as rows_distinct,
    (select count(*) from ({BRONZE_TO_SILVER_SQL})) as rows_valid
"""

CLEANING_REJECTS_SQL = f"""
with judged as (
    select *, case
        when not {IS_COMPLETE_SQL} then 'incomplete'
        when row_number() over (partition by {RECORD_FIELDS_SQL} order by {ARRIVAL_ORDER_SQL}) > 1 then 'duplicate'
        when not {IS_WELL_FORMED_SQL} then 'malformed' end as reason
    from bronze_txns
)
select source_file, line_no, reason, case reason
    when 'incomplete' then concat_ws(',', {join_terms(REQUIRED_FIELDS, lambda name: f"if({filled(name)}, null, '{name}')")})
    when 'malformed' then concat_ws(',', {join_terms(TYPED_FIELDS, lambda name: f"if({malformed(name)}, '{name}', null)")})
    end as bad_fields, {RECORD_FIELDS_SQL}
from judged where reason is not null
"""

SILVER_INCREMENTAL_LOAD_SQL = f"""
select source_file, line_no, if(arrived_at < '2025-01-16', 1, 2) as load_run, * exclude ({ARRIVAL_ORDER_SQL})
from {_FIRST_ARRIVALS}
"""

SILVER_SLICED_RUN_SQL = f"""
select datetime, count(*) as row_count, {FRAUD_COUNT_SQL} as fraud_count, {total(cents("amount"))} as amount_total,
    min(txn_ts) as first_ts, max(txn_ts) as last_ts
from ({BRONZE_TO_SILVER_SQL}) group by datetime
"""

_TRANSACTION_COLUMNS = (
    "type",
    "amount",
    "name_orig",
    "old_balance_orig",
    "new_balance_orig",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
    "txn_ts",
)
_TRANSACTION_MATCH_CONDITION = join_terms(
    _TRANSACTION_COLUMNS,
    lambda name: f"s.{name} is not distinct from w.{name}",
    " and ",
)
SILVER_MERGE_SQL = f"""
with incoming as (
    select {ARRIVAL_ORDER_SQL}, {SILVER_PROJECTION_SQL} from (select * from bronze_txns where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL})
), winners as (
    select * from incoming
    qualify row_number() over (
        partition by {", ".join(_TRANSACTION_COLUMNS)} order by arrived_at desc, source_file desc, line_no desc
    ) = 1
)
select s.* replace (
        if(w.line_no is null, s.is_fraud, w.is_fraud) as is_fraud,
        if(w.line_no is null, s.is_flagged_fraud, w.is_flagged_fraud) as is_flagged_fraud
    ),
    if(w.line_no is not null
        and (s.is_fraud is distinct from w.is_fraud or s.is_flagged_fraud is distinct from w.is_flagged_fraud),
        'updated', 'unchanged') as action
from silver_txns s left join winners w on {_TRANSACTION_MATCH_CONDITION}
union all
select w.* exclude ({ARRIVAL_ORDER_SQL}), 'inserted' from winners w anti join silver_txns s on {_TRANSACTION_MATCH_CONDITION}
"""

SILVER_DAY_BACKFILL_SQL = f"""
with fresh as (select * from ({BRONZE_TO_SILVER_SQL}) where datetime between '2025-01-10' and '2025-01-16')
select *, true as rebuilt from fresh
union all
select *, false from silver_txns anti join fresh using (datetime)
"""

TYPE_DIMENSION_SQL = """
select row_number() over (order by type)::int as type_id, type as transaction_type
from (select distinct type from silver_txns)
"""

ACCOUNT_DIMENSION_SQL = """
select account_code, row_number() over (order by account_code) as account_id
from (select name_orig as account_code from silver_txns union select name_dest from silver_txns)
"""

GOLD_STABLE_KEYS_SQL = f"""
with keyed as (
    select type_id, o.account_id as orig_account_id, d.account_id as dest_account_id,
        s.* exclude (transaction_type, orig_account_code, dest_account_code)
    from {SILVER_AS_FACTS_SQL} s
    join ({TYPE_DIMENSION_SQL}) t on t.transaction_type = s.transaction_type
    join ({ACCOUNT_DIMENSION_SQL}) o on o.account_code = orig_account_code
    join ({ACCOUNT_DIMENSION_SQL}) d on d.account_code = dest_account_code
)
select row_number() over (
    order by transaction_date_time nulls first, type_id, orig_account_id, dest_account_id, amount nulls first,
        old_balance_orig nulls first, new_balance_orig nulls first, old_balance_dest nulls first,
        new_balance_dest nulls first, is_fraud nulls first, is_flagged_fraud nulls first
    ) as transaction_id, *
from keyed
"""

NEW_FACTS_WITHOUT_IDS_SQL = f"select * from {SILVER_AS_FACTS_SQL}"

_FACT_MATCH_CONDITION = join_terms(
    NATURAL_KEY_COLUMNS, lambda name: f"s.{name} is not distinct from w.{name}", " and "
)
LOADED_FACTS_WITHOUT_IDS_SQL = f"""
select s.*, true as is_new
from {SILVER_AS_FACTS_SQL} s
anti join {DENORMALIZED_FACTS_SQL} w on {_FACT_MATCH_CONDITION}
union all by name
select * exclude (transaction_id, type_id, orig_account_id, dest_account_id), false as is_new from {DENORMALIZED_FACTS_SQL}
"""

UPSERTED_ACCOUNTS_WITHOUT_IDS_SQL = f"""
select account_code, account_id as previous_id from dwh_accounts
union all
select account_code, null from ({ACCOUNT_DIMENSION_SQL}) anti join dwh_accounts using (account_code)
"""

MERGED_KEYS_SQL = f"""
with types as (
    select type_id, min(type_id) over (partition by {canonicalize_sql("transaction_type")}) as kept from dwh_types
), accounts as (
    select account_id, min(account_id) over (partition by account_code) as kept from dwh_accounts
)
select f.* replace (
    coalesce(t.kept, f.type_id) as type_id,
    coalesce(o.kept, orig_account_id) as orig_account_id,
    coalesce(d.kept, dest_account_id) as dest_account_id
)
from dwh_txns f
left join types t on t.type_id = f.type_id
left join accounts o on o.account_id = orig_account_id
left join accounts d on d.account_id = dest_account_id
"""

GOLD_PUBLISH_SQL = f"""
select transaction_id, type_id, orig_account_id, dest_account_id, amount, case
    when coalesce(length(transaction_type) > 10, true) then 'bad_type'
    when coalesce(length(orig_account_code) > 15, true) then 'bad_origin'
    when coalesce(length(dest_account_code) > 15, true) then 'bad_destination'
    else 'published' end as status
from {DENORMALIZED_FACTS_SQL}
"""

CSV_TO_GOLD_SQL = f"""
select datetime as day, type as transaction_type, count(*) as txn_count, {FRAUD_COUNT_SQL} as fraud_count,
    {total(cents("amount"))} as amount_total, {total(cents("amount"), "is_fraud")} as fraud_amount,
    count(distinct name_orig) as senders, count(distinct name_dest) as receivers
from {clean_records_sql(f"({LANDING_TO_BRONZE_SQL})")} group by datetime, type
"""

SCHEDULED_LAYER_REFRESH_SQL = f"""
with facts as (
    select date_trunc('week', arrived_at)::date as week_start, * from {_FIRST_ARRIVALS}
), accounts as (
    select min(week_start) as week_start
    from (select week_start, unnest([name_orig, name_dest]) as code from facts) group by code
), types as (
    select min(week_start) as week_start from facts group by type
), runs as (
    select date_trunc('week', arrived_at)::date as week_start,
        count(distinct source_file) as files, count(*) as rows_read
    from bronze_txns group by 1
)
select *,
    (select count(*) from facts where week_start = runs.week_start) as facts_added,
    (select {total(cents("amount"))} from facts where week_start = runs.week_start) as amount_added,
    (select count(*) from accounts where week_start = runs.week_start) as accounts_added,
    (select count(*) from types where week_start = runs.week_start) as types_added,
    (select count(*) from facts where week_start <= runs.week_start) as facts_total
from runs
"""

SILVER_HANDOVER_SQL = f"""
select load_run, type as transaction_type, count(*) as silver_rows, {FRAUD_COUNT_SQL} as fraud_rows, count(*) as fact_rows,
    {total(cents("amount"))} as amount_total, list_unique(list(name_orig) || list(name_dest))::bigint as accounts
from {_FIRST_ARRIVALS} join (values (1), (2)) runs(load_run) on load_run = 2 or arrived_at < '2025-01-16'
group by load_run, type
"""

DELIVERY_WITHDRAWAL_SQL = f"""
select source_file, line_no,
    case when withdrawn then 'removed' when turn = 1 then 'kept' else 'reassigned' end as action,
    {SILVER_PROJECTION_SQL}
from (
    select *, arrived_at::date = '2025-01-15' as withdrawn,
        row_number() over (partition by {RECORD_FIELDS_SQL} order by {ARRIVAL_ORDER_SQL}) as turn
    from bronze_txns where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}
    qualify row_number() over (partition by {RECORD_FIELDS_SQL} order by withdrawn, {ARRIVAL_ORDER_SQL}) = 1
)
"""

_SOURCES = ("gateway", "branch", "feed")
MULTI_SOURCE_SILVER_SQL = f"""
with delivered as (
    select 'gateway' as source, {RECORD_FIELDS_SQL} from bronze_txns
    union all select 'branch', {RECORD_FIELDS_SQL} from ({LANDING_TO_BRONZE_SQL})
    union all select 'feed', {RECORD_FIELDS_SQL} from ({LANDED_MESSAGES_SQL})
), records as (
    select {RECORD_FIELDS_SQL}, {join_terms(_SOURCES, lambda name: f"count(*) filter (source = '{name}') as {name}_copies")}
    from (select source, {join_terms(RECORD_FIELDS, lambda name: f"nullif({name}, '') as {name}")} from delivered)
    where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL} group by {RECORD_FIELDS_SQL}
)
select {SILVER_PROJECTION_SQL}, {join_terms(_SOURCES, lambda name: f"{name}_copies")} from records
"""

FACTS_BY_DAY_SQL = """
select *, transaction_date_time::date as datetime,
    coalesce(transaction_date_time::date between '2025-01-10' and '2025-01-16', false) as in_period
from dwh_txns
"""

SYNCED_LABELS_SQL = f"""
with labels as (
    select transaction_id, min(s.is_fraud) as low, max(s.is_fraud) as high
    from {DENORMALIZED_FACTS_SQL} f
    join {SILVER_AS_FACTS_SQL} s
        on {join_terms(NATURAL_KEY_COLUMNS, lambda name: f"f.{name} is not distinct from s.{name}", " and ")}
    group by transaction_id
)
select f.* replace (if(low = high, low, f.is_fraud) as is_fraud), f.is_fraud as previous_is_fraud,
    case when low is null then 'unmatched' when low <> high then 'disputed'
        when low = f.is_fraud then 'confirmed' else 'revised' end as status
from dwh_txns f left join labels using (transaction_id)
"""
