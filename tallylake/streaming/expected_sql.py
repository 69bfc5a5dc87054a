"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tallylake.functions.sql_terms import (
    SILVER_PROJECTION_SQL,
    IS_COMPLETE_SQL,
    RECORD_FIELDS_SQL,
    FRAUD_COUNT_SQL,
    RECORD_TIME_SQL,
    SILVER_IN_CENTS_SQL,
    IS_WELL_FORMED_SQL,
    canonicalize_sql,
    cents,
    clean_records_sql,
    join_terms,
    total,
    value,
)
from tallylake.schemas import RECORD_FIELDS

# DuckDB accepts NaN, Infinity and trailing commas, which are not valid JSON, so reject them explicitly.
_IS_VALID_JSON_SQL = r"""
    json_valid(payload)
    and not regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), 'nan|inf|,\s*[}\]]', 'i')
"""
_MESSAGE_BODIES_SQL = f"""(
    select *, count(*) as deliveries,
        case when {_IS_VALID_JSON_SQL} then if(json_type(payload) = 'OBJECT', payload, null) end as body,
        if(body is null, 'dead', 'landed') as status
    from txn_feed group by message_id, shard, received_at, payload
)"""
_JSON_FIELDS_SQL = join_terms(
    RECORD_FIELDS, lambda name: f"(body ->> '$.{name}') as {name}"
)
_STRING_FIELDS_SQL = join_terms(
    RECORD_FIELDS,
    lambda name: f"if(json_type(body, '$.{name}') = 'VARCHAR', {name}, null) as {name}",
)
_DECODED_MESSAGES_SQL = f"(select *, {_JSON_FIELDS_SQL} from {_MESSAGE_BODIES_SQL})"
_STRING_ONLY_MESSAGES_SQL = (
    f"(select * replace ({_STRING_FIELDS_SQL}) from {_DECODED_MESSAGES_SQL})"
)

LANDED_MESSAGES_SQL = f"select message_id, received_at, status, {RECORD_FIELDS_SQL} from {_DECODED_MESSAGES_SQL}"

STREAMED_SILVER_SQL = f"select * from {clean_records_sql('bronze_txns')}"

ROUTED_SILVER_SQL = f"""
with usable as (
    select {RECORD_FIELDS_SQL}, arrived_at between {RECORD_TIME_SQL} and {RECORD_TIME_SQL} + interval 24 hours as on_time
    from bronze_txns where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}
)
select {SILVER_PROJECTION_SQL}, if(on_time, 'silver', 'diverted') as route
from (select distinct * from usable where on_time union all select * from usable where not on_time)
"""

NEVER_ON_TIME_SQL = f"""
select {SILVER_PROJECTION_SQL}
from (
    select {RECORD_FIELDS_SQL} from bronze_txns where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}
    group by all having not bool_or(arrived_at between {RECORD_TIME_SQL} and {RECORD_TIME_SQL} + interval 24 hours)
)
"""

HOURLY_INDICATORS_SQL = f"""
select date_trunc('hour', txn_ts) as hour_start, {canonicalize_sql()} as type, count(*) as txn_count, {FRAUD_COUNT_SQL} as fraud_count,
    count(*) filter (is_flagged_fraud) as flagged_count, {total(cents("amount"))} as amount_total,
    {total(cents("amount"), "is_fraud")} as fraud_amount
from {clean_records_sql(_DECODED_MESSAGES_SQL)} group by 1, 2
"""

ACCOUNT_STATE_SQL = f"""
with entries as (
    select name_orig as account_code, true as sent, amount, new_balance_orig as reported, txn_ts from {SILVER_IN_CENTS_SQL}
    union all
    select name_dest, false, amount, null, null from {SILVER_IN_CENTS_SQL}
)
select account_code, count(*) filter (sent) as sent_count, {total("amount", "sent")} as sent_amount,
    count(*) filter (not sent) as received_count, {total("amount", "not sent")} as received_amount,
    first(reported order by txn_ts desc, reported) filter (txn_ts is not null and reported is not null) as balance,
    max(txn_ts) filter (reported is not null) as balance_ts
from entries group by account_code
"""

FEED_HEALTH_SQL = f"""
select shard, date_trunc('hour', received_at) as hour_start, sum(deliveries)::bigint as deliveries,
    count(*) as messages, count(*) filter (delay is null) as untimed, count(*) filter (delay > 3600000000) as late,
    max((delay - (delay % 1000000 + 1000000) % 1000000) // 1000000) as max_delay_seconds
from (select *, epoch_us(received_at) - epoch_us({RECORD_TIME_SQL}) as delay from {_STRING_ONLY_MESSAGES_SQL}) group by 1, 2
"""

LARGE_TRANSFER_ALERTS_SQL = f"""
select * exclude (kind)
from (
    select message_id, received_at, {RECORD_TIME_SQL} as txn_ts, nameOrig as name_orig, nameDest as name_dest,
        {cents(value("amount"))} as amount, {canonicalize_sql()} as kind
    from {_STRING_ONLY_MESSAGES_SQL}
)
where kind = 'TRANSFER' and amount > 200000
"""

DRAIN_CASHOUT_ALERTS_SQL = f"""
with moves as (select *, {canonicalize_sql()} as kind from {SILVER_IN_CENTS_SQL})
select distinct d.name_orig as victim, d.name_dest as mule, c.name_dest as agent, d.amount,
    d.txn_ts as transfer_ts, c.txn_ts as cashout_ts
from moves d join moves c on c.name_orig = d.name_dest and c.amount = d.amount
    and c.txn_ts between d.txn_ts and d.txn_ts + interval 24 hours
where d.kind = 'TRANSFER' and d.old_balance_orig > 0 and d.new_balance_orig = 0 and c.kind = 'CASH_OUT'
"""

USABLE_MESSAGES_SQL = f"""
select message_id, type, name_orig, name_dest, {cents("amount")} as amount, txn_ts, is_fraud
from (select message_id, {SILVER_PROJECTION_SQL} from (select * from {_DECODED_MESSAGES_SQL} where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}))
"""
