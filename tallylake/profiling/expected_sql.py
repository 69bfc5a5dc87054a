"""DuckDB reference queries that define the expected results of the exact profiles."""

from tallylake.functions.sql_terms import (
    ARRIVAL_ORDER_SQL,
    RECORD_FIELDS_SQL,
    FRAUD_COUNT_SQL,
    NUMBER_PATTERN_SQL,
    RECORD_TIME_SQL,
    SILVER_IN_CENTS_SQL,
    join_terms,
    filled,
    safe_divide_sql,
    total,
    value,
)
from tallylake.schemas import (
    FIELD_MAX_LENGTHS,
    RECORD_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
)

_UNION_ALL = " union all "


def _missing_counts_sql(name: str) -> str:
    return f"""
    select stage, '{name}' as column_name, count(present) as row_count,
        count(present) filter ({name} is null) as null_count, count(*) filter ({name} = '') as empty_count,
        count(*) filter ({name} <> '') as filled_count
    from (values ('raw'), ('distinct')) stages(stage) left join staged using (stage) group by stage
    """


def _numeric_summary_sql(name: str) -> str:
    return f"""
    select '{name}' as column_name, count(v) as value_count, avg(v) as mean, stddev_samp(v) as stddev, min(v) as min,
        quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.75) as p75, max(v) as max
    from (select ({value(name)})::double as v from bronze_txns)
    """


def _text_summary_sql(name: str) -> str:
    return f"""
    select '{name}' as column_name, coalesce(sum(n), 0)::bigint as value_count, count(*) as distinct_count,
        first(v order by n desc, v) as top_value, coalesce(max(n), 0) as top_count
    from (select {name} as v, count(*) as n from bronze_txns where {filled(name)} group by 1)
    """


def _text_width_sql(name: str) -> str:
    return f"""
    select '{name}' as column_name, max(length({name}))::int as max_length,
        first({name} order by length({name}) desc, {name}) as longest_value, {FIELD_MAX_LENGTHS[name]} as model_width,
        count(*) filter (length({name}) > {FIELD_MAX_LENGTHS[name]}) as too_long_count
    from bronze_txns where {name} is not null
    """


def _kinds(name: str) -> str:
    return f"""
    select '{name}' as column_name, count(*) filter (kind = 0) as missing_count,
        count(*) filter (kind = 1) as integer_count, count(*) filter (kind = 2) as number_count,
        count(*) filter (kind = 3) as text_count
    from (
        select case when not {filled(name)} then 0 when regexp_full_match({name}, ' *[+-]?[0-9]{{1,18}} *') then 1
            when regexp_full_match({name}, {NUMBER_PATTERN_SQL}) then 2 else 3 end as kind
        from bronze_txns
    )
    """


def _code(name: str) -> str:
    return f"if({filled(name)}, dense_rank() over (partition by {filled(name)} order by {name}) - 1, -1)"


EXPLORATION_OVERVIEW_SQL = f"""
with staged as (
    select 'raw' as stage, true as present, {RECORD_FIELDS_SQL} from bronze_txns
    union all
    select distinct 'distinct', true, {RECORD_FIELDS_SQL} from bronze_txns
)
{join_terms(RECORD_FIELDS, _missing_counts_sql, _UNION_ALL)}
"""

EXPLORATION_TABLE_SQL = f"""
with typed as (
    select distinct {join_terms(RECORD_FIELDS, lambda name: f"{value(name)} as {name}")}, {RECORD_TIME_SQL} as txn_ts
    from bronze_txns
), completed as (
    select * replace (coalesce(amount, (select quantile_cont(amount, 0.5) from typed)) as amount),
        amount is null as amount_was_missing
    from typed
)
select * exclude (txn_ts), case when amount > -1 then ln(amount + 1) end as amount_log, txn_ts from completed
"""

HEAD_AND_TAIL_SQL = f"""
with ends as (
    (select 'head' as side, * from bronze_txns order by {ARRIVAL_ORDER_SQL} limit 5)
    union all
    (select 'tail', * from bronze_txns order by arrived_at desc, source_file desc, line_no desc limit 5)
)
select side, row_number() over (partition by side order by {ARRIVAL_ORDER_SQL})::int as ordinal,
    source_file, line_no, {RECORD_FIELDS_SQL}, {RECORD_TIME_SQL} as txn_ts
from ends
"""

DESCRIBE_NUMERIC_SQL = join_terms(TYPED_FIELDS, _numeric_summary_sql, _UNION_ALL)

DESCRIBE_TEXT_SQL = join_terms(TEXT_FIELDS, _text_summary_sql, _UNION_ALL)

TEXT_WIDTH_CHECK_SQL = join_terms(TEXT_FIELDS, _text_width_sql, _UNION_ALL)

INFER_COLUMN_TYPES_SQL = f"""
select *,
    case when text_count > 0 or integer_count + number_count = 0 then 'string'
        when number_count > 0 then 'double' else 'bigint' end as inferred_type,
    case when integer_count > 0.99 * (integer_count + number_count + text_count) then 'bigint'
        when integer_count + number_count > 0.99 * (integer_count + number_count + text_count) then 'double'
        else 'string' end as likely_type
from ({join_terms(RECORD_FIELDS, _kinds, _UNION_ALL)})
"""

CATEGORY_CODES_SQL = f"""
select source_file, line_no, {_code("type")} as type_code,
    {_code("nameOrig")} as name_orig_code, {_code("nameDest")} as name_dest_code
from bronze_txns
"""

CLASS_DISTRIBUTION_SQL = f"""
select is_fraud, count(*) as txn_count, {safe_divide_sql("count(*)", "sum(count(*)) over ()")} as share
from silver_txns where is_fraud is not null group by is_fraud
"""

TYPE_FREQUENCY_SQL = f"""
select type, count(*) as txn_count, {safe_divide_sql("count(*)", "sum(count(*)) over ()")} as share,
    row_number() over (order by count(*) desc, type)::int as frequency_rank
from silver_txns group by type
"""

FRAUD_TYPE_FREQUENCY_SQL = f"""
select *, {safe_divide_sql("fraud_count", "sum(fraud_count) over ()")} as fraud_share,
    row_number() over (order by fraud_count desc, type)::int as frequency_rank
from (select type, {FRAUD_COUNT_SQL} as fraud_count, count(*) as txn_count from silver_txns group by type)
where fraud_count > 0
"""

AMOUNT_BOXPLOT_SQL = """
with used as (
    select is_fraud, amount from silver_txns where is_fraud is not null and amount > -1e16 and amount < 1000000
), boxes as (
    select is_fraud, quantile_cont(amount, 0.25) as q1, quantile_cont(amount, 0.5) as median,
        quantile_cont(amount, 0.75) as q3
    from used group by is_fraud
), fenced as (
    select *, amount between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as inside
    from used join boxes using (is_fraud)
)
select is_fraud, count(*) as txn_count, q1, median, q3, min(amount) filter (inside) as whisker_low,
    max(amount) filter (inside) as whisker_high, count(*) filter (not inside) as outlier_count
from fenced group by is_fraud, q1, median, q3
"""

AMOUNT_BY_CLASS_SQL = f"""
select is_fraud, count(*) as txn_count, {total("amount")} as amount_total, avg(amount)::double as amount_mean,
    quantile_cont(amount::double, 0.5) as amount_median, max(amount) as amount_max
from {SILVER_IN_CENTS_SQL} where is_fraud is not null and amount is not null group by is_fraud
"""

HEAVY_RECEIVERS_SQL = f"""
select nameDest as name_dest, count(*) as estimated_count, sum(count(*)) over ()::bigint as total_count
from bronze_txns where {filled("nameDest")} group by nameDest
qualify 200 * estimated_count >= total_count
"""

_CSV_FIELD = '("[^"]*"|[^",]*)'
CSV_FIRST_LOOK_SQL = rf"""
with trimmed as (
    select source_file, line_no,
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', '') as line
    from landing_lines
), split as (
    select *, case when regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*')
        then [replace(field, '"', '') for field in regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] end as fields
    from trimmed
), headers as (
    select source_file, len(fields) as width, generate_subscripts(fields, 1)::int as ordinal,
        unnest(fields) as column_name
    from split where line_no = 1 and line <> ''
), counted as (
    select source_file, ordinal, column_name, count(v) as record_count, count(line_no) - count(v) as skipped_lines,
        count(*) filter (v <> '') as filled_count, list(v order by line_no) filter (v is not null) as in_order,
        count(*) filter (regexp_full_match(v, ' *[+-]?[0-9]{{1,18}} *')) as integers,
        count(*) filter (regexp_full_match(v, {NUMBER_PATTERN_SQL})) as numbers
    from (
        select *, if(len(fields) = width, fields[ordinal], null) as v
        from headers left join (select * from split where line_no > 1) using (source_file)
    )
    group by source_file, ordinal, column_name
)
select * exclude (in_order, integers, numbers),
    case when filled_count = 0 or numbers < filled_count then 'string'
        when integers < filled_count then 'double' else 'bigint' end as inferred_type,
    case when integers > 0.99 * filled_count then 'bigint'
        when numbers > 0.99 * filled_count then 'double' else 'string' end as likely_type,
    list_aggregate(in_order[:5], 'string_agg', '|') as head_values,
    list_aggregate(in_order[greatest(record_count - 4, 1):], 'string_agg', '|') as tail_values
from counted
"""
