"""DuckDB SQL fragments that mirror the data lake's value formats.

Each package has an ``expected_sql`` module that defines its expected query results in plain single-node SQL.
Those reference queries are built from these fragments, and the tests compare Spark's results against them.
"""

from collections.abc import Callable, Iterable

from tallylake.schemas import (
    FLAG_FIELDS,
    KNOWN_TYPES,
    MONEY_COLUMNS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
)

NUMBER_PATTERN_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
RECORD_FIELDS_SQL = ", ".join(RECORD_FIELDS)
ARRIVAL_ORDER_SQL = "arrived_at, source_file, line_no"
KNOWN_TYPES_SQL = str(KNOWN_TYPES)


def join_terms(
    items: Iterable, to_sql: Callable[..., str], separator: str = ", "
) -> str:
    return separator.join(to_sql(item) for item in items)


def filled(text: str) -> str:
    return f"coalesce({text}, '') <> ''"


def canonicalize_sql(column: str = "type") -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_')"


def value(field: str) -> str:
    """Build SQL that parses a raw field into its typed value, or null if it is missing or malformed."""
    if field in TEXT_FIELDS:
        return f"nullif({field}, '')"
    if field in FLAG_FIELDS:
        normalized = canonicalize_sql(field)
        return (
            f"case when {normalized} in ('1', 'T', 'TRUE', 'Y', 'YES') then true"
            f" when {normalized} in ('0', 'F', 'FALSE', 'N', 'NO') then false end"
        )
    number = f"try_cast(trim({field}, ' ') as double)"
    limit = "1e6" if field == "step" else "1e16"
    return f"case when regexp_full_match({field}, {NUMBER_PATTERN_SQL}) and abs({number}) < {limit} then {number} end"


def malformed(field: str) -> str:
    return f"({filled(field)} and {value(field)} is null)"


def cents(amount: str) -> str:
    return f"try_cast(cast({amount} as varchar) as decimal(18, 2))"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) filter ({where}), 0)::decimal(28, 2)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"({numerator})::double / nullif({denominator}, 0)::double"


RECORD_TIME_SQL = f"(timestamp '2025-01-01' + to_microseconds(round({value('step')} * 3600000000)::bigint))"
IS_COMPLETE_SQL = f"({join_terms(REQUIRED_FIELDS, filled, ' and ')})"
IS_WELL_FORMED_SQL = f"(not ({join_terms(TYPED_FIELDS, malformed, ' or ')}))"
FRAUD_COUNT_SQL = "count(*) filter (is_fraud)"
FRAUD_RATE_SQL = safe_divide_sql(FRAUD_COUNT_SQL, "count(is_fraud)")

SILVER_PROJECTION_SQL = f"""
    type, {value("amount")} as amount,
    nameOrig as name_orig, {value("oldbalanceOrg")} as old_balance_orig, {value("newbalanceOrig")} as new_balance_orig,
    nameDest as name_dest, {value("oldbalanceDest")} as old_balance_dest, {value("newbalanceDest")} as new_balance_dest,
    {value("isFraud")} as is_fraud, {value("isFlaggedFraud")} as is_flagged_fraud,
    {RECORD_TIME_SQL} as txn_ts, {RECORD_TIME_SQL}::date as datetime
"""
_MONEY_IN_CENTS_SQL = join_terms(MONEY_COLUMNS, lambda name: f"{cents(name)} as {name}")
SILVER_IN_CENTS_SQL = f"(select * replace ({_MONEY_IN_CENTS_SQL}) from silver_txns)"
DENORMALIZED_FACTS_SQL = """(
    select f.*, transaction_type, o.account_code as orig_account_code, d.account_code as dest_account_code
    from dwh_txns f
    left join dwh_types t on t.type_id = f.type_id
    left join dwh_accounts o on o.account_id = orig_account_id
    left join dwh_accounts d on d.account_id = dest_account_id
)"""
SILVER_AS_FACTS_SQL = f"""(
    select type as transaction_type, name_orig as orig_account_code, name_dest as dest_account_code,
        old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest, amount,
        is_fraud, is_flagged_fraud, txn_ts as transaction_date_time
    from {SILVER_IN_CENTS_SQL}
)"""
ACCOUNT_ENTRIES_SQL = f"""(
    select *, 'orig' as role, orig_account_id as account_id, orig_account_code as account_code,
        dest_account_code as counterparty_code, old_balance_orig as old_balance, new_balance_orig as new_balance
    from {DENORMALIZED_FACTS_SQL}
    union all
    select *, 'dest', dest_account_id, dest_account_code, orig_account_code, old_balance_dest, new_balance_dest
    from {DENORMALIZED_FACTS_SQL}
)"""


def clean_records_sql(raw_relation: str) -> str:
    """Build SQL that validates, deduplicates and parses raw records into Silver rows."""
    return f"(select {SILVER_PROJECTION_SQL} from (select distinct {RECORD_FIELDS_SQL} from {raw_relation} where {IS_COMPLETE_SQL} and {IS_WELL_FORMED_SQL}))"
