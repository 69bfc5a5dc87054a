"""Test column expressions against pure Python reference implementations. All inputs are synthetic, many of them malformed."""

import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallylake.functions import clock
from tallylake.functions.money import cents, is_valid_money
from tallylake.functions.parsing import parse_field
from tallylake.functions.patterns import is_origin_drained
from tallylake.functions.records import has_malformed_fields, record_digest
from tallylake.functions.text import canonical_type
from tallylake.schemas import RECORD_SCHEMA
from tallylake.session import session_settings
from tests import odd_tables
from tests.compare import collect_rows
from tests.support import at, create_df, make_record


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def in_any_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def number(text, limit):
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if abs(float(text)) < limit else None


def round_to_cents(value):
    if value is None or not abs(value) < 1e16:
        return None
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize(("field", "limit"), [("amount", 1e16), ("step", 1e6)])
def test_only_well_formed_numbers_below_limit_are_parsed(
    spark, in_any_mode, field, limit
):
    short_strings = [
        "".join(chars)
        for length in range(6)
        for chars in product("7.e-+ dx\t", repeat=length)
    ]
    inputs = [
        *short_strings,
        *odd_tables.EDGE_CASE_STEPS,
        *odd_tables.EDGE_CASE_MONEY_STRINGS,
        *odd_tables.MALFORMED_MONEY,
        None,
    ]
    inputs += [
        "9999999999999999",
        "9999999999999998",
        "0" * 5000 + "1",
        "1" * 5000 + "x",
    ]
    df = create_df(spark, [(text,) for text in inputs], f"{field} string")
    assert dict(collect_rows(df.select(field, parse_field(field)))) == {
        text: number(text, limit) for text in inputs
    }
    expected_malformed = {
        text: bool(text) and number(text, limit) is None for text in inputs
    }
    assert (
        dict(collect_rows(df.select(field, has_malformed_fields([field]))))
        == expected_malformed
    )


def test_flag_parsing_ignores_only_surrounding_spaces_and_ascii_case(
    spark, in_any_mode
):
    expected = {
        **dict.fromkeys(["1", "t", "TRUE", " y", "Yes  "], True),
        **dict.fromkeys(["0", " 0", "F", "false", "n", "nO"], False),
        **dict.fromkeys(
            ["2", "00", "1.0", "\t1", "1\n", "yeſ", "y es", " ", "", None], None
        ),
    }
    flags_df = create_df(spark, [(text,) for text in expected], "isFraud string")
    assert (
        dict(collect_rows(flags_df.select("isFraud", parse_field("isFraud"))))
        == expected
    )


def test_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark, in_any_mode):
    rng = Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10**digits, places)
        for digits in range(17)
        for places in [0, 2, 3] * 50
    ]
    values += [
        math.nextafter(midpoint, direction)
        for midpoint in (0.005, -0.005, 1.005, 2.675)
        for direction in (-9, midpoint, 9)
    ]
    values += [
        *odd_tables.EDGE_CASE_AMOUNTS,
        *odd_tables.NON_FINITE_VALUES,
        1e13,
        1e13 - 0.01,
        9999999999999998.0,
        -0.0,
        5e-324,
    ]
    amounts_df = create_df(spark, list(enumerate(values)), "at int, value double")
    result_df = amounts_df.select(
        "at", cents("value").alias("cents"), is_valid_money("value").eqNullSafe(True)
    )
    assert result_df.schema["cents"].dataType.simpleString() == "decimal(18,2)"
    expected = [round_to_cents(value) for value in values]
    assert sorted(collect_rows(result_df)) == [
        (index, amount, amount is not None) for index, amount in enumerate(expected)
    ]


def test_is_origin_drained_compares_balances_rounded_to_cents(spark):
    balances = [
        None,
        0.0,
        0.005,
        -0.005,
        math.nextafter(0.005, 0),
        math.nextafter(-0.005, 0),
        7.0,
        1e16,
        math.nan,
    ]
    balance_pairs = list(product(balances, repeat=2))
    df = create_df(
        spark, balance_pairs, "old_balance_orig double, new_balance_orig double"
    )
    expected = [
        ((round_to_cents(old_balance) or 0) > 0 and round_to_cents(new_balance) == 0,)
        for old_balance, new_balance in balance_pairs
    ]
    assert collect_rows(df.select(is_origin_drained().eqNullSafe(True))) == expected


def test_canonical_type_normalizes_only_spaces_hyphens_and_ascii_case(spark):
    expected = {
        " cash-in ": "CASH_IN",
        "débito": "DéBITO",
        "a b\t": "A B\t",
        "  ": "",
        "DEBIT": "DEBIT",
        None: None,
    }
    labels_df = create_df(spark, [(label,) for label in expected], "type string")
    assert dict(collect_rows(labels_df.select("type", canonical_type()))) == expected


def test_record_digest_does_not_collide_on_delimiters_or_null_markers(spark):
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product("|,0", repeat=length)
        ),
    ]
    records = [
        make_record(type=txn_type, amount=amount)
        for txn_type, amount in product(values, repeat=2)
    ]
    digests = collect_rows(
        create_df(spark, records * 2, RECORD_SCHEMA).select(record_digest())
    )
    assert len(set(digests)) == len(records)


@pytest.mark.parametrize(
    "step", [0, 10, 1.5, 744, -0.25, 1610.5, 7345.75, 999999, -999999]
)
def test_step_timestamps_are_timezone_independent(spark, step):
    timestamp = clock.step_to_timestamp(lit(step))
    time_columns = [
        timestamp,
        clock.day_of(timestamp),
        clock.hour_start(timestamp),
        clock.to_epoch_micros(timestamp),
    ]
    epoch_micros = (at(step) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert collect_rows(spark.range(1).select(*time_columns)) == [
        (at(step), at(step).date(), at(math.floor(step)), epoch_micros)
    ]


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    zoned_timestamp = lit("2025-11-02 01:30:00.000007-05:00").cast("timestamp")
    assert collect_rows(spark.range(1).select(clock.to_utc_ntz(zoned_timestamp))) == [
        (datetime(2025, 11, 2, 6, 30, 0, 7),)
    ]
