"""Tests for the individual cleaning steps and the Silver build job."""

import csv
from datetime import date, datetime

import pytest

from tallylake.lake import read_table
from tallylake.plans import cleaning
from tallylake.plans.silver import build_silver, quarantine_rejects, read_silver
from tallylake.schemas import (
    BRONZE_SCHEMA,
    FLAG_FIELDS,
    MONEY_FIELDS,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    SILVER_SCHEMA,
    TEXT_FIELDS,
)
from tests.compare import assert_dataframes_equal, collect_rows
from tests.support import at, create_df, make_raw_file, make_record, make_silver_row

RECORDS = [
    make_record(),
    make_record(),
    make_record(amount="10.00"),
    make_record(
        step="744", amount="92445516.64", oldbalanceDest=None, isFlaggedFraud=None
    ),
    make_record(type=None),
    make_record(amount="12,480.50", isFraud="2"),
]
EXPECTED_SILVER_ROWS = [
    make_silver_row(),
    make_silver_row(),
    make_silver_row(
        744, amount=92445516.64, old_balance_dest=None, is_flagged_fraud=None
    ),
]


@pytest.fixture
def csv_file(tmp_path):
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, RECORD_FIELDS)
        writer.writeheader()
        writer.writerows(RECORDS)
    return str(tmp_path / "raw.csv")


def test_drop_incomplete_handles_string_and_typed_columns(spark):
    rows = [
        ("PAYMENT", 1.5, None),
        (" ", 0.0, "x"),
        (None, 2.5, "x"),
        ("", 2.5, "x"),
        ("DEBIT", None, "x"),
    ]
    complete_df = cleaning.drop_incomplete(
        create_df(spark, rows, "type string, amount float, note string"),
        ["type", "amount"],
    )
    assert collect_rows(complete_df) == rows[:2]


def test_deduplicates_on_raw_string_values(spark):
    records = [
        make_record(),
        make_record(amount="10.00"),
        make_record(oldbalanceDest=None),
        make_record(oldbalanceDest=""),
    ]
    raw_df = create_df(
        spark,
        make_raw_file("a.csv", 2, *records) + make_raw_file("b.csv", 3, *records),
        BRONZE_SCHEMA,
    )
    assert_dataframes_equal(
        cleaning.deduplicate_records(raw_df), create_df(spark, records, RECORD_SCHEMA)
    )


def test_fills_only_null_types_and_account_codes_with_unknown(spark):
    records_df = create_df(
        spark,
        [make_record(type=None, nameOrig="", nameDest=None, amount=None)],
        RECORD_SCHEMA,
    )
    expected_df = create_df(
        spark,
        [make_record(type="UNKNOWN", nameOrig="", nameDest="UNKNOWN", amount=None)],
        RECORD_SCHEMA,
    )
    assert_dataframes_equal(cleaning.fill_unknown_text(records_df), expected_df)


def test_replaces_step_with_timestamp_and_date(spark):
    steps_df = create_df(spark, [(0,), (10,), (None,)], "step int")
    result_df = cleaning.with_event_time(steps_df)
    assert result_df.columns == ["txn_ts", "datetime"]
    assert collect_rows(result_df) == [
        (at(0), date(2025, 1, 1)),
        (at(10), date(2025, 1, 1)),
        (None, None),
    ]
    assert collect_rows(
        cleaning.with_event_time(steps_df, origin=datetime(2030, 6, 1))
    )[1][0] == datetime(2030, 6, 1, 10)


@pytest.mark.parametrize("money_type", ["double", "float"])
def test_casts_fields_to_target_types(spark, money_type):
    assert dict(
        cleaning.convert_types(
            create_df(spark, RECORDS, RECORD_SCHEMA), money_type
        ).dtypes
    ) == {
        "step": "double",
        **dict.fromkeys(TEXT_FIELDS, "string"),
        **dict.fromkeys(MONEY_FIELDS, money_type),
        **dict.fromkeys(FLAG_FIELDS, "boolean"),
    }


def test_build_silver_cleans_csv_reports_counts_and_quarantines_malformed_rows(
    spark, csv_file, tmp_path
):
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    create_df(
        spark, [make_silver_row(name_orig="from an earlier run")], SILVER_SCHEMA
    ).write.parquet(silver_path)

    report = build_silver(spark, csv_file, silver_path, quarantine_path)
    assert report == {
        "rows_read": 6,
        "rows_complete": 5,
        "rows_distinct": 4,
        "rows_valid": 3,
    }
    assert_dataframes_equal(
        spark.read.parquet(silver_path),
        create_df(spark, EXPECTED_SILVER_ROWS, SILVER_SCHEMA),
    )
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "amount", "reason", "bad_fields"
    )
    assert collect_rows(quarantined_df) == [
        ("12,480.50", "malformed", "amount,isFraud")
    ]


def test_every_complete_row_is_either_valid_or_malformed(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "bronze_txns")
    combined_df = cleaning.filter_valid_rows(raw_df).union(
        cleaning.get_malformed_rows(raw_df).select(*raw_df.columns)
    )
    assert_dataframes_equal(combined_df, cleaning.drop_incomplete(raw_df))


def test_rerun_without_malformed_rows_clears_quarantine(spark, csv_file, tmp_path):
    silver_path, quarantine_path, well_formed_path = (
        str(tmp_path / name) for name in ("silver", "quarantine", "tidy")
    )
    build_silver(spark, csv_file, silver_path, quarantine_path)
    create_df(spark, RECORDS[:-1], RECORD_SCHEMA).write.parquet(well_formed_path)
    assert (
        build_silver(spark, well_formed_path, silver_path, quarantine_path)[
            "rows_valid"
        ]
        == 3
    )
    assert spark.read.parquet(quarantine_path).count() == 0


def test_build_silver_supports_float_money_type_and_log_amount(
    spark, csv_file, tmp_path
):
    build_silver(
        spark,
        csv_file,
        str(tmp_path / "silver"),
        str(tmp_path / "bad"),
        money_type="float",
        amount_log=True,
    )
    max_amount_row = max(
        collect_rows(
            spark.read.parquet(str(tmp_path / "silver")).select("amount", "amount_log")
        )
    )
    assert max_amount_row == (92445520.0, pytest.approx(18.34213))


def test_build_silver_refuses_to_overwrite_non_table_directory(
    spark, csv_file, tmp_path
):
    with pytest.raises(FileExistsError):
        build_silver(spark, csv_file, str(tmp_path), str(tmp_path / "quarantine"))
    assert (tmp_path / "raw.csv").exists()


def test_read_silver_returns_empty_df_before_first_write(spark, tmp_path):
    assert_dataframes_equal(
        read_silver(spark, str(tmp_path / "silver")),
        create_df(spark, [], SILVER_SCHEMA),
    )


def test_rejects_are_partitioned_by_reason(spark, tmp_path):
    rejects_df = quarantine_rejects(
        create_df(spark, make_raw_file("a.csv", 2, *RECORDS), BRONZE_SCHEMA),
        str(tmp_path),
    )
    assert sorted(
        collect_rows(rejects_df.select("line_no", "reason", "bad_fields"))
    ) == [
        (3, "duplicate", None),
        (6, "incomplete", "type"),
        (7, "malformed", "amount,isFraud"),
    ]
    assert len(list(tmp_path.glob("reason=*"))) == 3
