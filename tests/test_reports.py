"""Tests for the error bounds of approximate aggregates, and for the reports and tables that jobs write."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from math import log

import pytest
from pyspark.sql.functions import col, desc, input_file_name

from tallylake.accounts.statements import read_statement, write_statements
from tallylake.dashboards.queries import approx_active_accounts
from tallylake.dashboards.snapshot import AccountSnapshot
from tallylake.lake import read_table, read_warehouse, resolve_table_path
from tallylake.profiling import categories, expected_sql, exploration
from tallylake.profiling.queries import approx_money_quantiles
from tallylake.quality.readback import validate_table_schemas, find_schema_differences
from tallylake.schemas import ACCOUNTS_SCHEMA, RECORD_SCHEMA
from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    assert_rows_equal,
    collect_rows,
    run_sql,
)
from tests.support import (
    at,
    to_csv_text,
    create_df,
    make_record,
    stopped_before_journaling,
)


def assert_within_rank_error(estimate, sorted_values, quantile):
    """Assert that the estimate occurs in `sorted_values` within 0.1% rank error (plus one rank) of the target quantile."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    rows = approx_money_quantiles(spark, data_dir).collect()
    assert len(rows) == 25
    for row in rows:
        _, silver_rows = run_sql(data_dir, f"select {row.column_name} from silver_txns")
        values = sorted(
            value for (value,) in silver_rows if value is not None and abs(value) < 1e16
        )
        assert row.value_count == len(values)
        assert_within_rank_error(row.estimate, values, row.percent / 100)


def test_active_accounts_are_estimated_within_five_percent(spark, data_dir):
    codes_by_day = defaultdict(list)
    for day, *account_codes in run_sql(
        data_dir, "select txn_ts::date, name_orig, name_dest from silver_txns"
    )[1]:
        if day is not None:
            codes_by_day[day] += account_codes

    rows = approx_active_accounts(spark, data_dir).collect()
    assert {row.day: 2 * row.txn_count for row in rows} == {
        day: len(codes) for day, codes in codes_by_day.items()
    }
    for row in rows:
        window_starts = row.day, row.day - timedelta(days=6), row.day.replace(day=1)
        for estimate, start in zip(
            (row.accounts_day, row.accounts_7d, row.accounts_month), window_starts
        ):
            exact_count = len(
                {
                    code
                    for day in codes_by_day
                    if start <= day <= row.day
                    for code in codes_by_day[day]
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_working_table_treats_missing_and_malformed_values_as_null(spark):
    incomplete_records = [
        make_record(type="", amount="x"),
        make_record(type=None, amount=""),
    ]
    records = [
        *incomplete_records,
        make_record(type=" ", amount="5"),
        make_record(type=" ", amount="5.00"),
        make_record(amount="-1"),
    ]
    working_df = exploration.working_table(create_df(spark, records, RECORD_SCHEMA))
    assert_rows_equal(
        collect_rows(
            working_df.select("type", "amount", "amount_was_missing", "amount_log")
        ),
        [
            (None, 2.0, True, log(3)),
            (" ", 5.0, False, log(6)),
            ("TRANSFER", -1.0, False, None),
        ],
    )


def test_report_summarises_all_raw_rows(spark, odd_dir, tmp_path):
    exploration.write_report(
        spark, resolve_table_path(spark, odd_dir, "bronze_txns"), str(tmp_path)
    )
    sql_by_section = {
        "numeric_summary": expected_sql.DESCRIBE_NUMERIC_SQL,
        "text_summary": expected_sql.DESCRIBE_TEXT_SQL,
        "text_widths": expected_sql.TEXT_WIDTH_CHECK_SQL,
        "column_types": expected_sql.INFER_COLUMN_TYPES_SQL,
        "preview": expected_sql.HEAD_AND_TAIL_SQL,
    }
    for section, sql in sql_by_section.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / section)), odd_dir, sql)


def test_report_deduplicates_class_counts_and_plots_imputed_amounts(spark, tmp_path):
    fraud_records = [
        make_record(isFraud="1", amount=None),
        make_record(isFraud="1", amount="2e6"),
    ]
    non_fraud_records = [
        make_record(type="DEBIT", amount=amount) for amount in ("1", "1", "1", "3", "8")
    ]
    create_df(spark, fraud_records + non_fraud_records, RECORD_SCHEMA).write.parquet(
        str(tmp_path / "raw")
    )
    report = exploration.write_report(
        spark, str(tmp_path / "raw"), str(tmp_path / "report")
    )
    assert sorted(collect_rows(report["class_shares"])) == [
        (False, 3, 0.6),
        (True, 2, 0.4),
    ]
    assert sorted(collect_rows(report["type_frequencies"])) == [
        ("DEBIT", 3, 0.6, 1),
        ("TRANSFER", 2, 0.4, 2),
    ]
    assert collect_rows(report["fraud_type_frequencies"]) == [
        ("TRANSFER", 2, 2, 1.0, 1)
    ]
    box_plot_df = report["amount_box_plot"].select("is_fraud", "txn_count", "median")
    assert sorted(collect_rows(box_plot_df)) == [(False, 3, 3.0), (True, 1, 5.5)]


def test_report_profiles_csv_files_with_any_header(spark, tmp_path):
    # broken.csv is deliberately malformed: it has an unclosed quote.
    files = {
        "other.csv": 'id,"a,b"\n1,x\n2\n3.5,\n',
        "broken.csv": '"open\n1\n',
        "records.csv": to_csv_text(make_record()),
    }
    (tmp_path / "raw").mkdir()
    for file_name, content in files.items():
        (tmp_path / "raw" / file_name).write_text(content)
    report = exploration.write_report(
        spark, str(tmp_path / "raw"), str(tmp_path / "report")
    )
    assert sorted(
        collect_rows(
            report["first_look"]
            .filter("source_file like '%other.csv'")
            .drop("source_file")
        )
    ) == [
        (1, "id", 2, 1, 2, "double", "double", "1|3.5", "1|3.5"),
        (2, "a,b", 2, 1, 1, "string", "string", "x|", "x|"),
    ]
    ((file_name, reason),) = collect_rows(report["unreadable_files"])
    assert file_name.endswith("broken.csv") and reason == "bad_quoting"
    assert collect_rows(report["class_shares"]) == [(False, 1, 1.0)]


def test_snapshot_with_late_arriving_facts_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    facts_df = read_table(spark, odd_dir, "dwh_txns")
    snapshot, rebuilt = (
        AccountSnapshot(spark, str(tmp_path / name)) for name in ("kept", "rebuilt")
    )
    snapshot.refresh(
        facts_df.orderBy("transaction_id").limit(facts_df.count() // 2), at(500)
    )
    snapshot.refresh(facts_df)
    rebuilt.refresh(facts_df)
    assert_dataframes_equal(
        snapshot.read().drop("refresh_status"), rebuilt.read().drop("refresh_status")
    )


def test_stored_dictionaries_encode_new_rows(spark, tmp_path):
    initial_df = create_df(
        spark, [("b",), ("a",), ("b",), ("",), (None,)], "type string"
    )
    categories.write_dictionaries(initial_df, ["type"], str(tmp_path))
    new_df = create_df(spark, [("a",), ("b",), ("unseen",)], "type string")
    encoded_df = categories.encode(
        new_df, {"type": spark.read.parquet(str(tmp_path / "type"))}
    )
    assert dict(collect_rows(encoded_df)) == {"a": 0, "b": 1, "unseen": -1}


def test_schema_validation_reports_missing_extra_and_mistyped_columns(spark, caplog):
    df = create_df(spark, [(1, "x")], "account_id int, note string")
    assert [
        str(difference) for difference in find_schema_differences(df, ACCOUNTS_SCHEMA)
    ] == [
        "column account_id is int instead of bigint",
        "column account_code is missing",
        "column note is not declared",
    ]
    assert (
        validate_table_schemas({"accounts": df}, {"accounts": ACCOUNTS_SCHEMA}).count()
        == 2
    )
    assert "accounts: column account_code is missing" in caplog.text
    with pytest.raises(ValueError, match="note is not declared"):
        validate_table_schemas(
            {"accounts": df}, {"accounts": ACCOUNTS_SCHEMA}, strict=True
        )


def test_snapshot_refresh_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    facts_df = read_table(spark, odd_dir, "dwh_txns")
    snapshot, rebuilt = (
        AccountSnapshot(spark, str(tmp_path / name)) for name in ("kept", "rebuilt")
    )
    snapshot.refresh(facts_df, at(100))
    before_df = snapshot.read()
    with stopped_before_journaling(lambda entry: True):
        snapshot.refresh(facts_df, at(500))
    assert_dataframes_equal(snapshot.read(), before_df)

    new_facts_df = facts_df.filter(
        "transaction_date_time is null or transaction_date_time >= '2025-01-05 04:00:00'"
    )
    for cutoff in (at(500), at(500), None, None):
        snapshot.refresh(new_facts_df, cutoff)
    rebuilt.refresh(facts_df)
    assert_dataframes_equal(
        snapshot.read().drop("refresh_status"), rebuilt.read().drop("refresh_status")
    )
    with pytest.raises(ValueError, match="already covers"):
        snapshot.refresh(facts_df, at(200))


def test_read_statement_scans_single_bucket(spark, odd_dir, at_any_size, tmp_path):
    all_statements_df = write_statements(read_warehouse(spark, odd_dir), str(tmp_path))
    busiest_account_id = (
        all_statements_df.groupBy("account_id")
        .count()
        .orderBy(desc("count"))
        .first()
        .account_id
    )
    statement_df = read_statement(spark, str(tmp_path), busiest_account_id)
    expected = sorted(
        collect_rows(all_statements_df.filter(col("account_id") == busiest_account_id))
    )

    (bucket,) = {
        path.split("/")[-2]
        for (path,) in collect_rows(statement_df.select(input_file_name()))
    }
    for file in tmp_path.glob("bucket=*/*.parquet"):
        if file.parent.name != bucket:
            file.write_text("made unreadable for the test")
    assert (
        sorted(collect_rows(read_statement(spark, str(tmp_path), busiest_account_id)))
        == expected
    )
