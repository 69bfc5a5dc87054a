"""Tests for Silver load, backfill, merge and withdrawal jobs, including reruns and failure recovery."""

import json
import os
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallylake.plans import cleaning, silver_loads, silver_merge, withdrawal
from tallylake.plans.multi_source import Source, build_silver_from_sources
from tallylake.plans.silver import (
    backfill_days,
    build_silver,
    build_silver_in_slices,
    read_silver,
)
from tallylake.plans.silver_loads import IncrementalSilver, open_silver
from tallylake.plans.silver_merge import SilverMerger
from tallylake.schemas import BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA, SILVER_COLUMNS
from tallylake.sources import storage
from tallylake.sources.tables import (
    replace_days,
    overwrite_partitioned_by_day,
    write_table,
)
from tests.compare import assert_dataframes_equal, collect_rows
from tests.support import (
    create_arrow_table,
    at,
    to_csv_text,
    list_written_files,
    create_df,
    make_raw_file,
    make_record,
    make_silver_row,
    stopped_before_journaling,
)

MONDAY_FILE = make_raw_file(
    "monday.csv", 30, make_record(), make_record(step="25"), make_record(step="x")
)
TUESDAY_FILE = make_raw_file(
    "tuesday.csv",
    60,
    make_record(),
    make_record(step="2"),
    make_record(step="49"),
    make_record(step="49"),
)
MISSED_FILE = make_raw_file(
    "overlooked.csv",
    30,
    make_record(step="3"),
    make_record(step="25"),
    make_record(step="900"),
)


def test_incremental_load_ingests_each_file_and_record_once(
    spark, at_any_size, tmp_path
):
    table = IncrementalSilver(spark, str(tmp_path))
    assert table.load(create_df(spark, MONDAY_FILE, BRONZE_SCHEMA))["rows_added"] == 2
    first_load_files = list_written_files(tmp_path / "rows")

    with stopped_before_journaling(lambda entry: entry["load"] == 2):
        table.load(create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA))
    assert open_silver(spark, str(tmp_path)).count() == 2

    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE + MISSED_FILE, BRONZE_SCHEMA)
    second_load = IncrementalSilver(spark, str(tmp_path)).load(raw_df)
    assert (
        second_load["files"],
        second_load["rows_read"],
        second_load["rows_added"],
    ) == (2, 7, 4)
    assert table.load(raw_df) is None
    assert_dataframes_equal(
        table.read().select(*SILVER_COLUMNS), cleaning.clean(raw_df)
    )
    assert first_load_files < list_written_files(tmp_path / "rows")
    assert collect_rows(
        spark.read.parquet(table.quarantine_folder).select("source_file", "line_no")
    ) == [("monday.csv", 4)]


def test_sliced_build_resumes_after_last_completed_slice(spark, tmp_path):
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE + MISSED_FILE, BRONZE_SCHEMA)
    silver_path, quarantine_path, progress_path = (
        str(tmp_path / name) for name in ("silver", "quarantine", "progress")
    )
    with stopped_before_journaling(lambda entry: list(entry["days"]) == ["2025-01-02"]):
        build_silver_in_slices(
            raw_df, silver_path, quarantine_path, progress_path, slice_days=1
        )
    completed_files = list_written_files(tmp_path / "silver" / "datetime=2025-01-01")

    slices = build_silver_in_slices(
        raw_df, silver_path, quarantine_path, progress_path, slice_days=2
    )
    assert [entry["days"] for entry in slices] == [
        ["2025-01-02", "2025-01-03"],
        ["2025-02-07"],
    ]
    assert completed_files and completed_files < list_written_files(tmp_path / "silver")
    assert_dataframes_equal(read_silver(spark, silver_path), cleaning.clean(raw_df))
    assert collect_rows(
        spark.read.parquet(quarantine_path).select("line_no", "bad_fields")
    ) == [(4, "step")]
    assert (
        build_silver_in_slices(raw_df, silver_path, quarantine_path, progress_path)
        == []
    )

    extended_df = raw_df.union(
        create_df(
            spark, make_raw_file("late.csv", 99, make_record(step="7")), BRONZE_SCHEMA
        )
    )
    assert (
        build_silver_in_slices(extended_df, silver_path, quarantine_path, progress_path)
        != []
    )
    assert_dataframes_equal(
        read_silver(spark, silver_path), cleaning.clean(extended_df)
    )


def test_backfill_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    retained_rows = [
        make_silver_row(1, amount=1.0),
        make_silver_row(75),
        make_silver_row(None),
    ]
    overwrite_partitioned_by_day(
        create_df(
            spark,
            [*retained_rows, make_silver_row(26), make_silver_row(50)],
            SILVER_SCHEMA,
        ),
        str(tmp_path),
    )
    untouched_files = list_written_files(
        tmp_path / "datetime=2025-01-01"
    ) | list_written_files(tmp_path / "datetime=2025-01-04")
    for _ in range(2):
        days = backfill_days(
            create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA),
            str(tmp_path),
            date(2025, 1, 2),
            date(2025, 1, 4),
        )
        assert days == [date(2025, 1, 2), date(2025, 1, 3)]
        expected_df = create_df(
            spark,
            [*retained_rows, make_silver_row(25), make_silver_row(49)],
            SILVER_SCHEMA,
        )
        assert_dataframes_equal(read_silver(spark, str(tmp_path)), expected_df)
    assert untouched_files < list_written_files(tmp_path)


def test_backfill_rejects_table_not_partitioned_by_day(spark, tmp_path):
    write_table(create_df(spark, [make_silver_row()], SILVER_SCHEMA), str(tmp_path))
    with pytest.raises(ValueError, match="not divided by day"):
        backfill_days(
            create_df(spark, MONDAY_FILE, BRONZE_SCHEMA),
            str(tmp_path),
            date(2025, 1, 1),
            date(2025, 1, 2),
        )


def test_merge_recovers_from_partial_partition_overwrite(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    progress_path = str(tmp_path / "progress")
    overwrite_partitioned_by_day(
        create_df(
            spark,
            [
                make_silver_row(),
                make_silver_row(),
                make_silver_row(2),
                make_silver_row(100),
            ],
            SILVER_SCHEMA,
        ),
        silver_path,
    )
    untouched_files = list_written_files(tmp_path / "silver" / "datetime=2025-01-05")
    updated_record = make_record(isFraud="1", isFlaggedFraud=None)
    raw_df = create_df(
        spark,
        make_raw_file("b.csv", 5, make_record(), make_record(step="30"))
        + make_raw_file("a.csv", 6, updated_record),
        BRONZE_SCHEMA,
    )

    def overwrite_partially_then_fail(df, path):
        replace_days(df.limit(1), path)
        raise InterruptedError

    with patch.object(
        silver_merge, "replace_days", overwrite_partially_then_fail
    ), pytest.raises(InterruptedError):
        SilverMerger(spark, silver_path, progress_path).merge(raw_df)

    report = SilverMerger(spark, silver_path, progress_path).merge(raw_df)
    assert (report["inserted"], report["updated"], report["unchanged"]) == (0, 0, 5)
    expected_rows = [make_silver_row(is_fraud=True, is_flagged_fraud=None)] * 2 + [
        make_silver_row(2),
        make_silver_row(30),
        make_silver_row(100),
    ]
    assert_dataframes_equal(
        read_silver(spark, silver_path), create_df(spark, expected_rows, SILVER_SCHEMA)
    )
    assert untouched_files < list_written_files(tmp_path / "silver")


def test_merge_reports_inserted_updated_and_unchanged_counts(spark, tmp_path):
    existing_rows = [
        make_silver_row(),
        make_silver_row(is_fraud=True),
        make_silver_row(99),
    ]
    overwrite_partitioned_by_day(
        create_df(spark, existing_rows, SILVER_SCHEMA), str(tmp_path / "silver")
    )
    merger = SilverMerger(spark, str(tmp_path / "silver"), str(tmp_path / "progress"))
    report = merger.merge(create_df(spark, MONDAY_FILE, BRONZE_SCHEMA))
    assert (report["inserted"], report["updated"], report["unchanged"]) == (1, 1, 2)
    assert spark.read.parquet(merger.quarantine_folder).count() == 1


def test_load_skips_fully_processed_files(spark, tmp_path):
    bronze_path = tmp_path / "bronze"
    table = IncrementalSilver(spark, str(tmp_path / "silver"))
    create_df(spark, MONDAY_FILE, BRONZE_SCHEMA).write.parquet(
        str(bronze_path / "delivery=1")
    )
    create_df(spark, MISSED_FILE + TUESDAY_FILE, BRONZE_SCHEMA).coalesce(
        1
    ).write.parquet(str(bronze_path / "delivery=2 [a]"))
    assert table.load(str(bronze_path), cut_off=at(40))["files"] == 2

    # Corrupt the processed files so that the load fails if it opens any of them.
    for file in list_written_files(bronze_path / "delivery=1"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert table.load(str(bronze_path))["files"] == 1
    assert table.load(str(bronze_path)) is None
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE + MISSED_FILE, BRONZE_SCHEMA)
    assert_dataframes_equal(open_silver(spark, table.folder), cleaning.clean(raw_df))


def test_load_cleans_only_bronze_files_with_rows_before_cutoff(spark, tmp_path):
    bronze_path = tmp_path / "bronze"
    table = IncrementalSilver(spark, str(tmp_path / "silver"))
    for name, rows in {"due": MONDAY_FILE, "waiting": TUESDAY_FILE}.items():
        create_df(spark, rows, BRONZE_SCHEMA).coalesce(1).write.parquet(
            str(bronze_path / name)
        )
    assert table.load(str(bronze_path), cut_off=at(1)) is None
    with patch.object(silver_loads, "write_table", wraps=write_table) as write_spy:
        assert table.load(str(bronze_path), cut_off=at(40))["rows_read"] == len(
            MONDAY_FILE
        )
    input_dirs = {
        file.split("/")[-2]
        for call in write_spy.call_args_list
        for file in call.args[0].inputFiles()
    }
    assert input_dirs & {"due", "waiting"} == {"due"}
    assert table.load(str(bronze_path))["rows_read"] == len(TUESDAY_FILE)
    assert_dataframes_equal(
        open_silver(spark, table.folder),
        cleaning.clean(create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA)),
    )


def test_backlog_load_does_not_rescan_files_after_cutoff(spark, tmp_path):
    bronze_path = tmp_path / "bronze"
    table = IncrementalSilver(spark, str(tmp_path / "silver"))
    friday_file = make_raw_file("friday.csv", 130, make_record(step="120"))
    for name, rows in {
        "monday": MONDAY_FILE,
        "tuesday": TUESDAY_FILE,
        "friday": friday_file,
    }.items():
        create_df(spark, rows, BRONZE_SCHEMA).coalesce(1).write.parquet(
            str(bronze_path / name)
        )
    table.load(str(bronze_path), cut_off=at(40))
    with patch.object(
        silver_loads, "read_files", wraps=silver_loads.read_files
    ) as read_spy:
        assert table.load(str(bronze_path), cut_off=at(70))["rows_read"] == len(
            TUESDAY_FILE
        )
    assert [
        file.split("/")[-2] for call in read_spy.call_args_list for file in call.args[1]
    ] == ["tuesday"]


def test_load_detects_added_modified_and_deleted_pending_files(spark, tmp_path):
    bronze_path = tmp_path / "bronze"
    table = IncrementalSilver(spark, str(tmp_path / "silver"))
    bronze_path.mkdir()

    def write_bronze_file(hour, num_rows):
        pq.write_table(
            create_arrow_table(
                make_raw_file("a.csv", hour, *[make_record()] * num_rows), BRONZE_SCHEMA
            ),
            bronze_path / f"{hour}.parquet",
        )

    for hour in (10, 20, 30, 40, 41):
        write_bronze_file(hour, num_rows=1)
    assert table.load(str(bronze_path), cut_off=at(15))["rows_read"] == 1
    write_bronze_file(21, num_rows=2)
    assert table.load(str(bronze_path), cut_off=at(25))["rows_read"] == 3
    write_bronze_file(30, num_rows=5)
    assert table.load(str(bronze_path), cut_off=at(35))["rows_read"] == 5
    (bronze_path / "41.parquet").unlink()
    assert table.load(str(bronze_path))["rows_read"] == 1


def test_load_counts_rows_with_null_metadata_and_deliveries_spanning_bronze_files(
    spark, tmp_path
):
    bronze_path = tmp_path / "bronze"
    table = IncrementalSilver(spark, str(tmp_path / "silver"))
    null_arrival_row = MONDAY_FILE[0] | {"arrived_at": None, "step": "7"}
    null_source_row = MONDAY_FILE[0] | {"source_file": None, "step": "8"}
    bronze_files = [
        [*MONDAY_FILE, null_arrival_row, null_source_row],
        [*MONDAY_FILE, *TUESDAY_FILE, null_arrival_row | {"step": None}],
        [],
    ]
    for index, rows in enumerate(bronze_files):
        create_df(spark, rows, BRONZE_SCHEMA).coalesce(1).write.parquet(
            str(bronze_path / str(index))
        )

    loads = [table.load(str(bronze_path), cut_off) for cut_off in (at(40), None)]
    assert [
        (load["files"], load["rows_read"], load["rows_added"]) for load in loads
    ] == [(2, 7, 2), (2, 5, 2)]
    assert table.load(str(bronze_path)) is None
    processed_days = {
        (name, load): sorted(day.day for day in days)
        for name, _, days, load in collect_rows(table.processed_files())
    }
    assert processed_days == {
        ("monday.csv", 1): [1, 2],
        (None, 1): [1],
        ("tuesday.csv", 2): [1, 3],
        ("monday.csv", 2): [],
    }


def test_interrupted_withdrawal_resumes_and_later_loads_skip_withdrawn_files(
    spark, tmp_path
):
    table = IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA)
    table.load(raw_df, cut_off=at(40))
    table.load(raw_df)
    untouched_files = list_written_files(tmp_path / "rows" / "load=2")
    faulty_df = create_df(spark, MONDAY_FILE + MISSED_FILE, BRONZE_SCHEMA)
    with stopped_before_journaling(lambda entry: entry["plan"] is None):
        withdrawal.withdraw(table, raw_df, faulty_df)
    with pytest.raises(RuntimeError, match="not ready"):
        open_silver(spark, str(tmp_path))

    assert withdrawal.withdraw(table, raw_df, faulty_df) == {
        "reassigned": 0,
        "removed": 0,
    }
    assert sorted(
        collect_rows(
            withdrawal.read_affected_rows(table).select(
                "action", "source_file", "line_no"
            )
        )
    ) == [
        ("reassigned", "tuesday.csv", 2),
        ("removed", "monday.csv", 3),
    ]
    assert untouched_files < list_written_files(tmp_path / "rows")

    resent_file = make_raw_file("monday.csv", 90, make_record(step="25"))
    assert (
        table.load(
            create_df(
                spark,
                MONDAY_FILE + TUESDAY_FILE + MISSED_FILE + resent_file,
                BRONZE_SCHEMA,
            )
        )["files"]
        == 1
    )
    assert_dataframes_equal(
        open_silver(spark, str(tmp_path)),
        cleaning.clean(create_df(spark, TUESDAY_FILE + resent_file, BRONZE_SCHEMA)),
    )


def test_withdrawal_finds_duplicates_in_missed_and_null_metadata_deliveries(
    spark, tmp_path
):
    first, second, third, unique_record = (
        make_record(step=str(step)) for step in range(1, 5)
    )
    faulty_file = make_raw_file(
        "m.csv",
        50,
        first,
        second,
        third,
        unique_record,
        unique_record,
        make_record(step=None),
    )
    null_source_file = [
        row | {"source_file": None} for row in make_raw_file("", 10, second)
    ]
    null_arrival_file = [
        row | {"arrived_at": None} for row in make_raw_file("z.csv", 0, third)
    ]
    missed_file = make_raw_file("a.csv", 20, first, first)
    latest_file = make_raw_file("b.csv", 90, third)
    table = IncrementalSilver(spark, str(tmp_path))
    raw_rows = (
        faulty_file + null_source_file + null_arrival_file + missed_file + latest_file
    )
    table.load(
        create_df(spark, faulty_file + null_source_file + latest_file, BRONZE_SCHEMA)
    )
    table.load(create_df(spark, raw_rows, BRONZE_SCHEMA))

    def withdraw(rows):
        return withdrawal.withdraw(
            table,
            create_df(spark, raw_rows, BRONZE_SCHEMA),
            create_df(spark, rows, BRONZE_SCHEMA),
        )

    assert withdraw([]) == {"reassigned": 0, "removed": 0}
    assert withdraw(faulty_file) == {"reassigned": 3, "removed": 1}
    lineage = sorted(
        collect_rows(table.read().select("txn_ts", "source_file", "arrived_at"))
    )
    assert lineage == [
        (at(1), "a.csv", at(20)),
        (at(2), "m.csv", at(10)),
        (at(3), "z.csv", at(50)),
    ]


def test_withdrawal_reassigns_row_to_next_duplicate_until_none_remain(
    spark, at_any_size, tmp_path
):
    files = [
        make_raw_file(name, hour, make_record())
        for name, hour in (("b.csv", 20), ("c.csv", 10), ("a.csv", 30))
    ]
    table = IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, sum(files, []), BRONZE_SCHEMA)
    table.load(raw_df.filter("source_file <> 'c.csv'"))
    table.load(raw_df)
    for faulty_file, expected_sources in zip(files, ([("c.csv",)], [("a.csv",)], [])):
        withdrawal.withdraw(table, raw_df, create_df(spark, faulty_file, BRONZE_SCHEMA))
        assert collect_rows(table.read().select("source_file")) == expected_sources
    assert (
        table.load(
            create_df(spark, make_raw_file("d.csv", 40, make_record()), BRONZE_SCHEMA)
        )["rows_added"]
        == 1
    )
    assert open_silver(spark, str(tmp_path)).count() == 1


def test_reassigned_flag_is_preserved_when_load_is_rewritten_again(spark, tmp_path):
    table = IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE + MISSED_FILE, BRONZE_SCHEMA)
    table.load(raw_df)
    for faulty_file in (MONDAY_FILE, MISSED_FILE):
        withdrawal.withdraw(table, raw_df, create_df(spark, faulty_file, BRONZE_SCHEMA))
    reassigned_flags = sorted(
        collect_rows(table.read().select("txn_ts", silver_loads.IS_REASSIGNED))
    )
    assert reassigned_flags == [(at(1), True), (at(2), None), (at(49), None)]


def test_withdrawal_writes_remaining_rows_once_and_archives_old_files(spark, tmp_path):
    table = IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA)
    table.load(raw_df)
    old_file_names = {file.name for file in list_written_files(tmp_path / "rows")}
    with patch.object(withdrawal, "write_table", wraps=write_table) as write_spy:
        withdrawal.withdraw(table, raw_df, create_df(spark, MONDAY_FILE, BRONZE_SCHEMA))
    assert not any(
        call.args[1].startswith(table.rows_folder) for call in write_spy.call_args_list
    )
    assert {
        file.name for file in list_written_files(tmp_path / "replaced_rows")
    } == old_file_names
    assert_dataframes_equal(
        open_silver(spark, str(tmp_path)),
        cleaning.clean(create_df(spark, TUESDAY_FILE, BRONZE_SCHEMA)),
    )


@pytest.mark.parametrize("target_folder", ["replaced_rows", "rows"])
def test_withdrawal_recovers_from_interrupted_file_swap(spark, tmp_path, target_folder):
    table = IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, MONDAY_FILE + TUESDAY_FILE, BRONZE_SCHEMA)
    table.load(raw_df)
    faulty_df = create_df(spark, MONDAY_FILE, BRONZE_SCHEMA)
    original_move = storage.move

    def move_one_file_then_fail(spark, source, target):
        original_move(spark, source, target)
        if target.startswith(f"{tmp_path}/{target_folder}/") and target.endswith(
            ".parquet"
        ):
            raise InterruptedError

    with patch.object(storage, "move", move_one_file_then_fail), pytest.raises(
        InterruptedError
    ):
        withdrawal.withdraw(table, raw_df, faulty_df)
    with pytest.raises(RuntimeError, match="not ready"):
        open_silver(spark, str(tmp_path))
    assert withdrawal.withdraw(table, raw_df, faulty_df) == {
        "reassigned": 0,
        "removed": 0,
    }
    assert_dataframes_equal(
        open_silver(spark, str(tmp_path)),
        cleaning.clean(create_df(spark, TUESDAY_FILE, BRONZE_SCHEMA)),
    )


def test_corrupt_csv_lines_are_quarantined(spark, tmp_path):
    line = to_csv_text(make_record(step="2")).splitlines()[1]
    corrupt_lines = [line + ",1", line.rpartition(",")[0]]
    (tmp_path / "raw.csv").write_text(
        to_csv_text(make_record(), make_record(step="x"), make_record(step="x"))
        + "\n".join(corrupt_lines)
    )
    raw_path, silver_path, quarantine_path = (
        str(tmp_path / name) for name in ("raw.csv", "silver", "quarantine")
    )
    assert list(
        build_silver(spark, raw_path, silver_path, quarantine_path).values()
    ) == [5, 3, 2, 1]
    assert_dataframes_equal(
        read_silver(spark, silver_path),
        create_df(spark, [make_silver_row()], SILVER_SCHEMA),
    )
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "reason", "broken_line", "copies"
    )
    assert set(collect_rows(quarantined_df)) == {
        ("malformed", None, 2),
        *(("broken_line", text, 1) for text in corrupt_lines),
    }


def test_malformed_duplicates_are_counted_once_but_all_quarantined(spark, tmp_path):
    create_df(
        spark,
        make_raw_file("a.csv", 1, make_record(), *[make_record(step="x")] * 3),
        BRONZE_SCHEMA,
    ).write.parquet(f"{tmp_path}/raw")
    counts = build_silver(
        spark, f"{tmp_path}/raw", f"{tmp_path}/silver", f"{tmp_path}/bad"
    )
    assert (
        list(counts.values()) == [4, 4, 2, 1]
        and spark.read.parquet(f"{tmp_path}/bad").count() == 3
    )


def test_multi_source_build_reports_counts_and_quarantines_per_source(spark, tmp_path):
    create_df(
        spark,
        make_raw_file("a", 1, make_record(isFlaggedFraud=""), make_record(type="")),
        BRONZE_SCHEMA,
    ).write.parquet(f"{tmp_path}/a")
    (tmp_path / "b").write_text(
        to_csv_text(make_record(isFlaggedFraud=None), make_record(step="x")) + "1,2\n"
    )
    messages = [(7, 0, at(1), json.dumps(make_record(isFlaggedFraud=None)))] * 2 + [
        (8, 0, at(1), "not JSON")
    ]
    create_df(spark, messages, FEED_SCHEMA).write.parquet(f"{tmp_path}/c")
    sources = [
        Source(name, source_format, f"{tmp_path}/{name}")
        for name, source_format in zip("abc", ("parquet", "csv", "messages"))
    ]

    assert build_silver_from_sources(
        spark, sources, f"{tmp_path}/silver", f"{tmp_path}/bad"
    ) == {
        "a": {"read": 2, "incomplete": 1, "set_aside": 0},
        "b": {"read": 2, "incomplete": 0, "set_aside": 2},
        "c": {"read": 1, "incomplete": 0, "set_aside": 1},
    }
    assert [
        row[-3:] for row in collect_rows(open_silver(spark, f"{tmp_path}/silver"))
    ] == [(1, 1, 1)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").selectExpr(
        "source", "right(place, 1)", "reason"
    )
    assert sorted(collect_rows(quarantined_df)) == [
        ("b", "3", "malformed"),
        ("b", "4", "wrong_field_count"),
        ("c", "8", "dead"),
    ]
