"""Tests for CSV ingestion, journals and scratch storage. The malformed files are synthetic."""

import gzip
import os
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from tallylake.plans.bronze import ingest_landed_files
from tallylake.schemas import RECORD_FIELDS
from tallylake.session import session_settings
from tallylake.sources.csv_files import BYTE_ORDER_MARK, read_lines, read_raw
from tallylake.sources.journal import Journal
from tallylake.sources.scratch import materialize, new_scratch_dir
from tests.compare import collect_rows
from tests.support import to_csv_text, make_record


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 1001)
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_lines = collect_rows(
            read_lines(spark, str(tmp_path)).select("line_no", "line_text")
        )
    assert sorted(numbered_lines) == list(enumerate(lines, start=1))


def test_ingestion_parses_each_landed_file_independently(spark, tmp_path):
    landing_path = tmp_path / "landed"
    (landing_path / "branch").mkdir(parents=True)
    (landing_path / "plain.csv").write_text(
        to_csv_text(make_record(nameOrig="plain")) + '\n1,2\n"open,1\n'
    )
    reordered_csv = to_csv_text(
        make_record(nameOrig='"with, comma"'), order=RECORD_FIELDS[::-1]
    )
    reordered_csv = reordered_csv.replace(RECORD_FIELDS[-1], f'"{RECORD_FIELDS[-1]}"')
    (landing_path / "branch" / "windows.csv").write_text(
        BYTE_ORDER_MARK + reordered_csv, encoding="utf-8", newline="\r\n"
    )
    (landing_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_text(make_record(nameOrig="packed")).encode())
    )
    (landing_path / "other.csv").write_text("id,name\n1,x\n")
    for path in landing_path.rglob("*.csv*"):
        os.utime(path, (0, 1_735_693_200))

    bronze_path = str(tmp_path / "bronze")
    quarantine_path = str(tmp_path / "quarantine")
    assert ingest_landed_files(
        read_lines(spark, str(landing_path)), bronze_path, quarantine_path
    ) == {"records": 3, "rejected_lines": 5}
    assert sorted(
        collect_rows(
            spark.read.parquet(bronze_path).select(
                "line_no", "arrived_at", *RECORD_FIELDS
            )
        )
    ) == [
        (2, datetime(2025, 1, 1, 1), *make_record(nameOrig=name).values())
        for name in ("packed", "plain", "with, comma")
    ]
    assert dict(
        collect_rows(spark.read.parquet(quarantine_path).select("line_text", "reason"))
    ) == {
        "": "empty_line",
        "1,2": "wrong_field_count",
        '"open,1': "bad_quoting",
        "id,name": "bad_header",
        "1,x": "bad_header",
    }


def test_read_raw_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text(make_record()))
    assert collect_rows(read_raw(spark, str(tmp_path / "*.csv"))) == [
        (*make_record().values(), None)
    ]
    (tmp_path / "b.csv").write_text(
        to_csv_text(make_record(), order=RECORD_FIELDS[::-1])
    )
    with pytest.raises(Exception, match="header"):
        read_raw(spark, str(tmp_path)).collect()


def test_read_raw_raises_when_no_files_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path / "absent"))


def test_journal_preserves_order_and_ignores_uncommitted_entries(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    appended_entries = [
        journal.append(number=index, day=date(2025, 1, 2)) for index in range(11)
    ]
    (tmp_path / ".stopped.draft").write_text('{"number": ')
    assert Journal(spark, str(tmp_path)).entries() == appended_entries
    assert journal.latest() == {"number": 10, "day": "2025-01-02"}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "rows")
