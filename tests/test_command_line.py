"""End-to-end tests that chain CLI commands the way an operator would run them."""

import json
import re

import pytest
from tallylake.cli import main
from tallylake.lake import resolve_table_path
from tests.support import to_csv_text, make_record, stopped_before_journaling


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Return a function that runs a command, expanding ``@name`` to ``tmp_path / name``, and returns its JSON report."""
    (tmp_path / "landed").mkdir()
    records = [
        make_record(),
        make_record(),
        make_record(step="30", nameDest="M1", isFraud="1"),
        make_record(amount=None),
    ]
    (tmp_path / "landed" / "a.csv").write_text(to_csv_text(*records))

    def run_command(command):
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda relative_path: spark.read.parquet(
        str(tmp_path / relative_path)
    ).count()


def test_clean_model_and_report(run, rows_in):
    assert run("clean @landed @silver @quarantine --amount-log")["rows_valid"] == 2
    assert run("model @silver @gold --stable-keys") == {
        "transaction_type": 1,
        "account": 3,
        "transaction": 2,
    }
    assert run("load-gold @silver @warehouse --start-from @gold")["transaction"] == 0
    assert run("publish @warehouse @handover")["rows"]["published/transaction"] == 2
    assert run("snapshot @gold @snapshot --cut-off 2025-01-02")["accounts"] == 2
    run("merge-keys @warehouse @merged")
    run("indicators @merged @indicators")
    run("statements @gold @statements")
    assert (rows_in("indicators"), rows_in("statements")) == (2, 4)


def test_ingest_backfill_and_merge(run, rows_in):
    assert run("land @landed @bronze @bad-lines")["records"] == 4
    assert len(run("clean-in-slices @bronze @silver @quarantine @slices --days 1")) == 2
    assert run("backfill @landed @silver 2025-01-02 2025-01-09") == ["2025-01-02"]
    assert run("merge @bronze @silver @merges")["unchanged"] == 2
    run("list-rejects @bronze @rejects")
    assert rows_in("rejects") == 2


def test_all_jobs_read_incremental_lake_by_path(run, rows_in, tmp_path):
    run("land @landed @bronze/delivery=1 @bad-lines")
    assert run("refresh @bronze @lake 2999-01-01T00:00")[0]["facts_total"] == 2
    assert run("load-silver @bronze @lake/silver") is None
    (tmp_path / "later.csv").write_text(to_csv_text(make_record(step="5")))
    run("land @later.csv @bronze/delivery=2 @bad-lines")
    with stopped_before_journaling(lambda entry: True):
        run("load-silver @bronze @lake/silver")

    assert run("load-gold @lake/silver @warehouse")["transaction"] == 2
    assert run("model @lake/silver @gold")["transaction"] == 2
    assert run("sync-labels @lake/silver @warehouse")["confirmed"] == 2
    assert run("export-days @lake/gold @days 2025-01-02 2025-01-09") == {"facts": 1}
    run("train @lake/silver @models")
    for query_name in ("class_distribution", "fraud_indicators"):
        run(f"query {query_name} @lake --output @result")
        assert rows_in("result") == 2
    assert run("withdraw @bronze @lake/silver @bronze/delivery=1") == {
        "reassigned": 0,
        "removed": 2,
    }
    assert (
        run(f"clean-sources @all @bad-records all:parquet:{tmp_path}/bronze")["all"][
            "read"
        ]
        == 5
    )


def test_stream_and_repair(run, rows_in):
    run("stream bounded-silver @landed @live @progress --raw-format csv")
    run("repair @live")
    assert (rows_in("live/diverted"), rows_in("live/repaired")) == (3, 2)


def test_train_and_score(spark, run, rows_in, sample_dir):
    run(f"train {resolve_table_path(spark, sample_dir, 'silver_txns')} @models")
    run("score @landed @models @scoring")
    assert rows_in("scoring/scores") == 2


def test_queries_run_after_build_lake(run, rows_in):
    assert run("build-lake @landed @lake")["gold"]["transaction"] == 2
    for query_name, expected_count in {
        "file_load_audit": 1,
        "class_distribution": 2,
        "fraud_indicators": 2,
    }.items():
        run(f"query {query_name} @lake --output @result")
        assert rows_in("result") == expected_count


def test_queries_are_run_by_name(run, rows_in, sample_dir):
    run(f"query fraud_by_hour_of_week {sample_dir} --output @hours")
    assert rows_in("hours") == 168
    with pytest.raises(ValueError, match="fraud_trend"):
        run(f"query read_table {sample_dir}")


@pytest.mark.parametrize(
    "line",
    ["backfill @landed @silver yesterday today", "clean @bronze @bronze @quarantine"],
)
def test_invalid_arguments_fail_fast(run, line):
    with pytest.raises(SystemExit):
        run(line)
