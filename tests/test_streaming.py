"""Tests for streaming jobs across restarts, including recovery from a failure mid-batch."""

import json
import os
from dataclasses import replace
from datetime import UTC
from itertools import product
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallylake.functions.clock import MICROS_PER_HOUR
from tallylake.plans import cleaning
from tallylake.schemas import BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA, SILVER_COLUMNS
from tallylake.sources.feed import decode_messages
from tallylake.sources.journal import Journal
from tallylake.streaming import alerts, layers, live_tables
from tallylake.streaming.duplicates import deduplicate_within_batches
from tallylake.streaming.job import StreamJob, await_queries
from tallylake.streaming.upserts import UpsertTable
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
)


@pytest.fixture
def job(spark, tmp_path):
    (tmp_path / "source").mkdir()
    return StreamJob(
        spark, *(str(tmp_path / name) for name in ("source", "output", "progress"))
    )


def ingest_batch(job, start_queries, rows, schema):
    """Write the rows as one source file and run the job until it has been processed."""
    pq.write_table(
        create_arrow_table(rows, schema), Path(job.source, f"{uuid4().hex}.parquet")
    )
    queries = start_queries(job)
    await_queries(queries)
    return queries


def delete_last_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(job.progress).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def ingest_with_restart(job, start_queries, first_batch, second_batch, schema):
    ingest_batch(job, start_queries, first_batch, schema)
    delete_last_commit(job)
    ingest_batch(job, start_queries, second_batch, schema)


def make_message(message_id, payload=None, **fields):
    payload_text = json.dumps(make_record(**fields)) if payload is None else payload
    return {
        "message_id": message_id,
        "shard": 0,
        "received_at": at(3),
        "payload": payload_text,
    }


# The truncated payload is synthetic test data.
FIRST_MESSAGES = [
    make_message(1, amount="300000"),
    make_message(2, payload='{"step": "1", "ty'),
    make_message(3, step="x"),
]
LATER_MESSAGES = [
    *FIRST_MESSAGES,
    make_message(4, amount="300000"),
    make_message(5, isFraud="1"),
]


def test_messages_are_ingested_exactly_once(job):
    ingest_with_restart(
        job, layers.start_feed_to_bronze, FIRST_MESSAGES, LATER_MESSAGES, FEED_SCHEMA
    )
    bronze_df = job.result(layers.BRONZE_TABLE, layers.LANDED_MESSAGES_SCHEMA)
    assert sorted(row.message_id for row in bronze_df.collect()) == [1, 3, 4, 5]
    assert_dataframes_equal(
        job.result(layers.DEAD_TABLE, FEED_SCHEMA),
        create_df(job.spark, FIRST_MESSAGES[1:2], FEED_SCHEMA),
    )


def test_hourly_indicators_count_each_record_once(job):
    ingest_with_restart(
        job,
        live_tables.start_hourly_indicators,
        FIRST_MESSAGES,
        LATER_MESSAGES,
        FEED_SCHEMA,
    )
    assert collect_rows(live_tables.hourly_indicators(job).read()) == [
        (at(1), "TRANSFER", 2, 1, 0, 300010, 10)
    ]
    quarantined_df = job.spark.read.parquet(job.folder(layers.QUARANTINE_TABLE)).select(
        "message_id", "reason", "bad_fields"
    )
    assert sorted(collect_rows(quarantined_df)) == [
        (2, "dead", None),
        (3, "malformed", "step"),
    ]


def test_feed_health_counts_deliveries_and_distinct_messages_separately(job):
    ingest_with_restart(
        job, live_tables.start_feed_health, FIRST_MESSAGES, LATER_MESSAGES, FEED_SCHEMA
    )
    assert collect_rows(live_tables.feed_health(job).read()) == [
        (0, at(3), 8, 5, 2, 3, 7200)
    ]


def test_each_large_transfer_message_alerts_once(job):
    ingest_with_restart(
        job,
        alerts.start_large_transfer_alerts,
        FIRST_MESSAGES,
        LATER_MESSAGES,
        FEED_SCHEMA,
    )
    alerts_df = job.result(alerts.LARGE_TRANSFER_TABLE, alerts.LARGE_TRANSFERS_SCHEMA)
    assert sorted(row.message_id for row in alerts_df.collect()) == [1, 4]


def test_late_drain_matches_previously_ingested_cashout(job):
    drain = make_silver_row(
        23, name_orig="victim", name_dest="mule", new_balance_orig=0.0
    )
    cashout = make_silver_row(47, type="CASH-OUT", name_orig="mule", name_dest="agent")
    ingest_batch(
        job,
        alerts.start_drain_cashout_alerts,
        [cashout, make_silver_row(9000)],
        SILVER_SCHEMA,
    )
    ingest_with_restart(
        job, alerts.start_drain_cashout_alerts, [drain], [drain, cashout], SILVER_SCHEMA
    )
    alerts_df = job.result(alerts.CASHOUT_TABLE, alerts.DRAIN_CASHOUTS_SCHEMA)
    assert collect_rows(alerts_df) == [("victim", "mule", "agent", 10, at(23), at(47))]


def test_alerts_for_skewed_join_key_are_unique_and_spread_across_tasks(job):
    victims = [f"victim {index}" for index in range(3)]
    agents = [f"agent {index}" for index in range(400)]
    drains = [
        make_silver_row(23, name_orig=victim, name_dest="mule", new_balance_orig=0.0)
        for victim in victims
    ]
    cashouts = [
        make_silver_row(30, type="CASH_OUT", name_orig="mule", name_dest=agent)
        for agent in agents
    ]
    ingest_batch(
        replace(job, state_partitions=8),
        alerts.start_drain_cashout_alerts,
        drains + cashouts,
        SILVER_SCHEMA,
    )
    alerts_df = job.result(alerts.CASHOUT_TABLE, alerts.DRAIN_CASHOUTS_SCHEMA)
    assert sorted(collect_rows(alerts_df.select("victim", "agent"))) == sorted(
        product(victims, agents)
    )
    task_counts_df = alerts_df.groupBy("_metadata.file_path").count()
    assert (
        max(row["count"] for row in task_counts_df.collect())
        < len(victims) * len(agents) / 2
    )


def test_late_row_updates_totals_without_overwriting_newer_balance(job):
    newer_row = make_silver_row(50, new_balance_orig=7.0)
    older_row = make_silver_row(1, name_dest="C1", new_balance_orig=3.0)
    ingest_with_restart(
        job, live_tables.start_account_state, [newer_row], [older_row], SILVER_SCHEMA
    )
    assert sorted(collect_rows(live_tables.account_state(job).read())) == [
        ("C1", 2, 20, 1, 10, 7, at(50)),
        ("C2", 0, 0, 1, 10, None, None),
    ]


def test_streaming_csv_cleaning_matches_batch(job):
    job = replace(job, files_per_batch=1, raw_format="csv")
    Path(job.source, "a.csv").write_text(
        to_csv_text(make_record(), make_record(step="x"))
    )
    await_queries(layers.start_silver(job))
    assert job.result(layers.SILVER_TABLE, SILVER_SCHEMA).count() == 1

    delete_last_commit(job)
    Path(job.source, "b.csv").write_text(to_csv_text(make_record(step="9000")))
    Path(job.source, "c.csv").write_text(
        to_csv_text(make_record(), make_record(step="2"))
    )
    os.utime(Path(job.source, "c.csv"), (0, 1))
    await_queries(layers.start_silver(job))
    expected_df = create_df(
        job.spark,
        [make_silver_row(1), make_silver_row(2), make_silver_row(9000)],
        SILVER_SCHEMA,
    )
    assert_dataframes_equal(job.result(layers.SILVER_TABLE, SILVER_SCHEMA), expected_df)
    (quarantined_row,) = job.spark.read.parquet(
        job.folder(layers.QUARANTINE_TABLE)
    ).collect()
    assert quarantined_row.source_file.endswith("a.csv")


def test_late_files_within_max_file_age_are_read_exactly_once(job):
    job = replace(job, raw_format="csv", file_memory_days=3)
    for days in ([1, 10], [2, 8]):
        for day in days:
            Path(job.source, f"{day}.csv").write_text(
                to_csv_text(make_record(step=str(day)))
            )
            os.utime(Path(job.source, f"{day}.csv"), (0, day * 86_400))
        await_queries([job.append_to("raw", job.read_raw())])
    assert sorted(
        int(row.step) for row in job.result("raw", BRONZE_SCHEMA).collect()
    ) == [1, 8, 10]


def test_bounded_state_evicts_old_records_and_backfill_recovers_diverted_ones(job):
    late_record = make_record(step="2")
    future_record = make_record(step="300")
    files = [
        make_raw_file(
            "a.csv", 1, make_record(), make_record(step="9000"), future_record
        ),
        make_raw_file("b.csv", 25, make_record(), make_record(step="25")),
        make_raw_file(
            "c.csv",
            200,
            make_record(),
            late_record,
            late_record,
            make_record(step="200"),
        ),
        make_raw_file("d.csv", 300, future_record),
    ]
    ingest_with_restart(job, layers.start_bounded_silver, *files[:2], BRONZE_SCHEMA)
    ingest_batch(job, layers.start_bounded_silver, files[2], BRONZE_SCHEMA)
    assert layers.backfill_diverted_records(job.spark, job.output).count() == 3
    dedup_query, *_ = ingest_batch(
        job, layers.start_bounded_silver, files[3], BRONZE_SCHEMA
    )

    silver_df = job.result(layers.SILVER_TABLE, SILVER_SCHEMA)
    assert sorted(row.txn_ts for row in silver_df.collect()) == [
        at(1),
        at(25),
        at(200),
        at(300),
    ]
    assert dedup_query.lastProgress.stateOperators[0].numRowsTotal == 2
    backfilled_df = layers.backfill_diverted_records(job.spark, job.output).select(
        *SILVER_COLUMNS
    )
    assert_dataframes_equal(
        silver_df.union(backfilled_df),
        cleaning.clean(create_df(job.spark, sum(files, []), BRONZE_SCHEMA)),
    )


def test_out_of_order_file_is_diverted_and_only_its_partitions_are_backfilled(job):
    files = [
        make_raw_file(f"{hour}.csv", hour, make_record(step=str(hour)))
        for hour in (100, 101, 10)
    ]
    files[0] += make_raw_file("late.csv", 100, make_record(step="30"))
    ingest_with_restart(job, layers.start_bounded_silver, *files[:2], BRONZE_SCHEMA)
    assert layers.backfill_diverted_records(job.spark, job.output).count() == 1
    first_backfill_files = list_written_files(Path(job.folder(layers.REPAIRED_TABLE)))

    ingest_batch(job, layers.start_bounded_silver, files[2], BRONZE_SCHEMA)
    with patch.object(layers, "replace_days", wraps=layers.replace_days) as write_spy:
        backfilled_df = layers.backfill_diverted_records(job.spark, job.output).select(
            *SILVER_COLUMNS
        )
    combined_df = job.result(layers.SILVER_TABLE, SILVER_SCHEMA).union(backfilled_df)
    assert_dataframes_equal(
        combined_df, cleaning.clean(create_df(job.spark, sum(files, []), BRONZE_SCHEMA))
    )
    assert {
        Path(file).parts[-3] for file in write_spy.call_args.args[0].inputFiles()
    } == {"datetime=2025-01-01"}
    assert first_backfill_files < list_written_files(
        Path(job.folder(layers.REPAIRED_TABLE))
    )


def test_micro_batch_caches_only_candidate_output_rows(job):
    dataframe_cls = type(job.spark.range(0))
    cached_counts = []
    original_unpersist = dataframe_cls.unpersist

    def count_and_unpersist(rows):
        cached_counts.append(rows.count())
        return original_unpersist(rows)

    on_time_records = [make_record(amount=str(amount)) for amount in range(20)]
    rows = make_raw_file(
        "a.csv",
        2,
        *on_time_records,
        *on_time_records,
        make_record(step="9000"),
        make_record(step="x"),
    )
    with patch.object(dataframe_cls, "unpersist", count_and_unpersist):
        ingest_batch(job, layers.start_bounded_silver, rows, BRONZE_SCHEMA)
    assert cached_counts == [len(on_time_records) + 2]


def test_bounded_state_routes_edge_cases_and_duplicate_advances_latest_arrival(job):
    # Synthetic edge cases: unusual formats, missing values and a deliberately corrupted amount.
    edge_cases = [
        make_record(amount="1e2"),
        make_record(isFlaggedFraud=None),
        make_record(isFlaggedFraud=""),
        make_record(amount="x"),
    ]
    first_file = make_raw_file(
        "a.csv",
        2,
        make_record(),
        *edge_cases,
        make_record(step=None),
        make_record(type=""),
    )
    null_arrival_row = first_file[0] | {"arrived_at": None}
    out_of_order_file = make_raw_file(
        "c.csv", 1, make_record(step="0"), make_record(step="0")
    )
    for rows in (
        [*first_file, null_arrival_row, null_arrival_row],
        [],
        make_raw_file("b.csv", 25, make_record()),
        out_of_order_file,
    ):
        ingest_batch(job, layers.start_bounded_silver, rows, BRONZE_SCHEMA)

    silver_df = job.result(layers.SILVER_TABLE, SILVER_SCHEMA).filter(
        "hour(txn_ts) = 1"
    )
    assert sorted(row.amount for row in silver_df.collect()) == [10, 10, 10, 100]
    diverted_df = job.result(layers.DIVERTED_TABLE, SILVER_SCHEMA)
    assert sorted(row.txn_ts for row in diverted_df.collect()) == [
        at(0),
        at(0),
        at(1),
        at(1),
    ]
    quarantined_df = job.spark.read.parquet(job.folder(layers.QUARANTINE_TABLE))
    assert quarantined_df.columns == [
        *BRONZE_SCHEMA.fieldNames(),
        "bad_fields",
        "reason",
        "load",
    ]
    assert collect_rows(quarantined_df.select("line_no", "bad_fields")) == [
        (6, "amount")
    ]
    latest_arrivals = [
        batch["latest_arrival"]
        for batch in Journal(job.spark, job.folder("batches")).entries()
    ]
    assert [
        (arrival - latest_arrivals[0]) / MICROS_PER_HOUR for arrival in latest_arrivals
    ] == [0, 0, 23, 23]


def test_bounded_state_quarantines_corrupt_csv_line_with_valid_fields(job):
    # Deliberately corrupted for the test: an on-time record with one extra field.
    corrupt_line = to_csv_text(make_record()).splitlines()[1] + ",1"
    file = Path(job.source, "a.csv")
    file.write_text(to_csv_text(make_record()) + corrupt_line)
    os.utime(file, (0, at(2).replace(tzinfo=UTC).timestamp()))
    await_queries(layers.start_bounded_silver(replace(job, raw_format="csv")))
    assert job.result(layers.SILVER_TABLE, SILVER_SCHEMA).count() == 1
    assert collect_rows(
        job.spark.read.parquet(job.folder(layers.QUARANTINE_TABLE)).select(
            "broken_line"
        )
    ) == [(corrupt_line,)]


@pytest.mark.parametrize(
    "padding", ["[" * 50_000 + "]" * 50_000, "7" * 1500], ids=["deep", "long number"]
)
def test_oversized_extra_json_field_does_not_bypass_alerting(job, padding):
    # The padded payload is synthetic test data.
    padded_message = make_message(
        1,
        payload=f'{{"extra": {padding}, {json.dumps(make_record(amount="300000"))[1:]}',
    )
    for strings_only in (False, True):
        decoded_row = decode_messages(
            create_df(job.spark, [padded_message], FEED_SCHEMA),
            strings_only=strings_only,
        ).first()
        assert (decoded_row.status, decoded_row.amount) == ("landed", "300000")


def test_state_store_uses_rocksdb_and_configured_partitions_without_changing_session_conf(
    spark, job
):
    original_conf = spark.conf.getAll
    (query,) = ingest_batch(
        replace(job, state_partitions=2),
        alerts.start_large_transfer_alerts,
        FIRST_MESSAGES,
        FEED_SCHEMA,
    )
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(40_000, numPartitions=2).selectExpr(
        "if(id < 10, id, null) as key"
    )
    remaining_keys = [
        key for (key,) in collect_rows(deduplicate_within_batches(skewed_df, ["key"]))
    ]
    assert set(remaining_keys) == {*range(10), None} and len(remaining_keys) < 20


def test_upserts_survive_compaction_and_replayed_batches(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        create_df(spark, [], schema).schema,
        ["key"],
        compact_every=2,
    )
    expected = {}
    assert table.read().count() == 0
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {}, {"b": 4}, {None: 5}]
    ):
        for _ in range(2):
            table.upsert(create_df(spark, list(changes.items()), schema), batch_id)
        expected |= changes
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
