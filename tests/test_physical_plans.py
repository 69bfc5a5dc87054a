"""Tests that jobs avoid unnecessary scans and shuffles, whose cost would go unnoticed on small tables."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from tallylake import commands
from tallylake.fraud import trails
from tallylake.fraud.patterns import find_drained_accounts
from tallylake.lake import read_facts_between, read_table, resolve_table_path
from tallylake.plans import (
    gold,
    queries,
    silver,
    silver_loads,
    silver_merge,
    withdrawal,
)
from tallylake.plans.star import StarSchema
from tallylake.profiling.exploration import write_report
from tallylake.schemas import (
    ACCOUNTS_SCHEMA,
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    WAREHOUSE_FACTS_SCHEMA,
    WAREHOUSE_TYPES_SCHEMA,
)
from tallylake.session import session_settings
from tallylake.sources.tables import overwrite_partitioned_by_day, write_table
from tests.support import (
    make_fact_row,
    create_df,
    get_formatted_plan,
    make_raw_file,
    make_record,
    make_silver_row,
)


def capture_write_plans(module, job):
    """Run a job and return the physical plan of each table the module writes, keyed by output path."""
    plans = {}

    def capture_and_write(df, path, /, *args, **kwargs):
        plans[path] = get_formatted_plan(df)
        return write_table(df, path, *args, **kwargs)

    with patch.object(module, "write_table", capture_and_write):
        job()
    return plans


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_pushed_filters(plan):
    return " ".join(re.findall(r"^PushedFilters: .*", plan, re.MULTILINE))


def get_partition_filters(plan):
    return " ".join(re.findall(r"^PartitionFilters: .*", plan, re.MULTILINE))


def count_scanned_rows(spark, raw_path, job):
    """Run a job and return the number of rows it reads from the Parquet table at `raw_path`, summed over all scans."""
    scanned_rows = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    def read_and_count(reader, *paths):
        df = read_parquet(reader, *paths)
        return df.mapInArrow(count_rows, df.schema) if paths == (raw_path,) else df

    with patch.object(DataFrameReader, "parquet", read_and_count):
        job()
    return scanned_rows.value


def test_cleaning_and_profiling_scan_raw_data_once(spark, odd_dir, tmp_path):
    raw_path = resolve_table_path(spark, odd_dir, "bronze_txns")
    cleaning_row_count = count_scanned_rows(
        spark,
        raw_path,
        lambda: silver.build_silver(
            spark, raw_path, f"{tmp_path}/silver", f"{tmp_path}/bad"
        ),
    )
    profiling_row_count = count_scanned_rows(
        spark, raw_path, lambda: write_report(spark, raw_path, f"{tmp_path}/report")
    )
    assert (
        cleaning_row_count
        == profiling_row_count
        == spark.read.parquet(raw_path).count()
    )


def test_cleaning_shuffles_records_once(spark, sample_dir, tmp_path):
    raw_path = resolve_table_path(spark, sample_dir, "bronze_txns")
    output_path = f"{tmp_path}/silver"
    quarantine_path = f"{tmp_path}/bad"
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = capture_write_plans(
            silver,
            lambda: silver.build_silver(spark, raw_path, output_path, quarantine_path),
        )
    assert set(plans) == {output_path, quarantine_path}
    assert all(
        count_shuffles(plan) == 1 and "InMemoryRelation" in plan
        for plan in plans.values()
    )


def test_build_gold_does_not_shuffle_facts_regardless_of_account_dimension_size(
    spark, sample_dir, tmp_path
):
    silver_path = resolve_table_path(spark, sample_dir, "silver_txns")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = capture_write_plans(
            gold, lambda: gold.build_gold(spark, silver_path, str(tmp_path))
        )
    assert count_shuffles(plans[f"{tmp_path}/transaction"]) == 0
    assert f"{tmp_path}/account" not in plans[f"{tmp_path}/transaction"]


def test_incremental_load_skips_old_files_and_shuffles_each_side_once(spark, tmp_path):
    table = silver_loads.IncrementalSilver(spark, f"{tmp_path}/silver")
    for file_name, hours in (("day-1.csv", 2), ("day-2.csv", 26)):
        create_df(
            spark, make_raw_file(file_name, hours, make_record()), BRONZE_SCHEMA
        ).write.mode("append").parquet(f"{tmp_path}/raw")
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans = capture_write_plans(
                silver_loads, lambda: table.load(spark.read.parquet(f"{tmp_path}/raw"))
            )
    plan = plans[f"{tmp_path}/silver/rows/load=2"]
    assert count_shuffles(plan) == 2
    assert "GreaterThanOrEqual(source_file,day-2.csv)" in get_pushed_filters(plan)
    assert "datetime,2025-01-01" in get_pushed_filters(plan)


def test_withdrawal_scans_for_duplicates_only_in_later_deliveries_of_same_days(
    spark, tmp_path
):
    step_by_file = {"1.csv": "1", "2.csv": "2", "3.csv": "2", "4.csv": "99"}
    files = [
        make_raw_file(file_name, 100 + i, make_record(step=step))
        for i, (file_name, step) in enumerate(step_by_file.items())
    ]
    create_df(spark, sum(files, []), BRONZE_SCHEMA).write.parquet(f"{tmp_path}/raw")
    table = silver_loads.IncrementalSilver(spark, f"{tmp_path}/silver")
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    table.load(raw_df)
    plans = capture_write_plans(
        withdrawal,
        lambda: withdrawal.withdraw(
            table, raw_df, create_df(spark, files[1], BRONZE_SCHEMA)
        ),
    )
    plan = plans[f"{tmp_path}/silver/withdrawn_rows/load=1"]
    assert set(
        re.findall(r"OrEqual\(source_file,(.*?)\)", get_pushed_filters(plan))
    ) == {"2.csv", "3.csv"}
    assert "amount" not in " ".join(re.findall(r"partial_min.*", plan))
    assert sorted(row.source_file for row in table.read().collect()) == [
        "1.csv",
        "3.csv",
        "4.csv",
    ]


def test_withdrawing_unloaded_delivery_skips_duplicate_scan(spark, tmp_path):
    table = silver_loads.IncrementalSilver(spark, str(tmp_path))
    raw_df = create_df(spark, make_raw_file("a", 2, make_record()), BRONZE_SCHEMA)
    plans = capture_write_plans(
        withdrawal, lambda: withdrawal.withdraw(table, raw_df, raw_df)
    )
    assert list(plans) == [f"{tmp_path}/withdrawn_rows/load=1"]
    assert table.load(raw_df) is None


def test_delivery_withdrawal_query_has_no_join_or_shuffle(spark, odd_dir):
    plan = get_formatted_plan(queries.delivery_withdrawal(spark, odd_dir))
    assert "Join" not in plan and count_shuffles(plan) == 0


def test_find_drained_accounts_pushes_down_filter_and_prunes_columns(spark, sample_dir):
    plan = get_formatted_plan(
        find_drained_accounts(read_table(spark, sample_dir, "silver_txns"))
    )
    assert "LessThan(new_balance_orig,0.005)" in get_pushed_filters(plan)
    assert "balance_dest" not in plan


def test_merge_prunes_partitions_to_delivered_days(spark, tmp_path):
    overwrite_partitioned_by_day(
        create_df(spark, [make_silver_row(), make_silver_row(99)], SILVER_SCHEMA),
        f"{tmp_path}/silver",
    )
    merger = silver_merge.SilverMerger(spark, f"{tmp_path}/silver", str(tmp_path))
    plans = capture_write_plans(
        silver_merge,
        lambda: merger.merge(
            create_df(spark, make_raw_file("a.csv", 2, make_record()), BRONZE_SCHEMA)
        ),
    )
    assert re.findall(
        r"2025-\d+-\d+", get_partition_filters(plans[f"{tmp_path}/changes/load=1"])
    ) == ["2025-01-01"]


@pytest.mark.parametrize("write_gold", [commands.model, commands.load_gold])
def test_read_facts_between_prunes_partitions_to_date_range(
    spark, tmp_path, write_gold
):
    rows = [make_silver_row(hours) for hours in (None, 23, 24, 71, 72)]
    create_df(spark, rows, SILVER_SCHEMA).write.parquet(f"{tmp_path}/silver")
    write_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")
    facts_df = read_facts_between(
        spark, f"{tmp_path}/gold", date(2025, 1, 2), date(2025, 1, 3)
    )
    assert re.findall(
        r"2025-\d+-\d+", get_partition_filters(get_formatted_plan(facts_df))
    ) == ["2025-01-02", "2025-01-03"]
    assert sorted(row.transaction_date_time for row in facts_df.collect()) == [
        row["txn_ts"] for row in rows[2:4]
    ]


def test_money_trail_hop_prunes_partitions_to_frontier_days(spark):
    facts_df = create_df(
        spark,
        [
            make_fact_row(1, 1, 2, 30, is_fraud=True),
            make_fact_row(2, 2, 3, 50),
            make_fact_row(3, 3, 4, 500),
        ],
        WAREHOUSE_FACTS_SCHEMA,
    )
    star = StarSchema(
        create_df(spark, [(1, "TRANSFER")], WAREHOUSE_TYPES_SCHEMA),
        create_df(spark, [], ACCOUNTS_SCHEMA),
        facts_df,
    )
    _, *hop_plans = capture_write_plans(
        trails, lambda: trails.trace_money_trails(star)
    ).values()
    assert [
        set(re.findall(r"2025-01-(\d+)", get_partition_filters(plan)))
        for plan in hop_plans
    ] == [{"02", "03"}, {"03", "04"}]
