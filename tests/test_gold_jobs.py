"""Tests for building, loading and publishing the star schema. Surrogate key values are unspecified, so tests check their invariants."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, count_distinct

from tallylake.dashboards.snapshot import AccountSnapshot
from tallylake.lake import open_facts, open_star, read_warehouse, resolve_table_path
from tallylake.operators import skew
from tallylake.operators.hash_ids import HashIdMapper
from tallylake.plans import expected_sql, gold, label_sync, publish, queries
from tallylake.plans.flows import IncrementalLake, build_all_layers
from tallylake.plans.key_merge import merge_keys
from tallylake.plans.star import StarSchema
from tallylake.plans.warehouse import Warehouse
from tallylake.quality.readback import find_schema_differences
from tallylake.quality.warehouse_checks import run_integrity_checks
from tallylake.schemas import (
    ACCOUNTS_SCHEMA,
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    WAREHOUSE_FACTS_SCHEMA,
    WAREHOUSE_TYPES_SCHEMA,
)
from tallylake.sources.tables import replace_days
from tests.compare import assert_matches_sql, assert_dataframes_equal, collect_rows
from tests.support import (
    at,
    to_csv_text,
    list_written_files,
    make_fact_row,
    fail_first_task_attempt,
    create_df,
    make_raw_file,
    make_record,
    make_silver_row,
    stopped_before_journaling,
)

ID_COLUMNS = ("transaction_id", "type_id", "orig_account_id", "dest_account_id")


@pytest.fixture
def small_star(spark):
    """Star schema with a duplicate account code, an overlong code, and a dangling foreign key equal to the next account id."""
    return StarSchema(
        create_df(spark, [(1, "TRANSFER")], WAREHOUSE_TYPES_SCHEMA),
        create_df(
            spark, [(1, "C1"), (2, "C2"), (3, "C1"), (4, "C" * 16)], ACCOUNTS_SCHEMA
        ),
        create_df(
            spark,
            [
                make_fact_row(7, 3, 2),
                make_fact_row(8, 1, 5, hours=None),
                make_fact_row(9, 4, 2),
            ],
            WAREHOUSE_FACTS_SCHEMA,
        ),
    )


def get_id_mappings(facts_df):
    """Return the distinct (surrogate key, natural key) pairs for transaction types and for accounts."""
    senders_df, receivers_df = (
        facts_df.select(f"{role}_account_id", f"{role}_account_code")
        for role in ("orig", "dest")
    )
    return set(collect_rows(facts_df.select("type_id", "transaction_type"))), set(
        collect_rows(senders_df.union(receivers_df))
    )


def assert_valid_ids(facts_df):
    for pairs in get_id_mappings(facts_df):
        ids, natural_keys = (set(values) for values in zip(*pairs))
        assert (
            len(ids) == len(natural_keys) == len(pairs)
            and None not in ids | natural_keys
        )
    row_count, ids = facts_df.agg(count("*"), count_distinct("transaction_id")).first()
    assert row_count == ids


def test_full_build_includes_every_silver_row(spark, data_dir):
    facts_df = queries.silver_to_gold(spark, data_dir)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS), data_dir, expected_sql.NEW_FACTS_WITHOUT_IDS_SQL
    )
    assert_valid_ids(facts_df)


def test_full_build_handles_frequent_account_hash_collisions(spark, odd_dir):
    with patch.object(
        gold, "ACCOUNT_IDS", HashIdMapper("account_code", "account_id", bits=3)
    ):
        facts_df = queries.silver_to_gold(spark, odd_dir)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS), odd_dir, expected_sql.NEW_FACTS_WITHOUT_IDS_SQL
    )
    assert_valid_ids(facts_df)


def test_rebuild_overwrites_all_three_tables(spark, sample_dir, odd_dir, tmp_path):
    gold.build_gold(
        spark, resolve_table_path(spark, sample_dir, "silver_txns"), str(tmp_path)
    )
    counts = gold.build_gold(
        spark,
        resolve_table_path(spark, odd_dir, "silver_txns"),
        str(tmp_path),
        stable_keys=True,
    )
    for name, schema in gold.GOLD_SCHEMAS.items():
        stored_df = spark.read.parquet(str(tmp_path / name))
        assert (find_schema_differences(stored_df, schema), stored_df.count()) == (
            [],
            counts[name],
        )
    assert_matches_sql(
        open_star(spark, str(tmp_path)).facts,
        odd_dir,
        expected_sql.GOLD_STABLE_KEYS_SQL,
    )


def test_incremental_load_preserves_existing_facts_and_assigns_unused_ids(
    spark, data_dir
):
    existing_star = read_warehouse(spark, data_dir)
    facts_df = queries.gold_incremental_load(spark, data_dir)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS), data_dir, expected_sql.LOADED_FACTS_WITHOUT_IDS_SQL
    )
    assert_dataframes_equal(
        facts_df.filter("not is_new").select(*existing_star.facts.columns),
        existing_star.facts,
    )

    new_facts_df = facts_df.filter("is_new")
    assert_valid_ids(new_facts_df)
    assert new_facts_df.join(existing_star.facts, "transaction_id").count() == 0
    for new_pairs, dimension_df, existing_pairs in zip(
        get_id_mappings(new_facts_df),
        existing_star,
        get_id_mappings(facts_df.filter("not is_new")),
    ):
        dimension_rows = collect_rows(dimension_df)
        min_id_by_key = {key: id_ for id_, key in sorted(dimension_rows, reverse=True)}
        used_ids = {id_ for id_, _ in [*dimension_rows, *existing_pairs]}
        assert all(
            id_ == min_id_by_key[key] if key in min_id_by_key else id_ not in used_ids
            for id_, key in new_pairs
        )


def test_account_upsert_does_not_reuse_existing_ids(spark, data_dir):
    accounts_df = queries.account_dimension_upsert(spark, data_dir)
    assert_matches_sql(
        accounts_df.drop("account_id"),
        data_dir,
        expected_sql.UPSERTED_ACCOUNTS_WITHOUT_IDS_SQL,
    )
    previous_ids = dict(collect_rows(accounts_df.select("account_id", "previous_id")))
    foreign_keys = collect_rows(
        read_warehouse(spark, data_dir).facts.select(
            "orig_account_id", "dest_account_id"
        )
    )
    assert len(previous_ids) == accounts_df.count()
    assert all(previous_id in (id_, None) for id_, previous_id in previous_ids.items())
    assert all(
        previous_ids.get(id_, id_) == id_ for pair in foreign_keys for id_ in pair
    )


def test_load_is_idempotent_after_interruption(spark, small_star, tmp_path):
    rows = [
        make_silver_row(),
        make_silver_row(name_dest="C9"),
        make_silver_row(name_dest="C9"),
        make_silver_row(None, type="DEBIT"),
    ]
    silver_df = create_df(spark, rows, SILVER_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(small_star)
    with stopped_before_journaling(lambda entry: "day_index" in entry):
        warehouse.load(silver_df)
    accounts = collect_rows(warehouse.accounts.read())
    assert warehouse.facts.read().count() == 3

    restarted = Warehouse(spark, str(tmp_path))
    restarted.adopt(small_star)
    assert restarted.load(silver_df) == {
        "transaction_type": 0,
        "account": 0,
        "transaction": 3,
    }
    assert restarted.load(silver_df) == {
        "transaction_type": 0,
        "account": 0,
        "transaction": 0,
    }
    assert sorted(collect_rows(restarted.accounts.read())) == sorted(accounts)


def test_load_tolerates_task_retries(spark, tmp_path):
    silver_df = create_df(
        spark,
        [make_silver_row(hours, name_dest=f"C{hours % 7}") for hours in range(50)],
        SILVER_SCHEMA,
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.load(fail_first_task_attempt(silver_df)) == {
        "transaction_type": 1,
        "account": 7,
        "transaction": 50,
    }
    assert all(row.passed for row in run_integrity_checks(warehouse.read()).collect())


def test_merge_keys_deduplicates_natural_keys_without_new_dangling_foreign_keys(
    spark, odd_dir
):
    star = read_warehouse(spark, odd_dir)
    before, after = (
        dict(collect_rows(run_integrity_checks(tables).drop("passed")))
        for tables in (star, merge_keys(star))
    )
    assert before["account_code_unique"] > 0
    assert after == before | {"account_code_unique": 0}


def test_publication_is_readable_only_when_complete(spark, small_star, tmp_path):
    publish_path = str(tmp_path)
    publish.publish_star(
        small_star._replace(
            facts=create_df(spark, [make_fact_row(1, 1, 2)], WAREHOUSE_FACTS_SCHEMA)
        ),
        publish_path,
    )
    with stopped_before_journaling(lambda entry: entry["ready"]):
        publish.publish_star(small_star, publish_path)
    with pytest.raises(RuntimeError, match="not ready"):
        publish.read_publication(spark, publish_path)

    assert (
        publish.publish_star(small_star, publish_path)["rows"]["published/transaction"]
        == 1
    )
    assert collect_rows(
        publish.read_publication(spark, publish_path).facts.select("transaction_id")
    ) == [(7,)]
    quarantined = publish.read_publication(spark, publish_path, publish.QUARANTINE)
    assert dict(collect_rows(quarantined.facts.select("transaction_id", "reason"))) == {
        8: "bad_destination",
        9: "bad_origin",
    }
    assert collect_rows(quarantined.accounts.select("account_id", "reason")) == [
        (4, "too_long")
    ]


def test_build_all_layers_skips_completed_layers(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "a.csv").write_text(
        to_csv_text(
            make_record(),
            make_record(),
            make_record(nameDest="M1"),
            make_record(step="x"),
        )
    )
    landing_path = str(tmp_path / "landed")
    lake_path = tmp_path / "lake"
    with stopped_before_journaling(lambda entry: entry["layer"] == "silver"):
        build_all_layers(spark, landing_path, str(lake_path))
    assert not (lake_path / "gold").exists()
    bronze_files = list_written_files(lake_path / "bronze")

    assert build_all_layers(spark, landing_path, str(lake_path)) == {
        "bronze": {"records": 4, "rejected_lines": 0},
        "silver": {
            "rows_read": 4,
            "rows_complete": 4,
            "rows_distinct": 3,
            "rows_valid": 2,
        },
        "gold": {"transaction_type": 1, "account": 3, "transaction": 2},
    }
    assert list_written_files(lake_path / "bronze") == bronze_files

    (tmp_path / "landed" / "b.csv").write_text(to_csv_text(make_record(step="2")))
    assert (
        build_all_layers(spark, landing_path, str(lake_path))["gold"]["transaction"]
        == 3
    )


@pytest.mark.parametrize(
    "last_step",
    ["silver_load", "facts_total"],
    ids=["before the facts", "before the log"],
)
def test_refresh_catches_up_after_interruption(spark, tmp_path, last_step):
    first_file_rows = make_raw_file(
        "a.csv", 2, make_record(), make_record(amount="10.00")
    )
    raw_df = create_df(
        spark,
        first_file_rows
        + make_raw_file(
            "b.csv",
            200,
            make_record(),
            make_record(amount="1e1"),
            make_record(nameDest="M1"),
        ),
        BRONZE_SCHEMA,
    )
    with stopped_before_journaling(lambda entry: last_step in entry):
        IncrementalLake(spark, str(tmp_path)).refresh(raw_df, at(100))

    lake = IncrementalLake(spark, str(tmp_path))
    runs = lake.refresh(raw_df, at(300))
    assert [
        (run["facts_added"], run["accounts_added"], run["facts_total"]) for run in runs
    ] == [(2, 2, 2), (2, 1, 4)]
    assert lake.refresh(raw_df, at(300)) == []
    assert lake.gold.facts.read().count() == 4
    assert_valid_ids(lake.gold.read().facts_with_texts())


def test_refresh_samples_hot_keys_once_and_never_calls_count(
    spark, as_if_large, tmp_path
):
    raw_df = create_df(
        spark,
        make_raw_file(
            "a.csv", 2, *(make_record(amount=str(amount)) for amount in range(200))
        ),
        BRONZE_SCHEMA,
    )
    lake = IncrementalLake(spark, str(tmp_path))
    lake.silver.load(raw_df)
    with (
        patch.object(skew, "sample_by_piece", wraps=skew.sample_by_piece) as sample_spy,
        patch.object(
            type(raw_df), "count", autospec=True, side_effect=type(raw_df).count
        ) as count_spy,
    ):
        (run,) = lake.refresh(raw_df, at(100))
    assert (run["facts_added"], sample_spy.call_count, count_spy.call_count) == (
        200,
        1,
        0,
    )
    assert_valid_ids(lake.gold.read().facts_with_texts())


def test_rebuild_interrupted_between_dimensions_and_facts_is_unreadable(
    spark, tmp_path
):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")
    create_df(spark, [make_silver_row()], SILVER_SCHEMA).write.parquet(silver_path)
    gold.build_gold(spark, silver_path, gold_path)
    create_df(spark, [make_silver_row(type="CASH_IN")], SILVER_SCHEMA).write.mode(
        "append"
    ).parquet(silver_path)
    with (
        patch.object(gold, "_facts_with_hash_ids", side_effect=InterruptedError),
        pytest.raises(InterruptedError),
    ):
        gold.build_gold(spark, silver_path, gold_path)
    for read in (
        lambda: open_star(spark, gold_path),
        lambda: read_warehouse(spark, str(tmp_path)),
    ):
        with pytest.raises(RuntimeError, match="not ready"):
            read()

    gold.build_gold(spark, silver_path, gold_path)
    assert read_warehouse(spark, str(tmp_path)).facts_of_types("TRANSFER").count() == 1


@pytest.mark.parametrize(
    ("dangling", "first_new"), [(9, 10), (2**63 - 1, 5), (2**62 - 2, 2**62 - 1)]
)
def test_new_ids_are_allocated_contiguously_from_largest_free_range(
    spark, small_star, tmp_path, dangling, first_new
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt_accounts(
        small_star._replace(
            facts=create_df(
                spark, [make_fact_row(1, 1, dangling)], WAREHOUSE_FACTS_SCHEMA
            )
        )
    )
    for num_codes in (10, 20):
        warehouse.accounts.upsert(
            spark.range(num_codes, numPartitions=4).selectExpr(
                "concat('M', id) as account_code"
            )
        )
    ids = sorted(row.account_id for row in warehouse.accounts.read().collect())
    assert ids == [1, 2, 3, 4, *range(first_new, first_new + 20)]


def test_snapshot_includes_late_arriving_fact_with_lower_id(
    spark, small_star, tmp_path
):
    gold_path = str(tmp_path / "gold")
    Warehouse(spark, gold_path).adopt(
        small_star._replace(
            facts=create_df(
                spark, [make_fact_row(2**63 - 1, 1, 2)], WAREHOUSE_FACTS_SCHEMA
            )
        )
    )
    snapshot = AccountSnapshot(spark, str(tmp_path / "snapshot"))
    snapshot.refresh(open_facts(spark, gold_path), at(100))
    Warehouse(spark, gold_path).load(
        create_df(spark, [make_silver_row(2), make_silver_row(150)], SILVER_SCHEMA)
    )
    for cutoff in (at(200), None):
        snapshot.refresh(open_facts(spark, gold_path), cutoff)
        assert dict(
            collect_rows(snapshot.read().select("account_id", "sent_count"))
        ) == {1: 3, 2: 0}


def test_label_sync_recovers_from_interrupted_partition_overwrite(
    spark, small_star, tmp_path
):
    facts = [
        make_fact_row(1, 3, 2),
        make_fact_row(2, 1, 2, hours=2),
        make_fact_row(3, 1, 2, hours=None, is_fraud=None),
        make_fact_row(4, 1, 2, hours=50),
    ]
    labels = [
        make_silver_row(is_fraud=True),
        make_silver_row(2),
        make_silver_row(2, is_fraud=True),
        make_silver_row(None),
        make_silver_row(50),
    ]
    silver_df = create_df(spark, labels, SILVER_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        small_star._replace(facts=create_df(spark, facts, WAREHOUSE_FACTS_SCHEMA))
    )
    unaffected_files = list_written_files(
        tmp_path / "transaction" / "load=0" / "datetime=2025-01-03"
    )

    def overwrite_partially_then_fail(rows, folder, partition_by):
        replace_days(rows.filter("transaction_id = 1"), folder, partition_by)
        raise InterruptedError

    with (
        patch.object(label_sync, "replace_days", overwrite_partially_then_fail),
        pytest.raises(InterruptedError),
    ):
        label_sync.sync_labels(warehouse, silver_df)
    with pytest.raises(RuntimeError, match="not ready"):
        open_star(spark, str(tmp_path))

    assert label_sync.sync_labels(warehouse, silver_df) == {
        "confirmed": 3,
        "revised": 0,
        "disputed": 1,
    }
    stored_df = open_star(spark, str(tmp_path)).facts.select(
        "transaction_id", "is_fraud"
    )
    assert sorted(collect_rows(stored_df)) == [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]
    revised_df = (
        label_sync.label_log(warehouse)
        .filter("status = 'revised'")
        .drop("datetime", "status")
    )
    assert sorted(collect_rows(revised_df)) == [
        (1, False, True, 1),
        (3, None, False, 1),
    ]
    assert unaffected_files and unaffected_files < list_written_files(tmp_path)
