"""Tests that the operators match brute-force results and distribute hot keys across partitions."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from tallylake.operators.components import EDGES_PER_CHUNK_SETTING, connected_components
from tallylake.operators.hash_ids import HashIdMapper
from tallylake.operators.histories import (
    SkewAwareWindow,
    max_before,
    min_after,
    sum_before,
)
from tallylake.operators.lookup import (
    BROADCAST_MAX_VALUES_SETTING,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from tallylake.operators.numbering import with_row_number
from tallylake.operators.skew import (
    MAX_SPLITS_SETTING,
    MIN_SPLIT_ROWS_SETTING,
    SAMPLES_PER_SPLIT,
    sample_by_piece,
)
from tallylake.session import session_settings
from tallylake.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.support import create_df, get_formatted_plan

NUM_TASKS = 16


@pytest.fixture
def in_many_tasks(spark, as_if_large):
    """Disable AQE so that small partitions are not coalesced and each task's share of rows can be measured."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0, and half of those also share the same time."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).otherwise(row_id)
    time = when(row_id % 4 == 0, 5000).otherwise(row_id)
    return spark.range(20_000, numPartitions=64).select(
        "id", key.alias("key"), time.alias("time")
    )


def largest_task_share(rows):
    rows_per_task = Counter(
        rows.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, at_any_size, how):
    keys = (
        ["hot"] * 300
        + ["hot and unknown"] * 300
        + [None] * 300
        + [f"key {i}" for i in range(100)]
    )
    df = create_df(spark, list(enumerate(keys)), "id int, key string")
    lookup_rows = [("hot", 1), (None, 2), ("key 3", None), ("key 4", 4), ("unused", 5)]
    lookup_df = create_df(
        spark,
        lookup_rows * (3 if how in ("semi", "anti") else 1),
        "key string, value int",
    )
    assert_rows_equal(
        collect_rows(lookup_join(df, {"key": lookup_df}, how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_distributes_hot_key(skewed, in_many_tasks):
    lookup_df = materialize(skewed.select("key").distinct())
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(lookup_join(skewed, {"key": lookup_df}, "inner")) < 0.2


def test_lookup_join_distributes_hot_key_of_each_table(skewed, in_many_tasks):
    lookups = {
        join_key: materialize(skewed.select(join_key).distinct())
        for join_key in ("key", "time")
    }
    for ordered_lookups in (lookups, dict(reversed(lookups.items()))):
        assert largest_task_share(lookup_join(skewed, ordered_lookups, "inner")) < 0.2


@pytest.mark.parametrize("row_count", [None, 0, 10**6])
def test_two_table_lookup_join_matches_plain_joins_for_any_row_count(
    spark, as_if_large, row_count
):
    rows = (
        [("hot", None)] * 300
        + [(None, 7)] * 300
        + [("", number) for number in range(100)]
    )
    df = create_df(spark, rows, "text string, number int")
    texts_df = create_df(
        spark, [("hot", 1), (None, 2), ("", 3)], "text string, text_id int"
    )
    numbers_df = create_df(
        spark, [(7, 1), (7, 2), (None, 3)], "number int, number_id int"
    )
    joined_df = lookup_join(
        df, {"text": texts_df, "number": numbers_df}, row_count=row_count
    )
    assert_rows_equal(
        collect_rows(joined_df),
        collect_rows(
            df.join(texts_df, "text", "left").join(numbers_df, "number", "left")
        ),
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed):
    lookup_df = materialize(skewed.select("key").distinct())
    assert "BroadcastExchange" in get_formatted_plan(
        lookup_join(skewed, {"key": lookup_df}, "inner")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastExchange" not in get_formatted_plan(
            lookup_join(skewed, {"key": lookup_df}, "inner")
        )


def test_lookup_join_rejects_key_types_that_hash_differently(skewed, as_if_large):
    with pytest.raises(TypeError):
        lookup_join(skewed, {"key": skewed.select(col("key").cast("int")).distinct()})


def test_skew_aware_window_aggregates_strictly_earlier_or_later_rows(
    spark, at_any_size
):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"key {rng.randrange(40)}"]),
            rng.choice([7, rng.randrange(60)]),
            value,
        )
        for value in [None, *range(-4, 5)] * 120
    ]
    df = create_df(spark, rows, "key string, time long, value long")
    result_df = SkewAwareWindow(df, ["key"], ["time"]).accumulate(
        df,
        total=sum_before("value"),
        largest=max_before("value"),
        smallest_to_come=min_after("value"),
    )

    def expected_row(key, time, value):
        partition = [
            (row_time, row_value)
            for row_key, row_time, row_value in rows
            if row_key == key and row_value is not None
        ]
        before = [row_value for row_time, row_value in partition if row_time < time]
        after = [row_value for row_time, row_value in partition if row_time > time]
        return (
            key,
            time,
            value,
            sum(before) if before else None,
            max(before, default=None),
            min(after, default=None),
        )

    assert_rows_equal(collect_rows(result_df), [expected_row(*row) for row in rows])


def test_skew_aware_window_orders_by_multiple_columns_with_nulls_first(
    spark, at_any_size
):
    df = spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, null, timestamp_ntz'2025-03-09 02:30:00' + interval '0.000001' second * (id % 7)) as time",
    )
    result_df = SkewAwareWindow(df, [], ["time", "id"]).accumulate(
        df, before=sum_before(lit(1))
    )
    sorted_ids = sorted(
        range(900), key=lambda row_id: (-1 if row_id % 3 == 0 else row_id % 7, row_id)
    )
    assert dict(collect_rows(result_df.select("id", "before"))) == {
        row_id: position or None for position, row_id in enumerate(sorted_ids)
    }


def test_skew_aware_window_distributes_hot_key_with_ties(skewed, in_many_tasks):
    result_df = SkewAwareWindow(skewed, ["key"], ["time"]).accumulate(
        skewed, before=sum_before("id")
    )
    assert largest_task_share(result_df) < 0.2


def test_skew_aware_window_distributes_rows_with_identical_timestamps(
    skewed, in_many_tasks
):
    df = skewed.withColumn("time", expr("timestamp_ntz'2025-03-09 02:30:00.000007'"))
    result_df = SkewAwareWindow(df, ["key"], ["time", "id"]).accumulate(
        df, before=sum_before("id")
    )
    assert largest_task_share(result_df) < 0.2


def test_row_numbers_are_consecutive_across_partitions(skewed, in_many_tasks):
    numbered_df = with_row_number(
        skewed.select("key", "time"), ["key", desc("time")], "number", first=10
    )
    sorted_rows = sorted(
        collect_rows(skewed.select("key", "time")), key=lambda row: (row[0], -row[1])
    )
    assert_rows_equal(
        collect_rows(numbered_df),
        [(*row, number) for number, row in enumerate(sorted_rows, start=10)],
    )
    assert largest_task_share(numbered_df) < 0.25


def test_broadcast_if_small_respects_max_values(spark, as_if_large):
    df = spark.range(100).selectExpr("id", "id as other")
    for max_values, is_broadcast in ((200, True), (199, False)):
        with session_settings(spark, {BROADCAST_MAX_VALUES_SETTING: str(max_values)}):
            assert fits_broadcast(broadcast_if_small(df)) == is_broadcast
    with pytest.raises(TypeError):
        broadcast_if_small(df.selectExpr("string(id)"))


def test_connected_components_span_partitions(spark, as_if_large):
    chain_edges = [(f"chain {i}", f"chain {i + 1}") for i in range(300)]
    hub_edges = [("hub 0", f"hub {i}") for i in range(1, 300)]
    edges = [
        *chain_edges,
        *hub_edges,
        ("alone 0", "alone 0"),
        ("pair 0", "pair 1"),
        ("pair 1", "pair 0"),
        ("pair 0", "pair 1"),
    ]
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            EDGES_PER_CHUNK_SETTING: "50",
        },
    ):
        assignments = collect_rows(
            connected_components(
                create_df(spark, edges, "one string, other string"), "one", "other"
            )
        )
    members = defaultdict(list)
    for node, component in assignments:
        members[component].append(node.split()[0])
    assert sorted(members.values()) == [
        ["alone"],
        ["chain"] * 301,
        ["hub"] * 300,
        ["pair"] * 2,
    ]


def test_hash_ids_stay_unique_when_hashes_collide(spark, at_any_size):
    mapper = HashIdMapper("code", "id", bits=4)
    df = create_df(spark, [(f"C{i % 100}",) for i in range(300)], "holder string")
    dimension_df = materialize(mapper.dimension(df.distinct().toDF("code")))
    id_by_code = dict(collect_rows(dimension_df))
    assert len(set(id_by_code.values())) == 100

    assigned_df = mapper.assign(
        df, "holder", "holder_id", dimension_df.filter(mapper.is_spare())
    )
    assert_rows_equal(collect_rows(assigned_df), list(id_by_code.items()) * 3)


@pytest.mark.parametrize("most_pieces", [10, 100])
def test_sample_size_scales_with_max_splits(spark, most_pieces):
    split_settings = {MIN_SPLIT_ROWS_SETTING: "1", MAX_SPLITS_SETTING: str(most_pieces)}
    with session_settings(
        spark, split_settings | {"spark.sql.shuffle.partitions": "1000"}
    ):
        sample_df = sample_by_piece(spark.range(100_000))
    assert sample_df.count() == pytest.approx(most_pieces * SAMPLES_PER_SPLIT, rel=0.25)
