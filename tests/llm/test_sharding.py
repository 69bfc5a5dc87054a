"""Tests for shard balance, row numbering within shards and slot map rebalancing."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallylake.llm import queries
from tallylake.llm.sharding import (
    assign_shards,
    load_slot_map,
    number_within_shards,
    rebalance,
    record_bytes,
    find_records_to_move,
)
from tallylake.llm.tables import read_corpus_table
from tests.compare import collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_formatted_plan

ROUTING_OPTIONS = {"key": "id", "group": "content"}


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(30_000).selectExpr("id", "id as content", "id % 97 + 1 as size")


def get_shard_sizes(records, slot_map) -> list[int]:
    sizes = (
        assign_shards(records, slot_map, **ROUTING_OPTIONS).groupBy("shard").sum("size")
    )
    return [size for _, size in sorted(collect_rows(sizes))]


def test_shards_are_balanced_and_contiguously_numbered_without_python_udfs(
    spark, sample_dir
):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    result = queries.document_shards(spark, sample_dir)
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in result.collect():
        text = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, crc32(text))
        sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert (
        not texts
        and set(sizes) == set(range(40))
        and max(sizes.values()) < 1.01 * min(sizes.values())
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert not re.search("Python|Arrow|ExistingRDD", get_formatted_plan(result))


@pytest.mark.parametrize(("shards", "most_moved"), [(10, 0.01), (11, 0.1), (8, 0.21)])
def test_rebalance_limits_data_movement_and_retains_previous_version(
    spark, records, tmp_path, shards, most_moved
):
    old_map = rebalance(
        records, str(tmp_path), 10, size="size", slots=2048, **ROUTING_OPTIONS
    )
    new_map = rebalance(records, str(tmp_path), shards, size="size", **ROUTING_OPTIONS)
    assert (
        load_slot_map(spark, str(tmp_path), 1),
        load_slot_map(spark, str(tmp_path)),
    ) == (old_map, new_map)

    before_df = assign_shards(records, old_map, **ROUTING_OPTIONS).withColumnRenamed(
        "shard", "before"
    )
    moved_bytes = (
        assign_shards(before_df, new_map, **ROUTING_OPTIONS)
        .filter("shard != before")
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    sizes = get_shard_sizes(records, new_map)
    assert len(sizes) == shards and max(sizes) < 1.01 * min(sizes)
    assert moved_bytes == new_map.moved_bytes <= most_moved * sum(sizes)


def test_oversized_group_is_spread_across_shards(records, tmp_path):
    skewed = records.withColumn("content", expr("if(id % 3 = 0, null, id)"))
    slot_map = rebalance(skewed, str(tmp_path), 10, size="size", **ROUTING_OPTIONS)
    sizes = get_shard_sizes(skewed, slot_map)
    assert len(slot_map.spread_slots) == 1 and max(sizes) < 1.01 * min(sizes)


def test_records_to_move_match_shard_changes_in_both_directions(records, tmp_path):
    skewed = records.withColumn("content", expr("if(id % 3 = 0, null, id)"))
    slot_maps = [
        rebalance(df, str(tmp_path), 10, size="size", slots=512, **ROUTING_OPTIONS)
        for df in (records, skewed)
    ]
    sharded_dfs = [
        assign_shards(skewed, slot_map, **ROUTING_OPTIONS) for slot_map in slot_maps
    ]
    assignments = [dict(collect_rows(df.select("id", "shard"))) for df in sharded_dfs]
    for old, new in ((0, 1), (1, 0), (1, 1)):
        moves = find_records_to_move(
            sharded_dfs[old], slot_maps[old], slot_maps[new], **ROUTING_OPTIONS
        ).select("id", "from_shard", "shard")
        expected = [
            (key, shard, assignments[new][key])
            for key, shard in assignments[old].items()
            if shard != assignments[new][key]
        ]
        assert sorted(collect_rows(moves)) == sorted(expected) and bool(expected) == (
            old != new
        )


def test_partition_pruning_scans_only_shards_with_reassigned_slots(
    spark, records, tmp_path
):
    old_map = rebalance(
        records, str(tmp_path / "map"), 4, size="size", slots=64, **ROUTING_OPTIONS
    )
    new_map = replace(
        old_map, shards=3, shard_of_slot=[shard % 3 for shard in old_map.shard_of_slot]
    )
    assign_shards(records, old_map, **ROUTING_OPTIONS).write.partitionBy(
        "shard"
    ).parquet(str(tmp_path / "rows"))
    moves = find_records_to_move(
        spark.read.parquet(str(tmp_path / "rows")), old_map, new_map, **ROUTING_OPTIONS
    )
    assert {(row.from_shard, row.shard) for row in moves.collect()} == {(3, 0)}
    scan = moves._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_shards_and_numbers_all_edge_case_and_duplicate_rows(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "x" * 3_000_000]).selectExpr(
        "nullif(doc_id, 0) as id", "text as content"
    )
    sized = docs.union(docs).withColumn("size", record_bytes("content"))
    df = with_conflicting_columns(sized, "shard lane row place count")
    sharded = assign_shards(
        df,
        rebalance(df, str(tmp_path), 3, size="size", **ROUTING_OPTIONS),
        **ROUTING_OPTIONS,
    )
    numbered = number_within_shards(sharded, 3, ["id"], "place")
    positions = sorted(collect_rows(numbered.select("shard", "place")))
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, position) for shard in range(3) for position in range(counts[shard])
    ]
    assert len(positions) == df.count() and numbered.columns == sharded.columns


def test_slot_map_from_empty_input_distributes_slots_evenly(spark, records, tmp_path):
    with pytest.raises(LookupError):
        load_slot_map(spark, str(tmp_path))
    slot_map = rebalance(
        records.limit(0), str(tmp_path), 4, size="size", **ROUTING_OPTIONS
    )
    assert set(Counter(slot_map.shard_of_slot).values()) == {2048}
    empty_df = assign_shards(records.limit(0), slot_map, **ROUTING_OPTIONS)
    assert number_within_shards(empty_df, 4, ["id"], "place").collect() == []
