"""Tests for cube method invariants and for source mixing against targets computed in plain Python."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tallylake.llm import cube, queries
from tallylake.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tallylake.llm.tables import read_corpus_table
from tests.compare import assert_dataframes_equal, collect_rows
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {name: scale * weights[name] for name in sizes} | capped
        capped |= over_cap


def assert_matches_targets(rows, weights: dict) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_capped_targets(sizes, weights).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / sizes[source]
            )
            < 2
        )
        assert all(0 <= row.copies <= 3 for row in source_rows)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = np.r_[rng.random(20), 0, 1]
    sizes = np.r_[rng.integers(0, 1000, 12), [7] * 10]
    trials = np.array([cube.fly(probabilities, sizes, rng) for _ in range(1500)])
    assert cube.is_undecided(trials).sum(axis=1).max() <= 2
    assert trials.sum(axis=1) == pytest.approx(
        probabilities.sum()
    ) and trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_sample_mix_matches_targets(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc.doc_id, len(doc.text.split())) for doc in docs
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_matches_targets(
        rows, dict(zip(sorted({doc.source for doc in docs}), cycle([5, 2, 1])))
    )


def test_skewed_source_converges_over_multiple_flight_phases_regardless_of_partitioning(
    spark, as_if_large
):
    sources = ["hot"] * 300 + ["b"] * 60 + [None] * 50 + ["a"] * 3 + ["Z"] * 40
    docs = create_df(
        spark,
        [(n, "w " * (n * 37 % 101 + 1), source) for n, source in enumerate(sources)],
        DOCS,
    )
    weights = assign_cyclic_weights(docs, [5.0, 2.0, 1.0])
    plan = plan_mix(docs, weights, block_units=16).select("row.*", "*").drop("row")
    assert_matches_targets(plan.collect(), {"Z": 5, "a": 2, "b": 1, "hot": 5, None: 2})
    assert_dataframes_equal(
        plan_mix(docs.repartition(5), weights, block_units=16)
        .select("row.*", "*")
        .drop("row"),
        plan,
    )


def test_mix_upsamples_and_drops_whole_rows(spark):
    rows = [(None, None, "up"), (2, "w " * 100_000, "unweighted"), (3, "", "wordless")]
    rows += [(1, "one two", "up")] * 50_000
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS), "unit row size copies col"
    )
    mixed = mix_sources(
        docs,
        create_df(spark, [("up", 1.0), ("wordless", 1.0), ("absent", 1.0)], WEIGHTS),
        share=0.75,
    )
    counts = Counter(dict(collect_rows(mixed.groupBy("doc_id").count())))
    assert (
        mixed.columns == docs.columns
        and counts.pop(None) in (1, 2)
        and counts == {1: 75_000}
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, [], DOCS)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1.0])).collect() == []
