"""Tests for DartMinHash against exact Jaccard similarity and for clustering against an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from tallylake.llm.dart_minhash import compute_signatures
from tallylake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tallylake.llm.shingles import (
    WeightedSets,
    find_spanning_links,
    compute_weighted_shingles,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df


def weighted_set(text: str | None) -> dict:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = (
        [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        if words
        else [text or ""]
    )
    return {shingle: 1 + log(count) for shingle, count in Counter(shingles).items()}


def jaccard(left: dict, right: dict) -> float:
    """Return the maximum of the weighted and unweighted Jaccard similarities."""
    common = left.keys() & right.keys()
    overlap = sum(min(left[shingle], right[shingle]) for shingle in common)
    return max(
        overlap / (sum(left.values()) + sum(right.values()) - overlap),
        len(common) / len(left | right),
    )


def connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts: list[str | None]) -> list[int]:
    sets = [weighted_set(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return connected_components(
        len(texts), ((i, j) for i, j in pairs if jaccard(sets[i], sets[j]) >= 0.8)
    )


def append_repeated_prefix(rng: Random, text: str) -> str:
    return text + f" {' '.join(text.split()[: rng.randint(10, 60)])}" * rng.randint(
        2, 30
    )


def make_near_duplicate_corpus(rng: Random) -> list[str | None]:
    """Build a corpus with copies above and below the threshold, chained edits, repeated lines and a shared passage."""
    original = random_text(rng, 150)
    passage = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *[original] * 60,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(80)),
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 60))}" for _ in range(60)]
    texts += [append_repeated_prefix(rng, text) for text in rng.sample(texts, 30)]
    texts += [
        f"{passage[:300]} " * 40 + random_text(rng, rng.randint(8, 30))
        for _ in range(10)
    ]
    texts += (
        [random_text(rng, rng.randint(1, 80)) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + [original.upper().replace(" ", ", ")]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_signature_collision_rate_matches_weighted_jaccard(size):
    left_weights, right_weights = np.random.default_rng(size).uniform(0.2, 4, (2, size))
    sets = WeightedSets(
        np.tile(np.arange(size, dtype=np.uint64), 2),
        np.r_[left_weights, right_weights],
        np.array([size] * 2),
    )
    left_signature, right_signature = compute_signatures(sets, 4000).weighted
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        compute_signatures(sets, 125).capped.tolist()
        == compute_signatures(sets.capped(), 125).weighted.tolist()
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(Random(size), size) for size in (0, 1, 4, 5, 6, 200, 5000)]
    texts += [append_repeated_prefix(Random(0), text) for text in texts]
    unbatched = [
        compute_signatures(compute_weighted_shingles([text], 5), 125) for text in texts
    ]
    assert np.array_equal(
        compute_signatures(compute_weighted_shingles(texts, 5), 125),
        np.concatenate(unbatched, axis=1),
    )


def test_block_links_form_spanning_forest_of_similar_pairs():
    texts = [text or "" for text in make_near_duplicate_corpus(Random(1))]
    links = find_spanning_links(
        compute_weighted_shingles(texts, 5), np.arange(len(texts)), 0.8
    )
    expected = brute_force_clusters(texts)
    assert connected_components(len(texts), links) == expected and len(links) == len(
        texts
    ) - len(set(expected))


def test_clusters_match_brute_force_when_buckets_are_split_into_many_blocks(
    spark, at_any_size
):
    texts = make_near_duplicate_corpus(Random(2))
    clusters = find_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_docs=6)
    )
    assert sorted(collect_rows(clusters)) == list(
        enumerate(brute_force_clusters(texts))
    )


def test_detects_duplicate_that_repeats_original_many_times(spark):
    originals = [random_text(Random(seed), 100) for seed in range(40)]
    docs = documents(spark, [*originals, *(f"{text}\n" * 200 for text in originals)])
    assert sorted(collect_rows(find_duplicate_classes(docs))) == [
        (doc_id, doc_id % 40) for doc_id in range(80)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rng = Random(3)
    long_text = random_text(rng, 200_000)
    suffix = random_text(rng, 200_000)
    short_text = random_text(rng, 30)
    expected = [
        (1, long_text),
        (3, f"{long_text} {suffix}"),
        (4, None),
        (6, short_text),
        (7, "one"),
        (7, "two"),
        *[(None, short_text)] * 2,
    ]
    duplicates = [
        (2, apply_random_edits(rng, long_text, 100)),
        (5, ""),
        (6, short_text),
        (8, "two"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, expected + duplicates, "doc_id long, text string"),
        "class_id count bucket",
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(collect_rows(result.select("doc_id", "text")), expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_classes(documents(spark, [])).collect() == []
