"""Tests of the benchmark leak search against brute-force edit distances between every item and text."""

from random import Random

import pytest

from tallylake.llm import queries
from tallylake.llm.cgk import find_closest_match
from tallylake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallylake.llm.passage_index import PassageIndex
from tallylake.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id long, text string"
DEFAULT_SEARCH = LeakSearchConfig()


def edit_distance(pattern: list, words: list, match_substring: bool) -> int:
    row = [0] * (len(words) + 1) if match_substring else list(range(len(words) + 1))
    for i, pattern_word in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    previous_row[j] + (word != pattern_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def test_closest_match_agrees_with_dynamic_programming():
    rng = Random(0)
    for _ in range(300):
        pattern, words = (
            rng.choices(range(3), k=rng.randint(1, max_length))
            for max_length in (20, 40)
        )
        edits, start, end = find_closest_match(pattern, words)
        assert (
            edits
            == edit_distance(pattern, words, True)
            == edit_distance(pattern, words[start:end], False)
        )


@pytest.mark.parametrize("size", [1, 2, 7, 20, 40, 64])
def test_meets_target_recall_at_max_edit_rate(size):
    rng = Random(size)
    items = [random_text(rng, size) for _ in range(300)]
    edited_items = [
        apply_random_edits(rng, item, int(size * DEFAULT_SEARCH.max_edit_rate))
        for item in items
    ]
    texts = [
        f"{random_text(rng, rng.choice([0, 30]))} {edited} {random_text(rng, rng.choice([0, 30]))}"
        for edited in edited_items
    ]
    results = PassageIndex(
        list(enumerate(items)), DEFAULT_SEARCH.max_edit_rate, DEFAULT_SEARCH.recall
    ).search(texts)
    hits = sum(
        item_id in {match.item_id for match in matches}
        for item_id, matches in enumerate(results)
    )
    assert hits >= DEFAULT_SEARCH.recall * len(items)


def test_matches_agree_with_brute_force_and_are_independent_of_batching():
    rng = Random(1)
    items = [random_text(rng, size) for size in (8, 14, 27, 40)]
    edited_items = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(8)) for _ in range(200)
    ]
    texts = [
        f"{random_text(rng, rng.choice([0, 10]))} {edited} {random_text(rng, rng.choice([0, 10]))}"
        for edited in edited_items
    ]
    index = PassageIndex(list(enumerate(items)), 0.15, 0.98)
    batch_results = index.search(texts)
    actual = {
        (text_id, match.item_id, match.edits)
        for text_id, matches in enumerate(batch_results)
        for match in matches
    }
    expected = {
        (text_id, item_id, edits)
        for text_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := edit_distance(item.split(), text.split(), True))
        <= 0.15 * len(item.split())
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 50
    assert batch_results == [index.search([text])[0] for text in texts]


def test_finds_all_verbatim_leaks_in_sample(spark, sample_dir):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    items = collect_rows(read_corpus_table(spark, sample_dir, "benchmark"))
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    assert {
        (row.doc_id, match.item_id)
        for row in rows
        for match in row.matches
        if match.edits == 0
    } == verbatim_leaks
    assert len(rows) == len(texts) and 0 < len(verbatim_leaks) < 0.1 * len(texts)


@pytest.mark.parametrize(
    "search",
    [DEFAULT_SEARCH, LeakSearchConfig(block_bytes=1200)],
    ids=["one block", "several blocks"],
)
def test_edge_case_documents_and_items(spark, search):
    rng = Random(2)
    item = random_text(rng, 30)
    long_item = random_text(rng, 120)
    padding = random_text(rng, 400_000)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, items, BENCHMARK_SCHEMA), "number"
    )
    texts = [
        f"\U0001f600 {item.upper()}!",
        f"{padding} {item}",
        " ".join(long_item.split()[60:]),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "row matches")

    matches_by_doc = {
        row.doc_id: sorted(map(tuple, row.matches))
        for row in find_leaks(docs, benchmark, search).collect()
    }
    assert matches_by_doc.pop(0) == [
        (item_id, 2, 2 + len(item), 0, 30) for item_id in (1, 2)
    ]
    assert matches_by_doc.pop(1) == [
        (item_id, len(padding) + 1, len(texts[1]), 0, 30) for item_id in (1, 2)
    ]
    assert matches_by_doc.pop(2) == [(None, 0, len(texts[2]), 0, 60)]
    assert list(matches_by_doc.values()) == [[]] * len(EDGE_CASE_TEXTS)
    clean_df = drop_contaminated(docs.union(docs), benchmark, search)
    assert_rows_equal(
        collect_rows(clean_df), collect_rows(docs.filter("doc_id > 2")) * 2
    )


def test_empty_tables(spark):
    docs = documents(spark, ["some words"])
    benchmark = create_df(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    assert find_leaks(docs, benchmark.limit(0)).first().matches == []
    assert find_leaks(docs.limit(0), benchmark).collect() == []
