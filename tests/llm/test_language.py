"""Tests for cross parsing against a brute-force reference and for language identification on held-out data."""

from random import Random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallylake.llm import language, queries
from tallylake.llm.cross_parsing import LANE_BYTES, build_automaton, count_phrases
from tallylake.llm.tables import read_corpus_table
from tests.compare import collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages; the first two use the same alphabet.
SYLLABLES = {
    "aa": "ka ri to mu ne".split(),
    "bb": "ak ir ot um en".split(),
    "cc": "да не то ли мы".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    rows = [
        (random_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    return create_df(
        spark,
        [*rows, (None, "dd"), ("123", "dd"), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, excerpts_per_language=16)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        length = 1
        while start + length < len(text) and text[start : start + length + 1] in sample:
            length += 1
        num_phrases = num_phrases + 1
        start = start + length
    return num_phrases


def test_automaton_phrase_counts_match_greedy_parse():
    rng = Random(1)
    samples = [bytes(rng.choices(b"abc", k=size)) for size in (0, 1, 30, 400)] + [
        b"a" * 50
    ]
    texts = [
        bytes(rng.choices(b"aabbccd", k=size)) for size in (0, 1, 7, LANE_BYTES, 1500)
    ] + [samples[3]]

    def expected_count(text, sample):
        return sum(
            count_greedy_phrases(text[offset : offset + LANE_BYTES], sample)
            for offset in range(0, len(text), LANE_BYTES)
        )

    counts = count_phrases(texts, [build_automaton(sample) for sample in samples])
    assert counts.tolist() == [
        [expected_count(text, sample) for sample in samples] for text in texts
    ]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = queries.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert 200 < len(is_correct) < 300 and sum(is_correct) >= 0.98 * len(is_correct)


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = Random(2)
    text = (
        random_text(rng, 100_000, SYLLABLES["aa"])
        + " "
        + random_text(rng, 300_000, SYLLABLES["bb"]).upper()
    )
    assert (
        language.identify_language(documents(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score lang_pred"
    )
    assert model.languages == list(SYLLABLES)
    rows = language.identify_language(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES)
            == (row.lang_pred != "und")
            == (row.score > 0)
            == has_letter
        )


def test_filter_keeps_only_high_confidence_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [random_text(Random(3), 20, SYLLABLES["cc"]), None, "42", "x"]
        ),
        "score",
    )
    assert collect_rows(language.filter_by_language_score(docs, model)) == collect_rows(
        docs.filter("doc_id = 0")
    )


def test_filter_rejects_unknown_languages_regardless_of_length(spark, model):
    rng = Random(4)
    unknown_texts = [
        random_text(rng, count, list(letters))
        for letters in ("日本語のテキスト", "bcdfghjlpq")
        for count in (5, 50_000)
    ]
    docs = documents(
        spark, [random_text(rng, 50, SYLLABLES["aa"]) + " 日本語", *unknown_texts]
    )
    assert [
        row.doc_id for row in language.filter_by_language_score(docs, model).collect()
    ] == [0]


def test_training_is_independent_of_partitioning_and_duplicate_rows(labelled, model):
    duplicates_df = (
        labelled.limit(1).select("*", explode(sequence(lit(1), lit(500)))).drop("col")
    )
    retrained = language.train_language_model(
        labelled.union(duplicates_df).repartition(7), excerpts_per_language=16
    )
    assert [automaton.edges.tolist() for automaton in retrained.automata] == [
        automaton.edges.tolist() for automaton in model.automata
    ]


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = language.train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        language.identify_language(documents(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), model).collect() == []
