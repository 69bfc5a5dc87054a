"""Tests that the diff of two corpus versions matches the set difference of their paragraphs."""

from random import Random

from tallylake.llm.corpus_changes import diff_corpus_versions
from tallylake.llm.fingerprints import DEFAULT_WIDTH, paragraph_digests
from tests.compare import collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import create_df


def test_diff_is_exact_for_every_document_in_either_version(spark, at_any_size):
    rng = Random(0)

    def build_version(missing_ids):
        sizes = [5, 30, 3000] * 8
        texts = [
            "\n".join(map(str, rng.choices(range(max_size), k=rng.randrange(max_size))))
            for max_size in sizes
        ]
        docs = documents(
            spark, texts + rng.sample(EDGE_CASE_TEXTS, len(EDGE_CASE_TEXTS))
        ).filter(f"doc_id not in {missing_ids}")
        null_id_df = create_df(spark, [(None, "no id")], "doc_id long, text string")
        return with_conflicting_columns(
            docs.union(docs).union(null_id_df), "old new outcome"
        )

    versions = build_version(missing_ids=(0, 2)), build_version(missing_ids=(3, 5))
    old_digests, new_digests = (
        dict(collect_rows(docs.select("doc_id", paragraph_digests("text"))))
        for docs in versions
    )
    changes = diff_corpus_versions(*versions).collect()
    assert sorted(row.doc_id for row in changes) == sorted(
        {*old_digests, *new_digests} - {None}
    )
    for row in changes:
        before = set(old_digests.get(row.doc_id, []))
        after = set(new_digests.get(row.doc_id, []))
        assert (row.removed, row.added) == (
            sorted(before - after),
            sorted(after - before),
        )
    assert (
        min(row.width for row in changes)
        == DEFAULT_WIDTH
        < max(row.width for row in changes)
    )


def test_duplicate_ids_yield_one_row_regardless_of_order(spark):
    rows = [(1, "one"), (1, "other")]
    versions = (
        create_df(spark, ordered_rows, "doc_id long, text string")
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_rows(
        diff_corpus_versions(*versions).select("doc_id", "likeness")
    ) == [(1, 1.0)]


def test_empty_input(spark):
    assert diff_corpus_versions(documents(spark, []), documents(spark, [])).count() == 0
