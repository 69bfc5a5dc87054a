"""Tests for each corpus pipeline stage, run on the output of the previous stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallylake.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tallylake.sources.scratch import materialize
from tests.llm.support import apply_random_edits, random_text, with_conflicting_columns
from tests.support import create_df

NO_LANGUAGE, NO_TEXT, EXACT_COPY, NEAR_COPY, LEAK, UNLABELLED = range(10**6, 10**6 + 6)


def test_drops_injected_documents_at_expected_stage_and_tokenizes_the_rest(
    spark, sample_dir
):
    sample = read_corpus_table(spark, sample_dir, "documents")
    original = sample.filter("n_chars > 3000").orderBy("doc_id").first()
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    rng, words = Random(0), original.text.split()
    injected = {
        NO_LANGUAGE: "12345 !!!",
        NO_TEXT: None,
        EXACT_COPY: original.text,
        NEAR_COPY: apply_random_edits(rng, original.text, 2),
        LEAK: " ".join(
            [*rng.sample(words, 200), apply_random_edits(rng, benchmark_text, 1)]
        ),
        UNLABELLED: " ".join(rng.sample(words, 200)),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    docs, id_counts = (
        sample.union(create_df(spark, rows, CORPUS_SCHEMAS["documents"])),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == sample.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["language_id"].keys() & injected == {
        EXACT_COPY,
        NEAR_COPY,
        LEAK,
        UNLABELLED,
    }
    assert id_counts["near_dedup"].keys() & injected == {LEAK, UNLABELLED}
    assert id_counts["decontamination"].keys() & injected == {UNLABELLED}
    assert (
        len(id_counts["language_id"]) > 0.995 * sample.count()
        and len(id_counts["decontamination"]) > 0.75 * sample.count()
    )
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys()
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert id_counts["token_output"] == id_counts["mixing"]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, name, stage
):
    text = random_text(Random(1), 50)
    rows = [(1, text, "aa", "s", 0)] * 2 + [
        (None, f"{text} " * 2000, None, None, None),
        (2, None, "aa", "s", None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (3, "", None, None, 0)], CORPUS_SCHEMAS["documents"]),
        "row score",
    )
    result = stage(spark, docs, sample_dir)
    expected_counts = {
        "language_id": 3,
        "near_dedup": 3,
        "decontamination": 5,
        "mixing": 11,
        "token_output": 5,
    }
    assert len(result.collect()) == expected_counts[name] and (
        name == "token_output" or result.columns == docs.columns
    )


def test_empty_tables_produce_empty_token_stream(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
