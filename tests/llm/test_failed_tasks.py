"""Tests that operators return the same rows when their input is repartitioned and each task reading it fails once."""

from random import Random

import pytest
from pyspark.sql import DataFrame

from tallylake.llm import language, mixing, queries, secret_scan, sharding
from tallylake.sources.scratch import new_scratch_dir
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import SYLLABLES, random_text
from tests.support import fail_first_task_attempt, create_df


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    syllables_by_lang = {"aa": SYLLABLES[:7], "bb": SYLLABLES[7:]}
    rows = []
    for doc_id, lang in enumerate(rng.choices(list(syllables_by_lang), k=90)):
        # The token is a fake credential generated for this test.
        text = f"{random_text(rng, rng.randint(20, 80), syllables_by_lang[lang])} token={rng.getrandbits(80):x}"
        rows.append((doc_id, text, lang, rng.choice(["hot", "hot", "cold", None])))
    return create_df(
        spark, rows + rows[:5], "doc_id long, text string, lang string, source string"
    )


def languages(docs: DataFrame) -> DataFrame:
    return language.identify_language(
        docs, language.train_language_model(docs, excerpts_per_language=8)
    )


def mix(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), block_units=16
    )


def secrets(docs: DataFrame) -> DataFrame:
    return secret_scan.find_secrets(
        docs, secret_scan.build_identifier_dictionary(docs)
    ).selectExpr("doc_id", "inline(spans)")


def shards(docs: DataFrame) -> DataFrame:
    sized_df = docs.withColumn("size", sharding.record_bytes("text"))
    routing_options = {"key": "doc_id", "group": "text"}
    slot_map = sharding.rebalance(
        sized_df,
        new_scratch_dir(docs.sparkSession, "map"),
        4,
        size="size",
        **routing_options,
    )
    return sharding.number_within_shards(
        sharding.assign_shards(sized_df, slot_map, **routing_options),
        4,
        ["doc_id"],
        "place",
    )


def tokens(docs: DataFrame) -> DataFrame:
    return queries.build_token_index(docs, new_scratch_dir(docs.sparkSession, "tokens"))


@pytest.mark.parametrize("operator", [languages, mix, secrets, shards, tokens])
def test_results_are_deterministic_under_task_retries(docs, operator):
    expected = collect_rows(operator(docs.coalesce(1)))
    assert expected
    assert_rows_equal(
        collect_rows(operator(fail_first_task_attempt(docs.repartition(3)))), expected
    )
