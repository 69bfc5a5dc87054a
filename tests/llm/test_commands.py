"""End-to-end tests of the corpus CLI, from crawled pages to a token store."""

import json

import pytest

from tallylake.llm import queries
from tallylake.llm.__main__ import main
from tallylake.llm.token_store import resolve_tokenizer_path
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def run(spark, capsys, tmp_path, sample_dir):
    """Return a CLI runner that expands ``@name`` to a temporary directory and ``%name`` to a sample table path."""
    path_templates = {"@": f"{tmp_path}/{{}}", "%": f"{sample_dir}/{{}}.parquet"}

    def run_command(command, *extra_args):
        main(
            [
                *(
                    (
                        path_templates[arg[0]].format(arg[1:])
                        if arg[0] in path_templates
                        else arg
                    )
                    for arg in command.split()
                ),
                *extra_args,
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_pipeline_from_pages_to_tokens(spark, run, tmp_path, sample_dir):
    expected = collect_rows(queries.page_texts(spark, sample_dir).select("url", "text"))
    run("archive %pages @crawl")
    assert run("unarchive @crawl @pages") == {"rows": len(expected), "unreadable": 0}
    assert run("train-extractor @extractor") == {"version": 1}
    run("extract @pages @extractor @texts")
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(tmp_path / "texts")).select("url", "text")),
        expected,
    )

    assert len(run("train-languages %documents @languages")["languages"]) > 1
    identified_count = run("identify @texts @languages @identified")["rows"]
    distinct_count = run("deduplicate @identified @distinct")["rows"]
    clean_count = run("decontaminate @distinct %benchmark @clean")["rows"]
    assert (
        len(expected)
        >= identified_count
        >= distinct_count
        >= clean_count
        > len(expected) / 2
    )

    weights_df = (
        spark.read.parquet(str(tmp_path / "clean"))
        .selectExpr("source", "1.0 as weight")
        .distinct()
    )
    weights_df.write.parquet(str(tmp_path / "weights"))
    assert run("mix @clean @weights @mix --share 2 --max-repeats 2") == {
        "rows": 2 * clean_count
    }
    token_stats = run(
        "tokenize @mix @tokens", resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert token_stats["tokens"] > token_stats["rows"] == 2 * clean_count


def test_adding_a_shard_moves_proportional_share_of_bytes(spark, run, tmp_path):
    first_run, second_run = (
        run(f"shard %documents @map @shards {num_shards}") for num_shards in (4, 5)
    )
    shard_sizes = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "shards"))
            .groupBy("shard")
            .sum("text_bytes")
        )
    )
    assert (first_run["version"], second_run["version"], sorted(shard_sizes)) == (
        1,
        2,
        [0, 1, 2, 3, 4],
    )
    assert second_run["moved_bytes"] == pytest.approx(
        sum(shard_sizes.values()) / 5, rel=0.2
    )
    assert (
        run("fingerprint %documents @prints")["rows"]
        == first_run["rows"]
        == second_run["rows"]
    )
    assert run("diff %documents @shards @changes") == {
        "rows": first_run["rows"],
        "changed": 0,
    }


def test_scan_secrets_count_matches_query(spark, run, sample_dir):
    total_df = queries.document_secrets(spark, sample_dir).selectExpr(
        "sum(n_assign + n_access + n_hex + n_novel)"
    )
    assert run("scan-secrets %documents @findings")["rows"] == total_df.first()[0] > 0
