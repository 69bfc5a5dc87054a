"""Tests for stored token ids against the tokenizer's own full-text encoding and for the ORC file layout."""

from pathlib import Path
from random import Random
from struct import pack
from zlib import crc32

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallylake.llm import queries, tokenizing
from tallylake.llm.tables import read_corpus_table
from tallylake.llm.token_store import read_tokens, resolve_tokenizer_path, write_tokens
from tallylake.session import session_settings
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import create_df

TOKENIZER_PATH = resolve_tokenizer_path(queries.TOKENIZER_FILE)
FRAGMENTS = [*"  \n\t\r.,!'-_(1aZé×÷ß\x00\x1f\x85\xa0\u2003\u3000日\U0001f600"]
FRAGMENTS += ["'s", "'ll", "the", " of", "<|endoftext|>"]


def encode_texts(texts, path: str = TOKENIZER_PATH) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding_across_cache_evictions(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    rng = Random(0)
    encoder = tokenizing.Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
        for _ in range(3)
    ]
    for texts in [[""], *batches, ["", ""]]:
        sliced = pa.array(["sliced off", *texts])[1:]
        assert encoder.encode(sliced, 0).to_pylist() == encode_texts(
            texts, resolve_tokenizer_path(name)
        )


def test_sample_is_tokenized_into_single_stream_ordered_by_doc_id(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                read_corpus_table(spark, sample_dir, "documents").select(
                    "doc_id", "text"
                )
            )
        )
    )
    expected, offset = [], 0
    for doc_id, token_ids in zip(doc_ids, encode_texts(texts)):
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                crc32(pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert sorted(collect_rows(queries.document_tokens(spark, sample_dir))) == expected


def test_stores_all_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "tied"),
        (3, "tied"),
        (None, "no id"),
        (-5, random_text(Random(1), 20_000) * 40),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "ids part offset"
    )
    write_tokens(docs, str(tmp_path), TOKENIZER_PATH)
    stored = sorted(
        collect_rows(read_tokens(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, token_ids = zip(*stored)
    assert doc_ids == (
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    )
    assert list(offsets) == [sum(lengths[:i]) for i in range(len(rows))]
    assert_rows_equal(
        list(zip(doc_ids, token_ids)),
        list(zip((row[0] for row in rows), encode_texts(row[1] for row in rows))),
    )


def test_text_cannot_inject_end_of_document_token(spark, tmp_path):
    text = "one <|endoftext|> two"
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    docs = create_df(spark, [(1, text)], "doc_id long, text string")
    end_id = tokenizer.token_to_id("<|endoftext|>")
    write_tokens(docs, str(tmp_path), TOKENIZER_PATH, end_id, specials_as_text=True)
    *token_ids, last_id = read_tokens(spark, str(tmp_path)).first().ids
    assert (
        last_id == end_id
        and end_id not in token_ids
        and tokenizer.decode(token_ids) == text
    )


def test_stripes_are_read_in_parallel_and_indexes_prune_point_lookups(spark, tmp_path):
    docs = spark.range(40_000).selectExpr(
        "id * 2 as doc_id", "concat('word ', id % 977, ' ', id % 1009) as text"
    )
    write_tokens(docs, str(tmp_path), TOKENIZER_PATH, stripe_bytes=16 << 10)
    files = [orc.ORCFile(file) for file in (tmp_path / "documents").glob("*.orc")]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)

    def count_scanned_rows(doc_id):
        matched_df = read_tokens(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        assert len(matched_df.collect()) == (doc_id % 2 == 0)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "8k",
        },
    ):
        non_empty_partitions = (
            read_tokens(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
        assert non_empty_partitions > len(files)
        # Min/max statistics prune the scan to one row group; only its Bloom filter can rule out an absent odd id.
        assert (
            0 < count_scanned_rows(12_344) <= 1000 and count_scanned_rows(12_345) == 0
        )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    docs = create_df(spark, [], "doc_id long, text string")
    write_tokens(docs, str(tmp_path), TOKENIZER_PATH)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_tokens(docs, str(tmp_path), TOKENIZER_PATH)
