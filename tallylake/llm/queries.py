"""Queries that run the corpus operators with production settings, each over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from tallylake.functions.columns import named
from tallylake.llm import (
    decontamination,
    html_extraction,
    language,
    mixing,
    near_duplicates,
    secret_scan,
    sharding,
    token_store,
    warc_reader,
    warc_writer,
)
from tallylake.llm.tables import read_corpus_table
from tallylake.sources.scratch import materialize, new_scratch_dir

NUM_SHARDS = 40
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
TOKENIZER_FILE = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter are ``held_out`` from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, each as a response or a revisit of an identical page."""
    archive_dir = new_scratch_dir(spark, "archives")
    warc_writer.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    captures = warc_reader.assemble_captures(
        warc_reader.read_records(spark, archive_dir, payloads=False)
    )
    return warc_reader.extract_archived_pages(captures).drop("html")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a position (``slot``) within it.

    The 40 shards are roughly equal in bytes, and identical texts go to the same shard.
    """
    text_crc32 = crc32(coalesce("text", lit("")).cast("binary"))
    record_cols = named(
        size=sharding.record_bytes("text"),
        text_crc32=text_crc32,
        text_hash=xxhash64("text"),
    )
    records = materialize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", *record_cols),
        "records",
    )
    routing_options = {"key": "doc_id", "group": "text_hash"}
    slot_map = sharding.rebalance(
        records,
        new_scratch_dir(spark, "slot-map"),
        NUM_SHARDS,
        size="size",
        **routing_options,
    )
    sharded = sharding.assign_shards(records, slot_map, **routing_options)
    numbered = sharding.number_within_shards(
        sharded, NUM_SHARDS, ["doc_id", "text_hash"], "slot"
    )
    law_col, grown_shard_col = named(
        law=lit("bytes"), grown_shard=lit(None).cast("int")
    )
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        carry=["doc_id", "source"],
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the smallest id in the class."""
    return near_duplicates.find_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.default_extractor(spark)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, and list the matched items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scanned_docs = decontamination.find_leaks(docs.select("doc_id", "text"), benchmark)
    return scanned_docs.select(
        "doc_id",
        *named(contaminated=size("matches") > 0, n_matches=size("matches")),
        "matches",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document. The result reports their positions, never the secret values."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_docs = secret_scan.find_secrets(
        docs, secret_scan.build_identifier_dictionary(docs)
    )
    pattern_spans = F.filter("spans", lambda span: span.kind != secret_scan.NOVEL_KIND)
    summary_cols = named(
        base_sha256=sha2(format_spans(pattern_spans), 256),
        spans=format_spans(col("spans")),
    )
    return scanned_docs.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        *summary_cols,
        count_spans(secret_scan.NOVEL_KIND),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, then read them back and return each document's offset in the stream."""
    return build_token_index(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_dir(spark, "tokens"),
    )


def build_token_index(docs: DataFrame, output_dir: str) -> DataFrame:
    token_store.write_tokens(
        docs, output_dir, token_store.resolve_tokenizer_path(TOKENIZER_FILE)
    )
    stored_tokens = token_store.read_tokens(docs.sparkSession, output_dir)
    return stored_tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        token_store.token_ids_checksum("ids").alias("ids_crc32"),
    )
