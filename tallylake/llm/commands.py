"""Path-based entry points to the corpus operators, for the CLI and for schedulers.

Tables are Parquet. Each function takes the Spark session first and returns a JSON-serializable report. Output tables
are overwritten, so an interrupted job can simply be rerun; archives and token stores need a new directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    try_parse_url,
    xxhash64,
    zeroifnull,
)

from tallylake.commands import Location
from tallylake.functions.columns import named
from tallylake.llm import (
    corpus_changes,
    decontamination,
    fingerprints,
    html_extraction,
    http_bodies,
    language,
    mixing,
    model_store,
    near_duplicates,
    secret_scan,
    sharding,
    token_store,
    warc_reader,
    warc_writer,
)
from tallylake.sources.journal import JournalEntry
from tallylake.sources.tables import write_table


def archive(spark: SparkSession, pages: Location, archives: Location) -> None:
    """Write pages (page_id, url, html) as WARC files, storing duplicate payloads as revisit records."""
    warc_writer.write_archives(spark.read.parquet(pages), archives)


def unarchive(spark: SparkSession, archives: Location, pages: Location) -> JournalEntry:
    """Read HTML pages from WARC files. Pages that fail to decode have the problem column set instead of html."""
    pages_df = http_bodies.extract_html_pages(
        warc_reader.assemble_captures(warc_reader.read_records(spark, archives))
    )
    return _write(
        pages_df.select(xxhash64("capture_id").alias("page_id"), "*"),
        pages,
        unreadable=count("problem"),
    )


def train_extractor(
    spark: SparkSession, model: Location, *, labelled: str | None = None
) -> JournalEntry:
    """Train and save a main-text extractor on labelled pages (html, text), or on synthetic layouts if none are given."""
    if labelled:
        extractor = html_extraction.train_extractor(spark.read.parquet(labelled))
    else:
        extractor = html_extraction.default_extractor(spark)
    return {"version": model_store.save_extractor(spark, extractor, model)}


def extract(
    spark: SparkSession, pages: Location, model: Location, docs: Location
) -> JournalEntry:
    """Extract the main text of each page as a document, using the URL host as its source."""
    extracted_df = html_extraction.extract_main_text(
        spark.read.parquet(pages), model_store.load_extractor(spark, model)
    )
    metadata_cols = named(doc_id="page_id", source=try_parse_url("url", lit("HOST")))
    return _write(
        extracted_df.select(*metadata_cols, "url", "text"),
        docs,
        empty=count_if(col("text") == ""),
    )


def train_languages(
    spark: SparkSession, labelled: Location, model: Location, *, excerpts: int = 512
) -> JournalEntry:
    """Train and save a language identification model on labelled texts (text, lang)."""
    lang_model = language.train_language_model(spark.read.parquet(labelled), excerpts)
    return {
        "version": model_store.save_language_model(spark, lang_model, model),
        "languages": lang_model.languages,
    }


def identify(
    spark: SparkSession,
    docs: Location,
    model: Location,
    kept: Location,
    *,
    min_score: float = 0.65,
) -> JournalEntry:
    """Keep documents whose language is confidently identified, adding lang_pred, score and bits_per_byte."""
    scored_df = language.identify_language(
        spark.read.parquet(docs), model_store.load_language_model(spark, model)
    )
    return _write(
        scored_df.filter((col("score") >= min_score) & (col("score") > 0)), kept
    )


def deduplicate(
    spark: SparkSession, docs: Location, kept: Location, *, threshold: float = 0.8
) -> JournalEntry:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    config = near_duplicates.SimilarityConfig(threshold)
    deduped_df = near_duplicates.drop_near_duplicates(spark.read.parquet(docs), config)
    return _write(deduped_df, kept) | {"miss_chance": config.miss_chance}


def decontaminate(
    spark: SparkSession,
    docs: Location,
    benchmark: Location,
    kept: Location,
    *,
    max_edit_rate: float = 0.15,
) -> JournalEntry:
    """Drop documents that contain a benchmark item (item_id, text), verbatim or lightly edited."""
    input_dfs = spark.read.parquet(docs), spark.read.parquet(benchmark)
    return _write(
        decontamination.drop_contaminated(
            *input_dfs, decontamination.LeakSearchConfig(max_edit_rate)
        ),
        kept,
    )


def scan_secrets(
    spark: SparkSession, docs: Location, findings: Location
) -> JournalEntry:
    """Report the type and position of every suspected credential, without including its value."""
    docs_df = spark.read.parquet(docs)
    secrets_df = secret_scan.find_secrets(
        docs_df, secret_scan.build_identifier_dictionary(docs_df)
    )
    return _write(secrets_df.select("doc_id", inline("spans")), findings)


def fingerprint(
    spark: SparkSession,
    docs: Location,
    prints: Location,
    *,
    width: int = fingerprints.DEFAULT_WIDTH,
) -> JournalEntry:
    """Write a fingerprint per document, which can identify the paragraphs that change in a later version."""
    fingerprint_col = fingerprints.fingerprint(
        fingerprints.paragraph_digests("text"), width
    )
    return _write(
        spark.read.parquet(docs).select("doc_id", fingerprint_col.alias("fingerprint")),
        prints,
    )


def diff(
    spark: SparkSession, old: Location, new: Location, changes: Location
) -> JournalEntry:
    """Write the digests of the paragraphs removed from and added to each document between two corpus versions."""
    changes_df = corpus_changes.diff_corpus_versions(
        spark.read.parquet(old), spark.read.parquet(new)
    )
    return _write(changes_df, changes, changed=count_if(col("likeness") < 1))


def mix(
    spark: SparkSession,
    docs: Location,
    weights: Location,
    mixed: Location,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> JournalEntry:
    """Sample a fraction of the total word count so that each source matches its target weight (source, weight)."""
    input_dfs = spark.read.parquet(docs), spark.read.parquet(weights)
    return _write(
        mixing.mix_sources(*input_dfs, share=share, max_repeats=max_repeats, seed=seed),
        mixed,
    )


def shard(
    spark: SparkSession,
    docs: Location,
    slot_map: Location,
    sharded: Location,
    shards: int,
) -> JournalEntry:
    """Save the next slot map version and write the documents partitioned by shard. Identical texts are co-located."""
    docs_df = spark.read.parquet(docs).withColumn(
        "text_bytes", sharding.record_bytes("text")
    )
    routing = {"key": "doc_id", "group": "text"}
    layout = sharding.rebalance(docs_df, slot_map, shards, size="text_bytes", **routing)
    sharded_df = sharding.assign_shards(docs_df, layout, **routing).hint(
        "rebalance", "shard"
    )
    metrics = write_table(sharded_df, sharded, ["shard"], rows=count("*"))
    return metrics | {"version": layout.version, "moved_bytes": layout.moved_bytes}


def tokenize(
    spark: SparkSession,
    docs: Location,
    store: Location,
    tokenizer_file: str,
    *,
    end_id: int = 0,
) -> JournalEntry:
    """Write token ids to a new ORC store, by document id. Special tokens in the input are encoded as plain text."""
    token_store.write_tokens(
        spark.read.parquet(docs), store, tokenizer_file, end_id, specials_as_text=True
    )
    agg_exprs = named(rows=count("*"), tokens=zeroifnull(F.sum("n_tokens")))
    return token_store.read_tokens(spark, store).agg(*agg_exprs).first().asDict()


def _write(rows: DataFrame, path: str, **metrics: Column) -> JournalEntry:
    return write_table(rows, path, rows=count("*"), **metrics)


COMMANDS = (
    archive,
    unarchive,
    train_extractor,
    extract,
    train_languages,
    identify,
    deduplicate,
    decontaminate,
    scan_secrets,
    fingerprint,
    diff,
    mix,
    shard,
    tokenize,
)
