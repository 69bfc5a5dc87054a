"""Detect documents that contain a benchmark item, verbatim or lightly edited.

Item-sized windows are embedded with CGK walks, which map edit distance to Hamming distance. Repeated sampling of the
embeddings generates candidate (window, item) pairs, which are verified by exact edit distance. Distances are measured
in words, ignoring case and punctuation. The benchmark is indexed in size-bounded blocks and broadcast, so documents
are never shuffled and even a passage shared by a third of them causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallylake.llm.arrays import text_udf
from tallylake.llm.passage_index import PassageIndex
from tallylake.operators.numbering import with_row_number
from tallylake.sources.scratch import materialize

MATCHES_SCHEMA = (
    "array<struct<item_id: long, start: int, end: int, edits: int, passage_words: int>>"
)

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and index settings for the benchmark leak search."""

    # Maximum edits per passage word. Items over 64 words are split into passages that are matched independently.
    max_edit_rate: float = 0.15
    # Target recall for copies with the maximum allowed edits. Verbatim copies are always found.
    recall: float = 0.98
    # Maximum bytes of benchmark text per index. Each additional block requires another pass over the documents.
    block_bytes: int = 8 << 20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add or replace ``matches``: the benchmark items (``item_id``, ``text``) found in each ``text``, with positions.

    Each text is searched in full. Null, empty and wordless texts never match, on either side. Duplicate items count
    once, and distinct items with the same text are all reported. All rows and other columns are preserved. An empty
    benchmark gives an empty array for every row.
    """
    matches_df = _search_documents(docs_df, benchmark_df, config)
    return matches_df.select(
        col("row").withField("matches", col("matches")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows for which ``find_leaks`` finds no matches, unchanged."""
    return (
        _search_documents(docs_df, benchmark_df, config)
        .where(size("matches") == 0)
        .select("row.*")
    )


def _search_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    matches_df = docs_df.select(
        struct("*").alias("row"), array().cast(MATCHES_SCHEMA).alias("matches")
    )
    for block_number, block in enumerate(
        _batch_items(items_df.dropna(subset="text").distinct(), config.block_bytes)
    ):
        # Materialize between passes so that an executor only holds one index at a time.
        matches_df = materialize(matches_df, "searched") if block_number else matches_df
        index = PassageIndex(block, config.max_edit_rate, config.recall)
        matches_df = matches_df.withColumn(
            "matches",
            concat("matches", _build_matches_column(docs_df.sparkSession, index)),
        )
    return matches_df


def _build_matches_column(spark: SparkSession, index: PassageIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    result_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_index.value.search(texts.to_pylist()), result_type)

    return text_udf(spark, search, MATCHES_SCHEMA, _CHUNK_BYTES)("row.text")


def _batch_items(
    items_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Collect items in batches whose measured size is at most ``block_bytes``. An oversized item gets its own batch."""
    count, total_bytes = items_df.agg(
        F.count("*"), F.sum(octet_length("text") + 16)
    ).first()
    if count == 1 or count and total_bytes <= block_bytes:
        yield [tuple(row) for row in items_df.collect()]
    elif count:
        num_buckets = min(total_bytes * 5 // (block_bytes * 4) + 1, count)
        numbered_df = with_row_number(items_df, [xxhash64("item_id", "text")], "number")
        for bucket in range(num_buckets):
            yield from _batch_items(
                numbered_df.where(col("number") % num_buckets == bucket).drop("number"),
                block_bytes,
            )
