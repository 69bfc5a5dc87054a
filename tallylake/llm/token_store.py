"""ORC storage for token ids, sorted by document.

ORC's run-length encoding compresses the integers, and each stripe is read by a separate task. Row group min/max
statistics and Bloom filters on ``doc_id`` let document lookups skip nearly all data.

A store is a directory with two ORC tables: ``documents``, whose files are the partitions of the token stream, and
``parts``, a small manifest of each partition's start offset. ``parts`` is written last.
"""

import os
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallylake.llm.arrays import lengths_to_offsets, iter_row_chunks
from tallylake.llm.tokenizing import encoder_of
from tallylake.operators.skew import partition_salt
from tallylake.session import get_shuffle_partitions
from tallylake.sources.shipping import ship_package
from tallylake.sources.storage import join_path
from tallylake.sources.tables import create_small_df

STORED_TOKENS_SCHEMA = (
    "doc_id long, part int, offset long, n_tokens long, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start long, documents long, tokens long"

_CHUNK_BYTES = 2 << 20


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))


def write_tokens(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each ``text`` without truncation, append ``eos_id``, and write a new store sorted by ``doc_id``.

    Null text is treated as empty and yields only ``eos_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty store. Fails if
    ``store_dir`` already contains a store.

    By default, special token strings in the text map to their token ids, as in the tokenizer library. With
    ``specials_as_text`` they are encoded as ordinary text, so documents cannot inject EOS or control tokens.
    """
    spark = docs_df.sparkSession
    ship_package(spark)
    definition_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable the tokenizer's own multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        tokens_written = 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_row_chunks(batch, "text", _CHUNK_BYTES)
        ):
            ids = encoder_of(definition_broadcast.value, specials_as_text).encode(
                chunk["text"], eos_id
            )
            lengths = pc.list_value_length(ids).cast(pa.int64())
            offsets = tokens_written + lengths_to_offsets(lengths.to_numpy())
            columns = [
                chunk["doc_id"],
                pa.repeat(partition_id, len(ids)),
                pa.array(offsets[:-1]),
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "offset", "n_tokens", "ids"]
            )
            tokens_written = offsets[-1]
        # Python workers are reused across jobs, and Arrow would otherwise retain memory freed by the encoder cache.
        pa.default_memory_pool().release_unused()

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    sort_keys = ["doc_id", xxhash64("text")]
    # Salt the range key so that heavily duplicated rows can span multiple partitions.
    salted_df = docs_df.select(
        col("doc_id").cast("long"), text, partition_salt().alias("salt")
    )
    sorted_df = salted_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys, "salt"
    ).sortWithinPartitions(*sort_keys)
    options = {
        "compression": "zstd",
        "orc.compression.zstd.level": "1",
        "orc.stripe.size": str(stripe_bytes),
        "orc.row.index.stride": str(row_index_stride),
        "orc.rows.between.memory.checks": str(row_index_stride),
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": "0.01",
    }
    sorted_df.mapInArrow(encode_partition, STORED_TOKENS_SCHEMA).write.options(
        **options
    ).orc(join_path(store_dir, "documents"))
    _build_part_manifest(
        spark.read.schema(STORED_TOKENS_SCHEMA).orc(join_path(store_dir, "documents"))
    ).write.orc(join_path(store_dir, "parts"))


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    documents_df = spark.read.schema(STORED_TOKENS_SCHEMA).orc(
        join_path(store_dir, "documents")
    )
    # The manifest has one row per write task, so it is small enough to broadcast.
    parts_df = broadcast(
        spark.read.schema(PARTS_SCHEMA).orc(join_path(store_dir, "parts"))
    )
    start = (col("part_start") + col("offset")).alias("start")
    return documents_df.join(parts_df, "part").select(
        "doc_id", start, "n_tokens", "ids"
    )


def token_ids_checksum(ids: Column | str) -> Column:
    """Return the CRC-32 of a document's token ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return checksums(ids)


def _build_part_manifest(documents_df: DataFrame) -> DataFrame:
    part_stats = sorted(
        documents_df.groupBy("part").agg(count("*"), F.sum("n_tokens")).collect()
    )
    start_offsets = lengths_to_offsets(
        [n_tokens for _, _, n_tokens in part_stats]
    ).tolist()
    rows = [
        {
            "part": part,
            "part_start": start,
            "documents": n_documents,
            "tokens": n_tokens,
        }
        for (part, n_documents, n_tokens), start in zip(part_stats, start_offsets)
    ]
    return create_small_df(documents_df.sparkSession, rows, PARTS_SCHEMA).coalesce(1)
