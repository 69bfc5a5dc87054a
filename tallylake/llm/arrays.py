"""Vectorized NumPy and Arrow helpers for processing batches of text on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallylake.sources.shipping import ship_package

# Peak memory is a fixed multiple of the chunk size, or of the longest text if that is larger.
CHUNK_BYTES = 1 << 20
# Added to each row's text size so that chunks of very short texts are also bounded.
ROW_OVERHEAD_BYTES = 512

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that passes it chunks of whole texts and expects one value per text.

    Before ``func`` is called, nulls are replaced with empty strings and invalid UTF-8 bytes with U+FFFD.
    """
    ship_package(spark)

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, chunk_bytes)])

    return lambda text: apply_in_chunks(coalesce(make_valid_utf8(text), lit("")))


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``chunk_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
            start + 1,
        )
        yield texts[start:end]
        start = end


def iter_row_chunks(
    batch: pa.RecordBatch, text_column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a record batch, split where ``chunks`` splits its text column."""
    for texts in chunks(batch[text_column], chunk_bytes):
        yield batch[: len(texts)]
        batch = batch[len(texts) :]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes
