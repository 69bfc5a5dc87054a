"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late its duplicates arrive. Only the keys are kept in state."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch of a task.

    Spark's streaming deduplication has no map-side step before the shuffle, so a burst of redeliveries
    would otherwise all go to the single task that owns the key.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
