"""Detect hot keys that have too many rows for a single task.

Sampling only affects how work is partitioned. Results never depend on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from tallylake.session import get_shuffle_partitions
from tallylake.sources.scratch import materialize

# Groups with at most this many rows are never split.
MIN_SPLIT_ROWS_SETTING = "spark.tallylake.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 50_000
# Maximum number of splits per table. This bounds the sample size and the list of hot keys in a query plan.
MAX_SPLITS_SETTING = "spark.tallylake.maxPieces"
DEFAULT_MAX_SPLITS = 20_000

PREFERRED_MAX_SPLIT_ROWS = 5_000_000
SPLITS_PER_PARTITION = 4
SAMPLES_PER_SPLIT = 32
SALTS_PER_SPLIT = 8
SAMPLE_SEED = 20250101


def sample_by_piece(frame: DataFrame, row_count: int | None = None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SPLIT`` rows per split, where the split size is the target maximum group size.

    The number of splits is capped by ``MAX_SPLITS_SETTING`` regardless of the input size.
    Returns None if the whole DataFrame fits in one split. Pass ``row_count``, if known, to avoid a count.
    """
    spark = frame.sparkSession
    total_rows = frame.count() if row_count is None else row_count
    target_splits = max(
        SPLITS_PER_PARTITION * get_shuffle_partitions(spark),
        total_rows // PREFERRED_MAX_SPLIT_ROWS,
    )
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )
    max_splits = int(spark.conf.get(MAX_SPLITS_SETTING, str(DEFAULT_MAX_SPLITS)))
    rows_per_split = max(
        total_rows / min(target_splits, max_splits), min_split_rows, SAMPLES_PER_SPLIT
    )
    if total_rows <= rows_per_split:
        return None
    return frame.sample(fraction=SAMPLES_PER_SPLIT / rows_per_split, seed=SAMPLE_SEED)


def materialize_sample(frame: DataFrame) -> DataFrame:
    """Materialize ``sample_by_piece`` for reuse. The result is empty if no splitting is needed."""
    sample_df = sample_by_piece(frame)
    return frame.limit(0) if sample_df is None else materialize(sample_df, "sample")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type and length to one long. A collision only causes an unnecessary split."""
    return expr(_key_hash_sql(keys))


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return expr(
        f"{_key_hash_sql(keys)} in ({', '.join(f'{value}L' for value in sorted(set(hashes)))})"
    )


def estimate_salt_counts(
    frame: DataFrame, *key_sets: Sequence[str], row_count: int | None = None
) -> list[Column | None]:
    """Estimate the number of salt buckets for each key.

    The count scales with the key's row count, so the total number of extra groups is bounded.
    Returns one expression per set of key columns, or None for a set in which no key exceeds the split size.
    All estimates use the same sample.
    """
    sample_df = (
        sample_by_piece(frame.select(*sorted(set().union(*key_sets))), row_count)
        if key_sets
        else None
    )
    if sample_df is None:
        return [None] * len(key_sets)
    hashes_df = sample_df.select(
        posexplode(array(*map(key_hash, key_sets))).alias("key_set", "hash")
    )
    key_sizes_df = hashes_df.groupBy("key_set", "hash").agg(
        (F.count("*") / SAMPLES_PER_SPLIT).alias("pieces")
    )
    salt_count = expr(f"int({SALTS_PER_SPLIT} * pow(4, ceil(log(4, pieces))))")
    # Safe to collect: each key set yields a few rows, holding at most about one hash per split in total.
    salt_tiers = (
        key_sizes_df.filter("pieces >= 1")
        .groupBy("key_set", salt_count)
        .agg(collect_list("hash"))
        .collect()
    )

    def build_salt_count(index: int, keys: Sequence[str]) -> Column | None:
        cases = [
            when(key_hash_in(keys, hot_hashes), count)
            for key_set, count, hot_hashes in salt_tiers
            if key_set == index
        ]
        return coalesce(*cases, lit(1)) if cases else None

    return [build_salt_count(index, keys) for index, keys in enumerate(key_sets)]


def partition_salt() -> Column:
    """Return the partition ID as a salt, which can separate even identical rows.

    Unlike a random number or a row counter, it does not depend on row order within the partition,
    so a task retried after an executor loss sends every row to the same shuffle partition.
    """
    return spark_partition_id()


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"
