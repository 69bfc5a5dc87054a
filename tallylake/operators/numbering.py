"""Gapless row numbers in sorted order, without moving all rows to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallylake.functions.columns import ColumnOrName
from tallylake.operators.skew import partition_salt
from tallylake.sources.scratch import materialize

_SALT = "_salt"
_BLOCK = "_block"
_SERIAL = "_serial"


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, first: int = 1
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``first`` in ``order_by`` order. Ties get consecutive numbers.

    Rows are range-partitioned, sorted and numbered within each partition. They are then materialized, because
    Spark resamples the range boundaries on every evaluation. Each partition is offset by the row count of the
    preceding ones. If ``order_by`` is empty, rows are numbered in their current partitions without a shuffle.
    """
    if order_by:
        partitioned_df = df.withColumn(_SALT, partition_salt()).repartitionByRange(
            *order_by, _SALT
        )
        df = partitioned_df.drop(_SALT).sortWithinPartitions(*order_by)
    id_cols = {_BLOCK: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
    numbered_df = materialize(df.withColumns(id_cols), "numbered")
    offsets = from_json(
        lit(json.dumps(_compute_block_offsets(numbered_df, first))), "array<bigint>"
    )
    return numbered_df.withColumn(output_col, col(_SERIAL) + get(offsets, _BLOCK)).drop(
        _BLOCK, _SERIAL
    )


def _compute_block_offsets(numbered_df: DataFrame, first: int) -> list[int]:
    """Return the offset to add to each partition's ids. Collects one row per shuffle partition to the driver."""
    partition_stats = sorted(
        numbered_df.groupBy(_BLOCK).agg(F.min(_SERIAL), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = first - min_id
        first += row_count
    return offsets
