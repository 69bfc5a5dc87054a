"""Many-to-one lookup joins, such as from a fact table to its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence
from pyspark.sql.types import IntegralType

from tallylake.operators.skew import estimate_salt_counts, partition_salt
from tallylake.session import get_broadcast_threshold, estimate_size_bytes
from tallylake.sources.scratch import materialize_with_count

# Tables up to this size are broadcast even when Spark's automatic broadcast joins are disabled.
TINY_TABLE_BYTES_SETTING = "spark.tallylake.tinyTableBytes"
DEFAULT_TINY_TABLE_BYTES = 8192
# An integer-only table is broadcast if it holds at most this many values (rows times columns).
BROADCAST_MAX_VALUES_SETTING = "spark.tallylake.broadcastNumbers"
DEFAULT_BROADCAST_MAX_VALUES = 3_000_000

_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    how: str = "left",
    outline: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to each lookup table on the column it is keyed by, which must have the same type on both sides.

    A table is broadcast if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, or if
    ``broadcast_if_small`` has added a hint. Otherwise both sides are shuffled, hot keys are salted across many
    tasks, and the matching lookup row is replicated to each. Hot keys are sampled once for all tables, from
    ``rows`` or from a cheaper projection passed as ``outline``. Passing ``row_count`` avoids an initial count.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``; for the last two a lookup table may have duplicate keys.
    For a null-safe join on several columns, use a struct as the join key.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    shuffle_keys = {
        key: [key]
        for key, lookup_df in lookup_tables.items()
        if not fits_broadcast(lookup_df)
    }
    sample_source_df = rows if outline is None else outline
    salt_counts = dict(
        zip(
            shuffle_keys,
            estimate_salt_counts(
                sample_source_df, *shuffle_keys.values(), row_count=row_count
            ),
        )
    )
    joined_df = rows
    for key, lookup_df in lookup_tables.items():
        if key in shuffle_keys:
            unique_df = (
                lookup_df.select(key).distinct()
                if how in ("semi", "anti")
                else lookup_df
            )
            joined_df = salted_join(joined_df, unique_df, [key], salt_counts[key], how)
        else:
            joined_df = joined_df.join(broadcast(lookup_df), key, how)
    return joined_df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` has a join hint or is small enough to broadcast.

    Spark does not assume that filters or joins shrink a table, so its size estimate errs on the large side.
    """
    spark = df.sparkSession
    tiny_table_bytes = int(
        spark.conf.get(TINY_TABLE_BYTES_SETTING, str(DEFAULT_TINY_TABLE_BYTES))
    )
    has_hint = df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
    return has_hint or estimate_size_bytes(df) <= max(
        get_broadcast_threshold(spark), tiny_table_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize an integer-only table, such as a set of ids, and add a broadcast hint if it is small enough.

    Its rows are fixed-width, so the row count determines its size. Broadcasting avoids shuffling the wide rows
    on the other side of the join. Above the limit, Spark shuffles both sides.
    """
    if not all(isinstance(field.dataType, IntegralType) for field in df.schema):
        raise TypeError(f"a row count does not bound the size of {df.dtypes}")
    max_values = int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_VALUES_SETTING, str(DEFAULT_BROADCAST_MAX_VALUES)
        )
    )
    materialized_df, row_count = materialize_with_count(df, "side")
    return (
        broadcast(materialized_df)
        if row_count * len(df.columns) <= max_values
        else materialized_df
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_count: Column | None,
    how: str,
) -> DataFrame:
    """Run the shuffle join of ``lookup_join``, given the caller's own ``estimate_salt_counts`` for some of the keys."""
    if salt_count is None:
        return rows.join(lookup_df, list(keys), how)
    left_key_types, right_key_types = (
        df.select(*keys).dtypes for df in (rows, lookup_df)
    )
    if left_key_types != right_key_types:
        raise TypeError(
            f"the rows have the keys {left_key_types}, but the table has {right_key_types}"
        )
    salted_df = rows.withColumn(_SALT_COLUMN, partition_salt() % salt_count)
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
