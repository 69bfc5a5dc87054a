"""Skew-aware running aggregates over the ordered rows of each key, including keys too large for one task.

A regular window sends all rows of a key to one task. Here the rows of a hot key are divided into ordered
ranges at sampled split points. Each range is its own window partition, and a small broadcast table supplies
the carry-over totals from the other ranges. The rows are still shuffled only once, and without hot keys the
plan is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.operators.skew import (
    SAMPLES_PER_SPLIT,
    key_hash_in,
    key_hash,
    partition_salt,
    sample_by_piece,
)

_POINT = "_point"
_PIECE = "_piece"
_SALT = "_salt"
_PLACE = "_place"
_CARRIED = "_carried"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a key that strictly precede, or strictly follow, the current row.

    The result is null if none of those rows has a non-null value.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def min_after(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_expiry_rows(rows: DataFrame, time_col: str, duration: int) -> DataFrame:
    """Emit each row twice for ``rolling_sum``: with its time as ``position``, and as ``expired`` ``duration`` later.

    A sliding window would re-aggregate its whole frame for every row. Instead, each value is added to a
    running sum and subtracted again when it expires.
    """
    exploded_df = rows.withColumn("expired", explode(lit([False, True])))
    return exploded_df.withColumn(
        "position", col(time_col) + when(col("expired"), duration).otherwise(0)
    )


def rolling_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the rows at most ``duration`` earlier. Expects ``with_expiry_rows`` output, ordered by ``position``."""
    value = as_column(value)
    return sum_before(when(col("expired"), -value).otherwise(value))


@dataclass(frozen=True)
class _SplitPoints:
    """Range boundaries for hot keys, as a sorted array of (key hash, order) structs."""

    points: Column
    count: int
    is_hot: Column


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    If ``order`` is a single non-null integer column, ties are allowed and tied rows are excluded from each other's
    frames. Any other ordering must be unique within a key. Without ``keys`` the window spans the whole table.

    Split points are sampled once from ``outline``. It needs only the key and order columns, distributed roughly
    like the rows to be aggregated, so it can be a much cheaper DataFrame. Several windows over one table can
    share a sample from ``materialize_sample`` by passing it as ``outline`` with ``is_sample`` set.
    """

    def __init__(
        self,
        outline: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_sample: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._may_tie = len(order) == 1 and isinstance(
            outline.schema[order[0]].dataType, IntegralType
        )
        sample_df = (
            outline
            if is_sample
            else sample_by_piece(outline.select(*self._keys, *self._order))
        )
        self._cuts = None if sample_df is None else self._cuts_in(sample_df)

    def accumulate(
        self,
        rows: DataFrame,
        outline: DataFrame | None = None,
        **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per aggregate to ``rows``.

        Computing the range totals requires a second scan of the hot keys' rows. If given, ``outline`` is scanned
        instead. It must hold the same rows, but can omit expensive columns that no aggregate needs.
        """
        if self._cuts is None:
            return rows.withColumns(self._within(self._keys, aggregates))
        # Rows exactly on a split point are all tied and do not depend on each other, so they are safe to salt.
        salt = when(col(_PIECE) % 2 == 1, partition_salt())
        partial_df = self._with_piece(rows).withColumn(_SALT, salt)
        partial_df = partial_df.withColumns(
            self._within([*self._keys, _PIECE, _SALT], aggregates)
        )
        carry_df = self._carried(rows if outline is None else outline, aggregates)
        combined_cols = {
            name: agg.combine(col(name), col(_CARRIED)[name])
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: at most three carry-over rows per split point, and at most one split point per range.
        joined_df = partial_df.join(
            broadcast(carry_df), self._place() == col(_PLACE), "left"
        )
        return joined_df.withColumns(combined_cols).drop(
            _PIECE, _SALT, _PLACE, _CARRIED
        )

    def _within(
        self, partition_cols: list[str], aggregates: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        windows = {
            ahead: _preceding_window(partition_cols, self._order, ahead, self._may_tie)
            for ahead in (False, True)
        }
        return {
            name: agg.aggregate(agg.value).over(windows[agg.looks_ahead])
            for name, agg in aggregates.items()
        }

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each range of a hot key, compute the aggregates over the preceding (or following) ranges."""
        by_range = self._with_piece(rows.filter(self._cuts.is_hot)).groupBy(
            *self._keys, _PIECE
        )
        totals_df = by_range.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = [
            agg.aggregate(name)
            .over(_preceding_window(self._keys, [_PIECE], agg.looks_ahead))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return totals_df.select(
            self._place().alias(_PLACE), struct(*carry_cols).alias(_CARRIED)
        )

    def _with_piece(self, rows: DataFrame) -> DataFrame:
        """Assign range ids by binary search: even between split points, odd exactly on one, null for non-hot keys."""
        split_points = self._cuts.points
        point = col(_POINT)
        strides = array(
            *(lit(1 << bit) for bit in reversed(range(self._cuts.count.bit_length())))
        )
        range_id = F.aggregate(
            strides,
            lit(0),
            lambda index, stride: when(
                get(split_points, index + stride - 1) < point, index + stride
            ).otherwise(index),
            lambda index: 2 * index
            + get(split_points, index).eqNullSafe(point).cast("int"),
        )
        with_point_df = rows.withColumn(_POINT, when(self._cuts.is_hot, self._point()))
        return with_point_df.withColumn(_PIECE, when(point.isNotNull(), range_id)).drop(
            _POINT
        )

    def _cuts_in(self, sample_df: DataFrame) -> _SplitPoints | None:
        points_df = sample_df.select(self._point().alias(_POINT))
        hash_col = col(_POINT)["_hash"]
        row_number = F.row_number().over(Window.partitionBy(hash_col).orderBy(_POINT))
        splits_df = points_df.withColumn("nth", row_number).filter(
            col("nth") % SAMPLES_PER_SPLIT == 0
        )
        # At most one split point per range. Inlining them as a literal keeps them identical across tasks and retries.
        splits_json, hashes = splits_df.agg(
            to_json(collect_set(_POINT), _MICROSECOND_TIMESTAMP_OPTIONS),
            collect_list(hash_col),
        ).first()
        if not hashes:
            return None
        split_points = sort_array(
            from_json(lit(splits_json), ArrayType(points_df.schema[_POINT].dataType))
        )
        return _SplitPoints(split_points, len(hashes), key_hash_in(self._keys, hashes))

    def _point(self) -> Column:
        return struct(key_hash(self._keys).alias("_hash"), *self._order)

    def _place(self) -> Column:
        return when(col(_PIECE).isNotNull(), struct(*self._keys, _PIECE))


def _preceding_window(
    partition_cols: list[str],
    order: list[str],
    looks_ahead: bool,
    allow_ties: bool = False,
) -> WindowSpec:
    """Build a window over all strictly preceding rows. ``looks_ahead`` reverses the sort, so the frame only grows."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *(desc(name) if looks_ahead else asc(name) for name in order)
    )
    if allow_ties:
        return window.rangeBetween(Window.unboundedPreceding, -1)
    return window.rowsBetween(Window.unboundedPreceding, -1)
