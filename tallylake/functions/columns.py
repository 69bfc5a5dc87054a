"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator for ``select`` that expands each input row into one row per mapping in a single scan."""
    return inline(array(*(struct(*named(**row)) for row in rows)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark does not inline it into every filter on it."""
    return explode(array(expr))
