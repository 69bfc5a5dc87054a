"""Hash-based surrogate keys that fact tables can derive from the natural key without a dimension join.

The surrogate key is the hash of the natural key. A few collisions are expected among billions of values, so all but
the first value for each hash get an overflow id above the hash range. Only those few ids need a lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallylake.operators.lookup import lookup_join


@dataclass(frozen=True)
class HashIdMapper:
    """Maps natural keys in the column ``text`` to surrogate keys in the column ``key``. Hashes are ``bits`` bits wide."""

    text: str
    key: str
    bits: int = 62

    def dimension(self, natural_keys_df: DataFrame) -> DataFrame:
        """Add a unique id to already distinct natural keys. Overflow ids are stable only once the result is written."""
        hashed_df = natural_keys_df.withColumn(self.key, self._hash(self.text))
        is_first = (
            row_number().over(Window.partitionBy(self.key).orderBy(self.text)) == 1
        )
        overflow_id = monotonically_increasing_id() + (1 << self.bits)
        return hashed_df.withColumn(
            self.key, when(is_first, col(self.key)).otherwise(overflow_id)
        )

    def is_spare(self) -> Column:
        return col(self.key) >= 1 << self.bits

    def assign(
        self,
        rows: DataFrame,
        text_col: str,
        key_col: str,
        overflow_df: DataFrame | None,
    ) -> DataFrame:
        """Add the surrogate key for ``text_col`` as ``key_col``, given the dimension rows that have overflow ids."""
        if overflow_df is None:
            return rows.withColumn(key_col, self._hash(text_col))
        joined_df = lookup_join(
            rows,
            {text_col: overflow_df.select(self.text, self.key).toDF(text_col, key_col)},
        )
        return joined_df.withColumn(key_col, coalesce(key_col, self._hash(text_col)))

    def _hash(self, column: str) -> Column:
        return shiftrightunsigned(xxhash64(column), 64 - self.bits)
