"""Validation of stored tables against their declared schemas."""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallylake.profiling.columns import profile_table

logger = logging.getLogger(__name__)


class SchemaDifference(NamedTuple):
    """A column mismatch. ``stored`` is None for a missing column; ``declared`` is None for an extra one."""

    column: str
    declared: str | None
    stored: str | None

    def __str__(self) -> str:
        if self.stored is None:
            return f"column {self.column} is missing"
        if self.declared is None:
            return f"column {self.column} is not declared"
        return f"column {self.column} is {self.stored} instead of {self.declared}"


def find_schema_differences(
    df: DataFrame, schema: StructType
) -> list[SchemaDifference]:
    """Return the missing columns, extra columns and type mismatches relative to ``schema``."""
    declared = {field.name: field.dataType.simpleString() for field in schema}
    stored = dict(df.dtypes)
    candidates = (
        SchemaDifference(name, declared.get(name), stored.get(name))
        for name in declared | stored
    )
    return [diff for diff in candidates if diff.declared != diff.stored]


def validate_table_schemas(
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, StructType],
    strict: bool = False,
) -> DataFrame:
    """Validate each table's schema and return the stored type and non-null count of every column.

    Differences from the declared schemas are logged as warnings, or raise ``ValueError`` if ``strict`` is set.
    """
    messages = [
        f"{name}: {diff}"
        for name in tables
        for diff in find_schema_differences(tables[name], schemas[name])
    ]
    if messages and strict:
        raise ValueError("; ".join(messages))
    for message in messages:
        logger.warning(message)
    profiles = [
        profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
