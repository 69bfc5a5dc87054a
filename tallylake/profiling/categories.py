"""Label encoding for string columns: integer codes assigned in the sorted order of the distinct values."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.functions.text import is_non_empty
from tallylake.operators.lookup import lookup_join
from tallylake.operators.numbering import with_row_number
from tallylake.session import run_concurrently
from tallylake.sources.storage import join_path
from tallylake.sources.tables import store

MISSING_CODE = -1


def write_dictionaries(
    rows: DataFrame, columns: Sequence[str], folder: str
) -> dict[str, DataFrame]:
    """Write each column's ``value`` to zero-based ``code`` mapping to ``<folder>/<column>``, and return the mappings."""

    def write_dictionary(column: str) -> DataFrame:
        values = (
            rows.filter(is_non_empty(column))
            .select(col(column).alias("value"))
            .distinct()
        )
        return store(
            with_row_number(values, ["value"], "code", first=0),
            join_path(folder, column),
        )

    return dict(
        zip(
            columns,
            run_concurrently(
                rows.sparkSession,
                *(partial(write_dictionary, column) for column in columns),
            ),
        )
    )


def encode(rows: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``<column>_code`` for each dictionary. Null, empty and unseen values are encoded as -1."""
    lookups = {
        name: codes.select("value", "code").toDF(name, f"{name}_code")
        for name, codes in dictionaries.items()
    }
    return lookup_join(rows, lookups).fillna(
        MISSING_CODE, subset=[f"{name}_code" for name in dictionaries]
    )
