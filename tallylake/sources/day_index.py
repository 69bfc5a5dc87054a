"""Day-to-load index for pruning the partitions of an incrementally loaded table.

The index maps each day to the first and last load containing rows for it. It is carried forward in every journal
entry, so a job only reads the latest entry, regardless of the number of loads. Rows without a date use the day None.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import collect_set, struct

DayIndex = dict[str, list[int]]


def distinct_days(day: Column) -> Column:
    """Collect the distinct days, including null. The size of this aggregate is bounded by the date range."""
    return collect_set(struct(day.alias("day")))["day"]


def add_load_to_index(
    index: DayIndex, load_id: int, days: Iterable[date | None]
) -> DayIndex:
    return index | {
        day: [index.get(day, [load_id])[0], load_id] for day in map(str, days)
    }


def find_loads_for_days(index: DayIndex, days: Iterable[date | None]) -> list[int]:
    load_ranges = (index[day] for day in map(str, days) if day in index)
    return sorted(
        {load_id for first, last in load_ranges for load_id in range(first, last + 1)}
    )
