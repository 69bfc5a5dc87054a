"""Time arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions use interval arithmetic only.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, unix_micros

from tallylake.functions.columns import ColumnOrName, as_column

# The source data encodes time as hourly steps since this timestamp.
STEP_ORIGIN = datetime(2025, 1, 1)
UNIX_EPOCH = datetime(1970, 1, 1)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(num_hours: Column | float) -> Column:
    """Return an interval of ``num_hours`` hours, rounded to the nearest microsecond."""
    return expr("INTERVAL '1' HOUR") * num_hours


def step_to_timestamp(step: ColumnOrName, origin: datetime = STEP_ORIGIN) -> Column:
    """Convert a numeric step (hours since ``origin``) to a timestamp."""
    return timestamp_ntz_literal(origin) + hours(as_column(step))


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + hours(hour(timestamp))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(UNIX_EPOCH)).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("long")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_ntz_literal(UNIX_EPOCH) + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)


def is_within_day_after(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return true if ``later`` is 0 to 24 hours after ``earlier``, inclusive."""
    earlier = as_column(earlier)
    return as_column(later).between(earlier, earlier + hours(24))
