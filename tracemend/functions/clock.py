"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any bigint."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def period_index(timestamp: Column | str, period_us: int) -> Column:
    """Return the index since the epoch of the ``period_us`` interval containing the timestamp."""
    return floor_divide(F.unix_micros(timestamp), period_us)


def period_start(index: Column, period_us: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index * period_us)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
