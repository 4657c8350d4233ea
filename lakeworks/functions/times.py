"""Date, time and duration expressions. Dates use the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    map_from_arrays,
    sequence,
    substring,
    to_date,
    trunc,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    when,
)

from lakeworks.functions.integers import floor_divide

MICROS_PER_SECOND = 1_000_000

# Three-letter English month abbreviations.
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def hour_from_parts(
    year: Column, month_name: Column, day: Column, hour: Column
) -> Column:
    """Build the timestamp at the start of an hour, or null if any part is missing or invalid.

    The month name is matched case-insensitively on its first three letters.
    """
    month_numbers = map_from_arrays(lit(MONTHS), sequence(lit(1), lit(12)))
    month = try_element_at(month_numbers, lower(substring(month_name, 1, 3)))
    hour_start = try_make_timestamp(year, month, day, hour, lit(0), lit(0))
    return when(year.between(1, 9999) & hour.between(0, 23), hour_start)


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first date of its ``day``, ``week`` (Monday) or ``month``."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"Unknown period {period!r}")
    date = to_date(timestamp)
    return date if period == "day" else trunc(date, period)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of a timestamp's bucket, counting fixed intervals from the Unix epoch."""
    return floor_divide(unix_micros(timestamp), to_micros(interval))
