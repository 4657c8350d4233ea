"""Event-time operators: as-of joins, next-event lookups and sessionization.

Each operator only relates events within a fixed time tolerance. A key's timeline can therefore be
split into time buckets that are processed independently, so even a hot key with a third of all
events does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    last,
    lead,
    sequence,
    unix_micros,
    when,
)

from lakeworks.functions.integers import floor_divide
from lakeworks.functions.times import to_micros, micros_between, time_bucket

# Bucket length as a multiple of the tolerance; one event in twelve is copied to an adjacent bucket.
_BUCKET_LENGTH_FACTOR = 12


def _bucket_length(tolerance: timedelta) -> timedelta:
    return max(abs(tolerance), timedelta(seconds=1)) * _BUCKET_LENGTH_FACTOR


def _assign_time_buckets(
    events: DataFrame, time_col: str, offset: timedelta
) -> DataFrame:
    """Add the bucket id ``_stretch``, copying events that ``offset`` shifts into another bucket."""
    length = _bucket_length(offset)
    shifted_bucket = floor_divide(
        unix_micros(time_col) + to_micros(offset), to_micros(length)
    )
    return events.withColumn(
        "_stretch", explode(sequence(time_bucket(time_col, length), shifted_bucket))
    )


def as_of_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return each distinct key and time in ``left`` with the ``event_time`` of its nearest event.

    A matching event has the same key and lies between that time and that time plus ``tolerance``,
    inclusive; a negative ``tolerance`` searches backward. ``event_time`` is null if there is no
    match. Rows with a null key or time are dropped from both sides.
    """
    join_cols = [*keys, time_col]
    probes = left.select(*join_cols).dropna().distinct()
    probes = probes.withColumn(
        "_stretch", time_bucket(time_col, _bucket_length(tolerance))
    )
    event_times = (
        events.select(*join_cols)
        .dropna()
        .distinct()
        .withColumn("_event", col(time_col))
    )
    timeline = probes.unionByName(
        _assign_time_buckets(event_times, time_col, -tolerance),
        allowMissingColumns=True,
    )

    time_order = asc(time_col) if tolerance <= timedelta(0) else desc(time_col)
    window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(time_order, asc_nulls_last("_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.abs(micros_between(time_col, "_nearest")) <= to_micros(
        abs(tolerance)
    )
    return (
        timeline.withColumn("_nearest", last("_event", ignorenulls=True).over(window))
        .filter(col("_event").isNull())
        .select(*join_cols, when(within_tolerance, col("_nearest")).alias("event_time"))
    )


def with_next_value(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: timedelta,
    tie_break: str | None = None,
) -> DataFrame:
    """Add ``successor``: the ``value_col`` of the key's next event, if within ``tolerance``.

    Simultaneous events are ordered by the ``tie_break`` column, which defaults to ``value_col``.
    """
    window = Window.partitionBy(*keys, "_stretch").orderBy(
        time_col, tie_break or value_col
    )
    within_tolerance = micros_between(
        time_col, lead(time_col).over(window)
    ) <= to_micros(tolerance)
    return (
        _assign_time_buckets(events, time_col, -tolerance)
        .withColumn("successor", when(within_tolerance, lead(value_col).over(window)))
        .filter(col("_stretch") == time_bucket(time_col, _bucket_length(tolerance)))
        .drop("_stretch")
    )


def build_session_fragments(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Pre-aggregate events by key and time bucket of length ``gap``, for ``merge_sessions``.

    Events in one bucket are never more than ``gap`` apart, so they always share a session. Each key
    is reduced to at most one row per bucket, regardless of its event count.
    """
    return (
        events.groupBy(*keys, time_bucket(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_slot")
    )


def merge_sessions(
    fragments: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's session fragments or existing sessions that are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        fragments.withColumn(
            "_opens", micros_between(latest_end, "session_start") > to_micros(gap)
        )
        .withColumn("_session", count_if("_opens").over(running_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )
