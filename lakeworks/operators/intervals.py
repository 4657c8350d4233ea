"""Overlap detection for time intervals without an all-pairs comparison per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from lakeworks.functions.integers import floor_divide
from lakeworks.functions.times import MICROS_PER_SECOND
from lakeworks.operators.sequences import KeyedSequences
from lakeworks.session import get_shuffle_partitions
from lakeworks.workspace import materialize

_BUCKET_WIDTH_FACTOR = 16
_BUCKETS_PER_INTERVAL = 4
_UNSALTED_WIDTH = 86_400 * MICROS_PER_SECOND


def overlapping_pairs(
    df: DataFrame, keys: Sequence[str], name_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return ``keys``, ``name_a`` < ``name_b`` and their longest overlap, ``overlap_micros``.

    Adjacent intervals do not overlap. Empty intervals and those with null fields are ignored.

    When two intervals overlap, one starts inside the other. Each interval is therefore exploded
    into the few time buckets it covers, at a bucket width suited to its length, and each start time
    is joined to its bucket at every width in use. The cost scales with the number of overlaps, even
    if some intervals last years.
    """
    intervals_df = df.select(
        *keys,
        col(name_col).alias("name"),
        unix_micros(start_col).alias("start"),
        unix_micros(end_col).alias("end"),
    )
    intervals_df = intervals_df.dropna().filter(col("end") > col("start")).distinct()
    intervals_df = materialize(
        intervals_df.withColumn("width", _bucket_width(col("end") - col("start")))
    )
    widths = [row.width for row in intervals_df.select("width").distinct().collect()]

    def to_bucket(time_col: str) -> Column:
        return floor_divide(col(time_col), col("width"))

    # Salt multi-day buckets, since a single one could hold most of a hot key's start times.
    max_salts = lit(get_shuffle_partitions(df.sparkSession))
    num_salts = least(ceil(col("width") / _UNSALTED_WIDTH), max_salts)
    buckets_df = intervals_df.withColumn(
        "slot", explode(sequence(to_bucket("start"), to_bucket("end")))
    )
    buckets_df = buckets_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    starts_df = (
        intervals_df.withColumn("width", explode(lit(widths).cast("array<bigint>")))
        .withColumns(
            {
                "slot": to_bucket("start"),
                "salt": pmod(xxhash64("start", "name"), num_salts),
            }
        )
        .withColumnsRenamed(
            {"name": "later_name", "start": "later_start", "end": "later_end"}
        )
    )
    return (
        buckets_df.join(starts_df, [*keys, "width", "slot", "salt"])
        .filter("start <= later_start AND later_start < end AND name != later_name")
        .groupBy(
            *keys,
            least("name", "later_name").alias("name_a"),
            greatest("name", "later_name").alias("name_b"),
        )
        .agg(
            F.max(least("end", "later_end") - col("later_start")).alias(
                "overlap_micros"
            )
        )
    )


def _bucket_width(duration: Column) -> Column:
    """Return the smallest width of 1, 16, 256, ... seconds at which four buckets span ``duration``.

    Both ``duration`` and the result are in microseconds.
    """
    min_seconds = duration / (_BUCKETS_PER_INTERVAL * MICROS_PER_SECOND)
    exponent = greatest(ceil(log(float(_BUCKET_WIDTH_FACTOR), min_seconds)), lit(0))
    return F.pow(lit(_BUCKET_WIDTH_FACTOR), exponent).cast("bigint") * MICROS_PER_SECOND


def daily_concurrency(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return each ``date``'s count of active ``intervals``, ``peak`` concurrency and ``peak_time``.

    Intervals are end-exclusive, and empty ones are ignored. A running sum over all start and end
    events, computed in slices, gives the concurrency between consecutive timestamps.
    """
    events_df = (
        df.filter(col(end_col) > col(start_col))
        .selectExpr(f"stack(2, `{start_col}`, 1, `{end_col}`, -1) AS (time, step)")
        .groupBy("time")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("begun"))
    )
    timeline = KeyedSequences([], "time")
    concurrency_df = timeline.running_sum(
        timeline.split(events_df), "open", col("step")
    )
    concurrency_df = timeline.lead(
        materialize(concurrency_df), "until", col("time")
    ).filter("open > 0")
    dates = expr("explode(sequence(date(time), date(until - INTERVAL 1 MICROSECOND)))")
    clipped_start = greatest("time", col("date").cast("timestamp"))
    return (
        concurrency_df.withColumn("date", dates)
        .groupBy("date")
        .agg(
            expr("sum(if(time <= timestamp(date), open, begun))").alias("intervals"),
            F.max("open").alias("peak"),
            min_by(clipped_start, struct(-col("open"), clipped_start)).alias(
                "peak_time"
            ),
        )
    )
