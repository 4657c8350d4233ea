"""Report abandoned visits by a deadline, while the customer can still be re-engaged.

The watermark follows broker time rather than device time. Only about 15 minutes of state is kept,
whereas ``abandonment`` retains every event so that no late press is lost.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.times import time_bucket
from lakeworks.plans.clicks.messages import (
    BOOKING_FLOW,
    BookingFlow,
    messages_to_actions,
)
from lakeworks.sources.parquet import read_parquet
from lakeworks.streaming import sinks
from lakeworks.streaming.state import BatchState
from lakeworks.workspace import materialize

_EVENT_COLUMNS = ("customer_id", "time", "is_visit", "is_press")
_STATE_SCHEMA = """customer_id bigint, time timestamp, is_visit boolean, is_press boolean,
    msg_time timestamp"""
_TIME_BUCKET_SIZE = timedelta(hours=1)


def start_timely_abandonment(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    every: str,
    wait: timedelta = timedelta(minutes=5),
    within: timedelta = timedelta(minutes=10),
    flow: BookingFlow = BOOKING_FLOW,
) -> StreamingQuery:
    """Write visits with no press in the ``within`` window, after a grace period of ``wait``.

    A visit's deadline is ``time + within + wait``. Messages that reach the broker after it are
    ignored for that visit: a late visit is dropped, and a late press does not retract a report.
    """
    deadline = col("time") + within + wait
    is_relevant = expr("(is_visit OR is_press) AND customer_id IS NOT NULL")
    is_relevant &= col("msg_time") <= deadline

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(
            batch.sparkSession, f"{checkpoint}/signals", _STATE_SCHEMA, batch_id
        )
        # Irrelevant messages only advance the watermark, so collapse them into one null-key group.
        group_cols = [
            when(is_relevant, col(name)).alias(name) for name in _EVENT_COLUMNS
        ]
        arrival_aggs = [
            F.min("msg_time").alias("msg_time"),
            F.max("msg_time").alias("latest"),
        ]
        events = materialize(
            batch.union(state.rows).groupBy(*group_cols).agg(*arrival_aggs)
        )
        latest_arrival = unix_micros(F.max("latest"))
        [watermark] = events.agg(greatest(latest_arrival, lit(state.clock))).first()

        expired = events.filter(
            unix_micros(deadline).between(state.clock, watermark - 1)
        )
        abandoned = _find_abandoned_visits(
            expired.filter("is_visit"), events.filter("is_press"), within, wait
        )
        output_cols = [
            "customer_id",
            col("time").alias("visit_time"),
            deadline.alias("deadline"),
        ]
        sinks.write_batch(abandoned.select(*output_cols), batch_id, folder)
        state.hand_on(events.filter(unix_micros(deadline) >= watermark), watermark)

    actions = messages_to_actions(messages, flow, keep=["msg_time"]).select(
        *_EVENT_COLUMNS, "msg_time"
    )
    sinks.bind_output_to_checkpoint(messages.sparkSession, folder, checkpoint)
    return sinks.start_foreach_batch(actions, process_batch, checkpoint, every)


def read_timely_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reported visits; ``delivery`` is the 1-based number of the batch that wrote each."""
    schema = (
        "customer_id bigint, visit_time timestamp, deadline timestamp, batch_id int"
    )
    reported = read_parquet(spark, folder, schema)
    return reported.withColumn("delivery", col("batch_id") + 1).drop("batch_id")


def _find_abandoned_visits(
    visits: DataFrame, presses: DataFrame, within: timedelta, wait: timedelta
) -> DataFrame:
    """Return the distinct visits with no matching press in time.

    A press matches the visits in an interval that ends at its event time. Intervals are short, so
    the window is also partitioned by time bucket to limit skew from very active customers.
    """
    interval_start = greatest(col("time") - within, col("msg_time") - within - wait)
    buckets = explode(
        sequence(
            time_bucket("time", _TIME_BUCKET_SIZE),
            time_bucket("until", _TIME_BUCKET_SIZE),
        )
    )
    press_intervals = presses.select(
        "customer_id", interval_start.alias("time"), col("time").alias("until")
    )
    bucketed_visits = visits.select(
        "customer_id", "time", time_bucket("time", _TIME_BUCKET_SIZE).alias("stretch")
    )
    press_intervals = press_intervals.withColumn("stretch", buckets)
    timeline = bucketed_visits.distinct().unionByName(
        press_intervals, allowMissingColumns=True
    )
    running_window = Window.partitionBy("customer_id", "stretch").orderBy("time")
    flagged = timeline.withColumn(
        "answered", F.max("until").over(running_window) >= col("time")
    )
    return flagged.filter("until IS NULL AND answered IS NOT TRUE")
