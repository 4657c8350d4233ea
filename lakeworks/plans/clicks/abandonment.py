"""Detect booking page visits with no subsequent Book Now press, for customer re-engagement."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.merge import insert_new
from lakeworks.operators.timelines import as_of_join
from lakeworks.plans.clicks.messages import (
    BOOKING_FLOW,
    BookingFlow,
    filter_attributable,
    prefilter_by_ids,
    messages_to_actions,
)
from lakeworks.sources.folders import Folder
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import start_foreach_batch
from lakeworks.workspace import materialize

_WATERMARK_KEY = "_decided_until"


class AbandonedVisits:
    """Tracks visits that are not followed by a press from the same customer ``within`` a timeout.

    Visits and presses are stored on arrival, and evaluation is deferred to allow for late events.
    Results are final: each abandoned visit is written exactly once and never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(minutes=10),
    ) -> None:
        event_ddl = (
            "customer_id bigint, time timestamp, is_visit boolean, is_press boolean"
        )
        visit_ddl = "customer_id bigint, visit_time timestamp"
        self._signals = PartitionedTable(
            spark, f"{folder}/signals", event_ddl, "time", "day"
        )
        self._abandoned = PartitionedTable(
            spark, f"{folder}/abandoned", visit_ddl, "visit_time", "day"
        )
        self._notes = Folder(spark, folder)
        self._within = within

    def read(self) -> DataFrame:
        """Return the abandoned visits detected so far."""
        return self._abandoned.read()

    def record(self, actions: DataFrame, patience: timedelta | None) -> None:
        """Store a batch of actions and evaluate the visits that the watermark has passed.

        ``patience`` is the allowed lateness, measured in event time. A visit that arrives behind
        the watermark is evaluated immediately. If ``patience`` is None, all visits stay pending
        until ``finish``, so no press is ever too late.
        """
        visits_and_presses = filter_attributable(actions).filter("is_visit OR is_press")
        events = materialize(
            visits_and_presses.select(*self._signals.columns).distinct()
        )
        self._signals.append(events)
        if patience is not None and (time_range := _event_time_range(events)):
            earliest, latest = time_range
            self._advance(earliest, latest - patience - self._within)

    def finish(self) -> None:
        """Evaluate all recorded visits once the input has ended."""
        self._decide(self._signals.read(), lit(True))

    def _advance(self, start: datetime, end: datetime) -> None:
        """Evaluate a time range, extended to the previous watermark, and save the new watermark."""
        if saved_state := self._notes.read_note(_WATERMARK_KEY):
            watermark = datetime.fromisoformat(saved_state[0])
            start = min(start, watermark)
            end = max(end, watermark)
        self._decide(
            self._signals.read_from(start.date()), col("time").between(start, end)
        )
        self._notes.write_note(_WATERMARK_KEY, [end.isoformat()])

    def _decide(self, events: DataFrame, is_due: Column) -> None:
        visits = events.filter(col("is_visit") & is_due)
        presses = events.filter("is_press")
        joined = as_of_join(visits, presses, ["customer_id"], "time", self._within)
        unmatched = joined.filter("event_time IS NULL").withColumnRenamed(
            "time", "visit_time"
        )
        insert_new(self._abandoned, unmatched, self._abandoned.columns)


def _event_time_range(events: DataFrame) -> list[datetime]:
    """Return the minimum and maximum event time, or an empty list if there are none.

    Future timestamps are ignored so that clock skew on one device cannot advance the watermark
    prematurely for all customers.
    """
    epoch_seconds = unix_seconds("time")
    bounds = (
        events.filter("time <= now()")
        .agg(F.min(epoch_seconds), F.max(epoch_seconds))
        .first()
    )
    return [datetime.fromtimestamp(bound, UTC) for bound in bounds if bound is not None]


def start_abandoned_visits(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    every: str,
    patience: timedelta | None = None,
    flow: BookingFlow = BOOKING_FLOW,
) -> StreamingQuery:
    """Start a streaming query that records each batch to the ``AbandonedVisits`` in ``folder``."""
    actions = messages_to_actions(
        prefilter_by_ids(messages, flow.page_id, flow.button_id), flow
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        AbandonedVisits(batch.sparkSession, folder).record(batch, patience)

    return start_foreach_batch(actions, process_batch, checkpoint, every)
