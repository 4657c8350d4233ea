"""CLI commands for the clickstream jobs.

``topic`` is ``kafka://host:port/name`` or a Parquet path, and ``options_file`` holds its source
options. ``every`` is the trigger interval, or ``once`` to stop when the topic is drained.
"""

from datetime import timedelta

from pyspark.sql import SparkSession

from lakeworks.plans.clicks import compaction, landing, streams
from lakeworks.plans.clicks.abandonment import AbandonedVisits, start_abandoned_visits
from lakeworks.plans.clicks.messages import BookingFlow
from lakeworks.plans.clicks.timely_abandonment import start_timely_abandonment
from lakeworks.streaming.topics import subscribe


def land(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "0 seconds",
    options_file: str | None = None,
) -> None:
    """Ingest the topic from its earliest offset into a JSON Lines directory."""
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    landing.start_landing(messages, folder, checkpoint, every).awaitTermination()


def flatten(
    spark: SparkSession, landed: str, output: str, single_file: bool = False
) -> None:
    """Flatten the landed messages into the twelve click columns, as headerless CSV."""
    landing.flatten_landed(spark, landed, output, single_file)


def compact(
    spark: SparkSession, landed: str, archive: str, file_size: str = "256m"
) -> None:
    """Compact newly landed messages into a raw archive partitioned by click date."""
    compaction.compact_landed(spark, landed, archive, file_size)


def deduplicate(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    every: str = "1 minute",
    options_file: str | None = None,
) -> None:
    """Flatten the topic directly into a table, deduplicating redelivered clicks."""
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    streams.start_deduplication(
        messages, table, quarantine, checkpoint, every
    ).awaitTermination()


def sessions(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    every: str = "10 minutes",
    button_id: str = BookingFlow.button_id,
    options_file: str | None = None,
) -> None:
    """Maintain a table of customer app sessions."""
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    flow = BookingFlow(button_id=button_id)
    streams.start_sessions(messages, table, checkpoint, every, flow).awaitTermination()


def hourly_conversion(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    every: str = "1 minute",
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
    options_file: str | None = None,
) -> None:
    """Maintain a table of visits, presses and conversion rate per hour and operating system."""
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    flow = BookingFlow(page_id, button_id)
    streams.start_hourly_conversion(
        messages, table, checkpoint, every, flow
    ).awaitTermination()


def watch_visits(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    patience_minutes: int | None = None,
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
    options_file: str | None = None,
) -> None:
    """Record booking page visits and report those with no subsequent Book Now press.

    --patience-minutes sets the allowed lateness for presses before a visit is evaluated. Without
    it, all visits stay pending until finish_visits is run.
    """
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    allowed_lateness = (
        None if patience_minutes is None else timedelta(minutes=patience_minutes)
    )
    flow = BookingFlow(page_id, button_id)
    query = start_abandoned_visits(
        messages, folder, checkpoint, every, allowed_lateness, flow
    )
    query.awaitTermination()


def finish_visits(spark: SparkSession, folder: str) -> None:
    """Evaluate all visits left pending by watch_visits, once no more clicks are expected."""
    AbandonedVisits(spark, folder).finish()


def report_abandoned(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    wait_minutes: int = 5,
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
    options_file: str | None = None,
) -> None:
    """Report each abandoned visit as soon as the allowed lateness (--wait-minutes) has elapsed."""
    messages = subscribe(spark, topic, "earliest", checkpoint, options_file)
    lateness = timedelta(minutes=wait_minutes)
    flow = BookingFlow(page_id, button_id)
    query = start_timely_abandonment(
        messages, folder, checkpoint, every, lateness, flow=flow
    )
    query.awaitTermination()
