"""Clickstream queries that run against a directory of Parquet tables.

Queries that write data use a new temporary path in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.clicks import (
    audience,
    conversion,
    landing,
    messages,
    models,
    pages,
    streams,
)
from lakeworks.plans.clicks.messages import BOOKING_FLOW, BookingFlow
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA
from lakeworks.sources.parquet import read_table, table_path, write_parquet
from lakeworks.streaming.health import compute_partition_health
from lakeworks.streaming.sinks import TRIGGER_ONCE
from lakeworks.streaming.topics import FolderTopic
from lakeworks.workspace import make_temp_path


def _open_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "click_messages"))


def _read_actions(
    spark: SparkSession,
    data_dir: str,
    *only_about: str,
    flow: BookingFlow = BOOKING_FLOW,
) -> DataFrame:
    raw_messages = _open_topic(data_dir).read(spark)
    filtered_messages = (
        messages.prefilter_by_ids(raw_messages, *only_about)
        if only_about
        else raw_messages
    )
    return messages.messages_to_actions(filtered_messages, flow)


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings", BOOKING_SCHEMA)


def clickstream_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the click messages, flatten them into the twelve click columns and write them as CSV."""
    output_dir = make_temp_path(spark, "clickstream")
    landing.to_landed_schema(_open_topic(data_dir).read(spark)).write.json(
        f"{output_dir}/landed"
    )
    return landing.flatten_landed(spark, f"{output_dir}/landed", f"{output_dir}/clicks")


def click_payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields sent by each app version and the number of malformed payloads."""
    return messages.audit_payload_keys(_open_topic(data_dir).read(spark))


def click_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the click topic for offset gaps, empty payloads and key skew."""
    return compute_partition_health(_open_topic(data_dir).read(spark))


def conversion_per_customer(
    spark: SparkSession,
    data_dir: str,
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
) -> DataFrame:
    """Compute booking page visits, Book Now presses and conversion ratio per customer."""
    actions = _read_actions(spark, data_dir, flow=BookingFlow(page_id, button_id))
    return conversion.conversion_rates(actions, "customer_id")


def conversion_overall(
    spark: SparkSession,
    data_dir: str,
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
) -> DataFrame:
    """Compute the overall conversion ratio: Book Now presses divided by booking page visits."""
    actions = _read_actions(
        spark, data_dir, page_id, button_id, flow=BookingFlow(page_id, button_id)
    )
    return conversion.conversion_rates(actions)


def button_click_through(
    spark: SparkSession,
    data_dir: str,
    page_id: str | None = None,
    button_id: str | None = None,
) -> DataFrame:
    """Compute the click-through rate per page and button, optionally filtered by either."""
    return conversion.click_through_rates(
        _open_topic(data_dir).read(spark), page_id, button_id
    )


def booking_funnel_by_day(
    spark: SparkSession,
    data_dir: str,
    page_id: str = BookingFlow.page_id,
    button_id: str = BookingFlow.button_id,
) -> DataFrame:
    """Compute the daily customer funnel: app activity, booking page visit, Book Now press, ride."""
    actions = _read_actions(spark, data_dir, flow=BookingFlow(page_id, button_id))
    return conversion.daily_funnel(actions, _read_bookings(spark, data_dir))


def ride_press_attribution(
    spark: SparkSession, data_dir: str, button_id: str = BookingFlow.button_id
) -> DataFrame:
    """Attribute each ride to the preceding Book Now press and compute the wait until pickup."""
    presses = _read_actions(
        spark, data_dir, button_id, flow=BookingFlow(button_id=button_id)
    )
    return conversion.attribute_rides(_read_bookings(spark, data_dir), presses)


def ios_users(spark: SparkSession, data_dir: str, system: str = "iOS") -> DataFrame:
    """Count the distinct customers who use the app on the given operating system."""
    return audience.count_users_by_os(_open_topic(data_dir).read(spark), system)


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily sketches."""
    sketches = audience.daily_user_sketches(_read_actions(spark, data_dir))
    return audience.estimate_active_users(
        write_parquet(sketches, make_temp_path(spark, "daily_users"))
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine rides and app behaviour into one profile row per customer."""
    return audience.customer_profiles(
        _read_bookings(spark, data_dir), _read_actions(spark, data_dir)
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits."""
    return pages.transitions(_read_actions(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the app's pages by PageRank over the page transition graph."""
    return pages.importance(_read_actions(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time and scroll metrics per page."""
    return pages.engagement(_open_topic(data_dir).read(spark))


def conversion_by_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clicks into a table of visits, presses and conversion per hour and OS."""
    output_dir = make_temp_path(spark, "hourly_conversion")
    table = f"{output_dir}/table"
    stream = _open_topic(data_dir).from_earliest(spark)
    streams.start_hourly_conversion(
        stream, table, f"{output_dir}/checkpoint", TRIGGER_ONCE
    ).awaitTermination()
    return streams.open_hourly_conversion_table(spark, table).read()


def booking_intent_model(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict which customers will press Book Now in the week starting on ``first_date``."""
    return models.predict_booking_intent(
        _read_actions(spark, data_dir), _read_bookings(spark, data_dir), first_date
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2024, 3, 25), count: int = 5
) -> DataFrame:
    """Recommend unseen pages to each customer based on their browsing history."""
    return models.recommend_pages(_read_actions(spark, data_dir), before, count)
