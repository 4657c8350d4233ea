"""Click-to-ride conversion metrics. ``actions`` is the output of ``messages.clicks_to_actions``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    to_date,
    try_divide,
    when,
)

from lakeworks.functions.times import whole_seconds_between
from lakeworks.operators.joins import LookupTable
from lakeworks.operators.timelines import as_of_join
from lakeworks.plans.clicks.messages import filter_attributable, flatten, is_yes
from lakeworks.workspace import materialize


def conversion_metrics() -> list[Column]:
    """Return aggregates for ``visits``, ``presses`` and their ratio (null with no visits)."""
    visits = count_if("is_visit")
    presses = count_if("is_press")
    return [
        visits.alias("visits"),
        presses.alias("presses"),
        try_divide(presses, visits).alias("conversion_ratio"),
    ]


def conversion_rates(actions: DataFrame, *group_cols: str) -> DataFrame:
    """Count booking page visits and Book Now presses by ``group_cols``, or overall if omitted."""
    return actions.groupBy(*group_cols).agg(*conversion_metrics())


def click_through_rates(
    messages: DataFrame, page_id: str | None = None, button_id: str | None = None
) -> DataFrame:
    """Compute the click-through rate per page and button, optionally filtered by either ID.

    ``all_presses`` counts the button's presses across all pages, including a null ``page_id``.
    """
    clicks = flatten(
        messages, ["page_id", "button_id", "is_button_click", "is_page_view"]
    )
    pressed_button = when(is_yes("is_button_click"), col("button_id")).alias(
        "button_id"
    )
    aggs = [
        count_if(is_yes("is_page_view")).alias("views"),
        count("*").alias("presses"),
    ]
    pair_counts = materialize(clicks.groupBy("page_id", pressed_button).agg(*aggs))
    visits = pair_counts.groupBy("page_id").agg(F.sum("views").alias("visits"))
    presses = pair_counts.groupBy("button_id").agg(
        F.sum("presses").alias("all_presses")
    )
    filtered = pair_counts.dropna()
    for column, filter_value in (("page_id", page_id), ("button_id", button_id)):
        if filter_value is not None:
            filtered = filtered.filter(col(column) == filter_value)
    joined = LookupTable(presses, ["button_id"]).join(
        LookupTable(visits, ["page_id"]).join(filtered)
    )
    rate = try_divide("presses", "visits").alias("click_through_rate")
    return joined.select(
        "page_id", "button_id", "visits", "presses", "all_presses", rate
    )


def daily_funnel(actions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count customers per day at each funnel step: active, visited, pressed and rode.

    Each step must occur at or after the previous step, on the same date.
    """
    customer_days = (
        filter_attributable(actions)
        .groupBy("customer_id", to_date("time").alias("activity_date"))
        .agg(
            F.min(when(col("is_visit"), col("time"))).alias("first_visit"),
            # Click timestamps have second precision, which bounds this set at 86,400 elements.
            collect_set(when(col("is_press"), col("time"))).alias("presses"),
        )
        .withColumn(
            "first_press", expr("array_min(filter(presses, at -> at >= first_visit))")
        )
    )
    last_pickups = (
        bookings.filter("customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL")
        .groupBy("customer_id", to_date("pickup_timestamp").alias("activity_date"))
        .agg(F.max("pickup_timestamp").alias("last_pickup"))
    )
    return (
        customer_days.join(last_pickups, ["customer_id", "activity_date"], "left")
        .groupBy("activity_date")
        .agg(
            count("*").alias("active"),
            count("first_visit").alias("visited"),
            count("first_press").alias("pressed"),
            count_if(col("last_pickup") >= col("first_press")).alias("rode"),
        )
    )


def attribute_rides(
    bookings: DataFrame, actions: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Attribute each ride to the customer's latest press within ``lookback`` before pickup."""
    rides = bookings.select("booking_id", "customer_id", "pickup_timestamp")
    presses = actions.filter("is_press").withColumnRenamed("time", "pickup_timestamp")
    matches = as_of_join(rides, presses, ["customer_id"], "pickup_timestamp", -lookback)
    matches = materialize(
        matches.dropna().withColumnRenamed("event_time", "press_time")
    )
    return (
        LookupTable(matches, ["customer_id", "pickup_timestamp"])
        .join(rides)
        .withColumn(
            "wait_seconds", whole_seconds_between("press_time", "pickup_timestamp")
        )
    )
