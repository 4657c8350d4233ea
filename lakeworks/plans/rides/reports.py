"""Booking reports: counts, amounts and trends.

Rows are not deduplicated, and amounts are never converted between currencies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    explode,
    lead,
    lit,
    lower,
    percentile_approx,
    sequence,
)

from lakeworks.functions.money import mean_of
from lakeworks.operators.ranking import top_n
from lakeworks.plans.rides.bookings import trip_period

_FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def total_bookings() -> Column:
    """Return an aggregate expression that counts rows with a non-null booking id."""
    return count("booking_id").alias("total_bookings")


def total_tips() -> Column:
    """Return an aggregate expression for the exact sum of tips, or null if there are none."""
    return F.sum("tip_amount").alias("total_tips")


def count_bookings_per_period(bookings: DataFrame, period: str) -> DataFrame:
    """Count the bookings per ``day``, ``week`` or ``month``; undated rows get a null period."""
    return bookings.groupBy(trip_period(period)).agg(total_bookings())


def count_bookings_per_os(bookings: DataFrame) -> DataFrame:
    """Count the bookings per customer phone operating system, normalized to lower case."""
    return bookings.groupBy(lower("customer_phone_os_version").alias("os")).agg(
        total_bookings()
    )


def count_trips_by_colour(bookings: DataFrame, colour: str) -> DataFrame:
    """Count the trips made in cabs of the given colour (case-insensitive)."""
    matching = bookings.filter(lower("cab_color") == lower(lit(colour)))
    return matching.agg(count("*").alias("trips"))


def sum_tips_per_day(bookings: DataFrame) -> DataFrame:
    """Sum the tips per pickup date."""
    return bookings.groupBy(trip_period("day")).agg(total_tips())


def count_low_ratings_per_month(bookings: DataFrame, threshold: int = 2) -> DataFrame:
    """Count the rides per month that the customer rated below ``threshold``."""
    low_rated = bookings.filter(col("rating_by_customer") < threshold)
    return low_rated.groupBy(trip_period("month")).agg(count("*").alias("bookings"))


def summarize_amounts(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the average fare and total tips, overall or by ``group_cols`` such as currency."""
    average_fare = mean_of(F.sum("trip_fare"), count("trip_fare")).alias("average_fare")
    return bookings.groupBy(*group_cols).agg(average_fare, total_tips())


def estimate_fare_quantiles(bookings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the fare per currency and month.

    Each estimate is an observed fare with a relative rank error of at most 1 / ``accuracy``.
    """
    estimates = percentile_approx("trip_fare", list(_FARE_QUANTILES.values()), accuracy)
    return (
        bookings.filter("trip_fare IS NOT NULL")
        .groupBy("currency_code", trip_period("month"))
        .agg(
            count("*").alias("fares"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_FARE_QUANTILES)
            ),
        )
    )


def get_latest_bookings(bookings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` bookings, breaking ties deterministically."""
    columns = [
        "booking_id",
        "customer_id",
        "pickup_timestamp",
        "trip_fare",
        "currency_code",
    ]
    tiebreakers = [
        asc_nulls_last(name) for name in columns if name != "pickup_timestamp"
    ]
    return top_n(
        bookings.select(*columns),
        [desc_nulls_last("pickup_timestamp"), *tiebreakers],
        limit,
    )


def compute_growth_trend(bookings: DataFrame) -> DataFrame:
    """Compute daily booking counts with a running total and a 7-day moving average.

    Missing dates between the first and last ride are filled with 0. ``is_record`` flags dates with
    more bookings than any earlier date. The unpartitioned windows process only one row per
    calendar day, regardless of the number of bookings.
    """
    valid_bookings = bookings.filter(
        "booking_id IS NOT NULL AND pickup_timestamp IS NOT NULL"
    )
    date_window = Window.orderBy("trip_date")
    days_to_next = datediff(lead("trip_date").over(date_window), "trip_date")
    daily_counts = (
        count_bookings_per_period(valid_bookings, "day")
        .withColumn("idle_days", coalesce(days_to_next - 1, lit(0)))
        .withColumn("step", explode(sequence(lit(0), "idle_days")))
        .selectExpr(
            "date_add(trip_date, step) AS trip_date",
            "if(step = 0, total_bookings, 0) AS total_bookings",
        )
    )
    booking_count = col("total_bookings")
    previous_max = F.max(booking_count).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.withColumns(
        {
            "running_total": F.sum(booking_count).over(date_window),
            "average_7_days": avg(booking_count).over(date_window.rowsBetween(-6, 0)),
            "is_record": coalesce(booking_count > previous_max, lit(True)),
        }
    )
