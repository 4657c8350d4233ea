"""Driver analytics: monthly scorecards, shifts, overlapping trips and fleets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from lakeworks.functions.integers import floor_divide
from lakeworks.functions.times import MICROS_PER_SECOND
from lakeworks.operators.components import connected_components
from lakeworks.operators.intervals import overlapping_pairs
from lakeworks.operators.joins import LookupTable
from lakeworks.operators.ranking import rank_by_count
from lakeworks.operators.timelines import merge_sessions, build_session_fragments
from lakeworks.plans.rides.bookings import trip_period
from lakeworks.workspace import materialize


def build_monthly_scorecard(
    bookings: DataFrame, low_rating_threshold: int = 2
) -> DataFrame:
    """Aggregate rides, customers and ratings per driver and month, and rank drivers by rides."""
    scorecards = (
        bookings.filter("driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL")
        .groupBy("driver_id", trip_period("month"))
        .agg(
            count("booking_id").alias("rides"),
            count_distinct("customer_id").alias("customers"),
            avg("rating_by_customer").alias("average_rating"),
            count_if(col("rating_by_customer") < low_rating_threshold).alias(
                "low_ratings"
            ),
        )
    )
    return rank_by_count(scorecards, ["trip_month"], "rides", "rides_rank")


def sessionize_shifts(
    bookings: DataFrame, max_gap: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Sessionize each driver's pickups into shifts, splitting at gaps longer than ``max_gap``."""
    rides = bookings.filter("driver_id IS NOT NULL AND pickup_timestamp IS NOT NULL")
    rides = rides.withColumn("rides", lit(1))
    fragments = build_session_fragments(
        rides, ["driver_id"], "pickup_timestamp", max_gap, ["rides"]
    )
    shifts = merge_sessions(fragments, ["driver_id"], max_gap, ["rides"])
    return shifts.toDF("driver_id", "first_pickup", "last_pickup", "rides")


def find_overlapping_trips(bookings: DataFrame) -> DataFrame:
    """Return pairs of bookings for the same driver that overlap in time."""
    pairs = overlapping_pairs(
        bookings, ["driver_id"], "booking_id", "pickup_timestamp", "drop_timestamp"
    )
    return pairs.select(
        "driver_id",
        col("name_a").alias("booking_a"),
        col("name_b").alias("booking_b"),
        floor_divide(col("overlap_micros"), MICROS_PER_SECOND).alias("overlap_seconds"),
    )


def find_fleets(bookings: DataFrame) -> DataFrame:
    """Find fleets as connected components of drivers who share cabs.

    The fleet id is the component's minimum driver id. Each driver of a cab is linked only to that
    cab's minimum driver id, so the edge count per cab is linear rather than quadratic.
    """
    driver_cabs = materialize(
        bookings.filter("driver_id IS NOT NULL")
        .selectExpr("driver_id", "nullif(cab_registration_no, '') AS cab")
        .distinct()
    )
    cabs = materialize(
        driver_cabs.dropna()
        .groupBy("cab")
        .agg(F.min("driver_id").alias("first_driver"))
    )
    edges = (
        LookupTable(cabs, ["cab"])
        .join(driver_cabs.dropna(), "inner")
        .select("driver_id", "first_driver")
    )
    components = connected_components(edges).toDF("driver_id", "fleet_id")

    # Attribute each cab to its minimum driver id so that it is counted only once.
    driver_records = (
        driver_cabs.selectExpr("driver_id", "driver_id AS fleet_id", "0 AS cabs")
        .union(cabs.selectExpr("first_driver", "first_driver", "1"))
        .union(components.selectExpr("driver_id", "fleet_id", "0"))
    )
    members = materialize(
        driver_records.groupBy("driver_id").agg(
            F.min("fleet_id").alias("fleet_id"), F.sum("cabs").alias("cabs")
        )
    )
    fleet_sizes = members.groupBy("fleet_id").agg(
        count("*").alias("fleet_drivers"), F.sum("cabs").alias("fleet_cabs")
    )
    return LookupTable(fleet_sizes, ["fleet_id"]).join(members.drop("cabs"))
