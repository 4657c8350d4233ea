"""Schemas and shared column expressions for the bookings table of completed rides."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from lakeworks.functions.geo import haversine_metres, is_valid_coordinate
from lakeworks.functions.times import period_start

# Schema of the source table and its CSV extracts, in column order.
BOOKING_SCHEMA = """
    booking_id string, customer_id bigint, driver_id bigint,
    customer_app_version string, customer_phone_os_version string,
    pickup_lat double, pickup_lon double, drop_lat double, drop_lon double,
    pickup_timestamp timestamp, drop_timestamp timestamp,
    trip_fare decimal(12,2), tip_amount decimal(12,2), currency_code string,
    cab_color string, cab_registration_no string,
    customer_rating_by_driver int, rating_by_customer int, passenger_count int
"""
# Change data capture (CDC) record: log position and timestamp, then the full row after the change.
CHANGE_SCHEMA = f"change_id bigint, changed_at timestamp, {BOOKING_SCHEMA}"


def trip_period(period: str) -> Column:
    """Return ``trip_date``, ``trip_week`` or ``trip_month``, based on the pickup timestamp."""
    column_name = "trip_date" if period == "day" else f"trip_{period}"
    return period_start("pickup_timestamp", period).alias(column_name)


def has_route() -> Column:
    """Return whether both the pickup and drop-off coordinates are valid."""
    return is_valid_coordinate("pickup_lat", "pickup_lon") & is_valid_coordinate(
        "drop_lat", "drop_lon"
    )


def distance_km() -> Column:
    """Return the haversine distance from pickup to drop-off, or null for invalid coordinates."""
    coordinates = (
        col(name) for name in ("pickup_lat", "pickup_lon", "drop_lat", "drop_lon")
    )
    return when(has_route(), haversine_metres(*coordinates) / 1000)
