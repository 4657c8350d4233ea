"""Schema and shared column expressions for the denormalized ATM transactions table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lakeworks.functions.times import hour_from_parts
from lakeworks.operators.columns import compute_once

# Schema of the source table and its CSV extracts, in column order.
TRANSACTION_SCHEMA = """
    year int, month string, day int, weekday string, hour int,
    atm_status string, atm_id string, atm_manufacturer string,
    atm_location string, atm_streetname string, atm_street_number int, atm_zipcode int,
    atm_lat double, atm_lon double,
    currency string, card_type string, transaction_amount int, service string,
    message_code string, message_text string,
    weather_lat double, weather_lon double, weather_city_id int, weather_city_name string,
    temp double, pressure int, humidity int, wind_speed int, wind_deg int,
    rain_3h double, clouds_all int, weather_id int, weather_main string, weather_description string
"""


def transaction_time() -> Column:
    """Return the transaction's timestamp at hourly grain, or null if its date parts are invalid."""
    return hour_from_parts(col("year"), col("month"), col("day"), col("hour"))


def is_inactive() -> Column:
    """Return true for status Inactive, false for Active (case-insensitive), and null otherwise."""
    return expr(
        "CASE lower(atm_status) WHEN 'inactive' THEN true WHEN 'active' THEN false END"
    )


def is_withdrawal() -> Column:
    """Return whether a transaction is a cash withdrawal."""
    return col("service") == "Withdrawal"


def filter_valid_machine_and_time(transactions: DataFrame) -> DataFrame:
    """Add ``full_date_time`` and drop transactions with a null ATM ID or an invalid timestamp."""
    with_timestamp = compute_once(transactions, "full_date_time", transaction_time())
    return with_timestamp.filter("atm_id IS NOT NULL AND full_date_time IS NOT NULL")
