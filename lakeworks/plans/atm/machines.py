"""Per-ATM outages, location history and nearest neighbours, derived from transactions.

Transactions are pre-aggregated to one row per ATM and hour before any window function runs. Even
the busiest ATM then has at most 8,784 rows a year, regardless of its transaction volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from lakeworks.functions.geo import is_valid_coordinate
from lakeworks.operators.merge import first_per_key
from lakeworks.operators.neighbours import neighbours_within
from lakeworks.plans.atm.transactions import is_inactive, filter_valid_machine_and_time


def outage_episodes(transactions: DataFrame) -> DataFrame:
    """Return each run of consecutive hours in which an ATM reported only the Inactive status.

    Hours without a status do not end an outage. ``recovered_at`` is the next hour that has one.
    """
    hourly_status = (
        filter_valid_machine_and_time(transactions)
        .filter(is_inactive().isNotNull())
        .groupBy("atm_id", "full_date_time")
        .agg(bool_and(is_inactive()).alias("is_down"), count("*").alias("rows"))
    )
    atm_window = Window.partitionBy("atm_id").orderBy("full_date_time")
    return (
        hourly_status.withColumns(
            {
                "hours_up_so_far": count_if(~col("is_down")).over(atm_window),
                "next_hour": lead("full_date_time").over(atm_window),
            }
        )
        .filter("is_down")
        .groupBy("atm_id", "hours_up_so_far")
        .agg(
            F.min("full_date_time").alias("first_hour"),
            F.max("full_date_time").alias("last_hour"),
            count("*").alias("down_hours"),
            F.sum("rows").alias("transactions"),
            max_by("next_hour", "full_date_time").alias("recovered_at"),
        )
        .drop("hours_up_so_far")
    )


def address_history(transactions: DataFrame) -> DataFrame:
    """Return each ATM's SCD Type 2 location history; the current version has a null ``valid_to``.

    If an hour has several locations, the smallest coordinates are used. Returning to an earlier
    location creates a new version.
    """
    hourly_locations = (
        filter_valid_machine_and_time(transactions)
        .filter(is_valid_coordinate("atm_lat", "atm_lon"))
        .groupBy("atm_id", col("full_date_time").alias("valid_from"))
        .agg(F.min(struct("atm_lat", "atm_lon")).alias("place"))
    )
    atm_window = Window.partitionBy("atm_id").orderBy("valid_from")
    return (
        hourly_locations.withColumn(
            "stayed", col("place").eqNullSafe(lag("place").over(atm_window))
        )
        .filter(~col("stayed"))
        .select(
            "atm_id",
            row_number().over(atm_window).alias("version"),
            "place.*",
            "valid_from",
            lead("valid_from").over(atm_window).alias("valid_to"),
        )
    )


def nearest_alternatives(
    transactions: DataFrame, radius_metres: int = 10_000
) -> DataFrame:
    """Count the other ATMs within the radius of each ATM, and identify the nearest.

    Each ATM uses its most frequently reported location, with ties broken by smallest coordinates.
    """
    location_counts = (
        transactions.filter(
            col("atm_id").isNotNull() & is_valid_coordinate("atm_lat", "atm_lon")
        )
        .selectExpr("atm_id AS id", "atm_lat AS lat", "atm_lon AS lon")
        .groupBy("id", "lat", "lon")
        .agg((-count("*")).alias("rarity"))
    )
    locations = first_per_key(location_counts, ["id"], ["rarity", "lat", "lon"])
    neighbours = neighbours_within(locations, radius_metres)
    return neighbours.withColumnsRenamed(
        {"id": "atm_id", "nearest_id": "nearest_atm_id"}
    )
