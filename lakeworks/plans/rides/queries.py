"""Ride queries that run against a directory of Parquet tables.

Queries that write data use a new temporary path in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.intervals import daily_concurrency
from lakeworks.operators.profiling import profile_columns, find_duplicate_keys
from lakeworks.plans.clicks.messages import flatten
from lakeworks.plans.rides import changes, customers, drivers, models, places, reports
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA, CHANGE_SCHEMA
from lakeworks.plans.rides.publishing import RideTables
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.parquet import read_table, table_path, write_parquet
from lakeworks.streaming.topics import FolderTopic
from lakeworks.workspace import materialize, make_temp_path


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings", BOOKING_SCHEMA)


def _read_booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_updates", CHANGE_SCHEMA)


def ride_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clicks, bookings and daily counts as managed tables and return daily activity."""
    messages = FolderTopic(table_path(data_dir, "click_messages")).read(spark)
    tables = RideTables(CatalogDatabase.scratch(spark, "rides"))
    tables.publish(flatten(messages), _read_bookings(spark, data_dir))
    return tables.daily_activity()


def bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bookings, upsert new and updated rides, and return the resulting table."""
    store = changes.BookingStore(spark, make_temp_path(spark, "bookings"))
    store.load(_read_bookings(spark, data_dir))
    store.merge(_read_booking_updates(spark, data_dir))
    return store.read()


def daily_bookings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily totals, then incrementally refresh the dates affected by the change log."""
    store = changes.BookingStore(
        spark, make_temp_path(spark, "bookings"), keep_totals=True
    )
    store.load(_read_bookings(spark, data_dir))
    totals_before = materialize(store.totals.read())
    store.merge(_read_booking_updates(spark, data_dir))
    return changes.compare_daily_totals(totals_before, store.totals.read())


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the booking history and return each version's validity period, amounts and rating."""
    history = changes.build_version_history(_read_booking_updates(spark, data_dir))
    return write_parquet(history, make_temp_path(spark, "booking_history")).select(
        *("booking_id", "version", "change_id", "valid_from", "valid_to", "is_current"),
        *("trip_fare", "tip_amount", "rating_by_customer"),
    )


def booking_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each booking column is updated in the change log."""
    return changes.count_changed_fields(_read_booking_updates(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent rides and when it occurs."""
    concurrency = daily_concurrency(
        _read_bookings(spark, data_dir), "pickup_timestamp", "drop_timestamp"
    )
    return concurrency.toDF("trip_date", "rides", "peak_rides", "peak_time")


def bookings_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings per calendar week, with weeks starting on Monday."""
    return reports.count_bookings_per_period(_read_bookings(spark, data_dir), "week")


def bookings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings per calendar month."""
    return reports.count_bookings_per_period(_read_bookings(spark, data_dir), "month")


def bookings_per_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings per mobile operating system."""
    return reports.count_bookings_per_os(_read_bookings(spark, data_dir))


def booking_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare and total tips."""
    return reports.summarize_amounts(_read_bookings(spark, data_dir))


def black_cab_trips(
    spark: SparkSession, data_dir: str, colour: str = "black"
) -> DataFrame:
    """Count the trips made in cabs of the given colour."""
    return reports.count_trips_by_colour(_read_bookings(spark, data_dir), colour)


def tips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tips per pickup date."""
    return reports.sum_tips_per_day(_read_bookings(spark, data_dir))


def low_ratings_per_month(
    spark: SparkSession, data_dir: str, threshold: int = 2
) -> DataFrame:
    """Count the bookings per month that customers rated below the threshold."""
    return reports.count_low_ratings_per_month(
        _read_bookings(spark, data_dir), threshold
    )


def fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the fare per currency and month."""
    return reports.estimate_fare_quantiles(_read_bookings(spark, data_dir))


def bookings_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return a deterministic preview of the most recent bookings."""
    return reports.get_latest_bookings(_read_bookings(spark, data_dir), count)


def bookings_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bookings with a running total, 7-day moving average and record-high flag."""
    return reports.compute_growth_trend(_read_bookings(spark, data_dir))


def bookings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the bookings for nulls, distinct values and skew."""
    return profile_columns(_read_bookings(spark, data_dir))


def booking_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate booking ids, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_keys(_read_bookings(spark, data_dir), "booking_id")


def rides_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that each customer has taken."""
    return customers.count_rides_per_customer(_read_bookings(spark, data_dir))


def drivers_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct drivers per customer."""
    return customers.count_drivers_per_customer(_read_bookings(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first ride month."""
    return customers.build_retention_cohorts(_read_bookings(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers by ride frequency, recency and share of rides tipped."""
    return customers.segment_customers(_read_bookings(spark, data_dir), count)


def driver_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, customers and ratings per driver and month, and rank drivers by rides."""
    return drivers.build_monthly_scorecard(_read_bookings(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's pickups into shifts based on the gaps between them."""
    return drivers.sessionize_shifts(_read_bookings(spark, data_dir))


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips by the same driver, which may indicate fraud or clock errors."""
    return drivers.find_overlapping_trips(_read_bookings(spark, data_dir))


def driver_cab_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleets of drivers connected, directly or transitively, by shared cabs."""
    return drivers.find_fleets(_read_bookings(spark, data_dir))


def zone_to_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips between grid zones, with their median duration."""
    return places.compute_zone_flows(_read_bookings(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup hotspots of any shape by clustering adjacent dense grid cells."""
    return places.find_pickup_hotspots(_read_bookings(spark, data_dir))


def fare_model(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict fares for rides on or after ``first_date`` using features known at pickup."""
    return models.quote_fares(_read_bookings(spark, data_dir), first_date)


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ride to select candidates for fraud review."""
    return models.compute_anomaly_scores(_read_bookings(spark, data_dir))


def anomaly_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate anomaly scores against confirmed fraud to help choose a review threshold."""
    fraud_cases = read_table(spark, data_dir, "fraud_cases", "booking_id string")
    return models.compute_review_yield(
        ride_anomaly_scores(spark, data_dir), fraud_cases
    )
