"""Publish ride data as managed catalog tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeworks.plans.clicks.messages import click_time
from lakeworks.plans.rides.reports import count_bookings_per_period
from lakeworks.session import run_concurrently
from lakeworks.sources.catalog import CatalogDatabase


@dataclass(frozen=True)
class RideTables:
    """The database and names of the three published tables."""

    database: CatalogDatabase
    clicks: str = "clickstream"
    bookings: str = "bookings"
    daily_counts: str = "daily_bookings"

    def publish(self, clicks: DataFrame, bookings: DataFrame) -> None:
        """Create and load the tables, overwriting any existing data."""
        run_concurrently(
            self.database.spark,
            lambda: self.database.replace(self.clicks, clicks),
            lambda: self.database.replace(self.bookings, bookings),
            lambda: self.database.replace(
                self.daily_counts, count_bookings_per_period(bookings, "day")
            ),
        )

    def daily_activity(self) -> DataFrame:
        """Return daily counts from the three tables; undated rows are grouped under a null date."""
        query = """
            SELECT activity_date, sum(clicks) AS click_rows, sum(rides) AS booking_rows,
                sum(counted) AS total_bookings
            FROM (
                SELECT to_date(time), 1, 0, 0 FROM {clicks}
                UNION ALL SELECT to_date(pickup_timestamp), 0, 1, 0 FROM {bookings}
                UNION ALL SELECT trip_date, 0, 0, total_bookings FROM {daily_counts}
            ) AS activity (activity_date, clicks, rides, counted)
            GROUP BY activity_date"""
        return self.database.spark.sql(
            query,
            clicks=self.database.read(self.clicks).withColumn("time", click_time()),
            bookings=self.database.read(self.bookings),
            daily_counts=self.database.read(self.daily_counts),
        )
