"""CLI commands for the cab ride jobs. ``options_file`` holds JDBC options such as the password."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.clicks.messages import CLICK_SCHEMA
from lakeworks.plans.rides import changes, extracts
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA, CHANGE_SCHEMA
from lakeworks.plans.rides.publishing import RideTables
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.jdbc import JdbcDatabase, read_ingested
from lakeworks.sources.options import read_options
from lakeworks.sources.parquet import read_parquet, stream_parquet
from lakeworks.sources.text_files import read_exported_csv, read_lines

Period = Literal["month", "day"]


def ingest(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    split_by: str = "pickup_timestamp",
    connections: int = 8,
    options_file: str | None = None,
) -> None:
    """Ingest bookings from a JDBC table into a directory of headerless CSV files."""
    source = JdbcDatabase(spark, url, read_options(options_file), connections)
    extracts.ingest_bookings(source, table, target, split_by)


def count_daily(
    spark: SparkSession,
    extract: str,
    output: str,
    ingested: bool = False,
    single_file: bool = False,
) -> None:
    """Count the bookings in a CSV extract per pickup date and write the counts as CSV.

    Use --ingested for the output of ingest, whose fields may contain line breaks.
    """
    bookings = extracts.read_extract_as_text(spark, extract, ingested)
    extracts.export_daily_counts(bookings, output, single_file)


def load_extract(
    spark: SparkSession, extract: str, database: str, table: str, quarantine: str
) -> None:
    """Load a CSV extract into a typed managed table, quarantining malformed lines."""
    target_db = CatalogDatabase.open(spark, database)
    extracts.load_typed(read_lines(spark, extract), target_db, table, quarantine)


def publish(
    spark: SparkSession,
    clicks: str,
    bookings: str,
    database: str,
    clicks_table: str = RideTables.clicks,
    bookings_table: str = RideTables.bookings,
    daily_table: str = RideTables.daily_counts,
) -> DataFrame:
    """Publish flattened clicks, ingested bookings and their daily counts as managed tables."""
    target_db = CatalogDatabase.open(spark, database)
    tables = RideTables(target_db, clicks_table, bookings_table, daily_table)
    tables.publish(
        read_exported_csv(spark, clicks, CLICK_SCHEMA),
        read_ingested(spark, bookings, BOOKING_SCHEMA),
    )
    return tables.daily_activity().orderBy("activity_date", ascending=False)


def create_store(
    spark: SparkSession, bookings: str, store: str, period: Period = "day"
) -> None:
    """Initialize a store of current bookings and daily totals from an ingested snapshot."""
    bookings_df = read_ingested(spark, bookings, BOOKING_SCHEMA)
    changes.BookingStore(spark, store, period, keep_totals=True).load(bookings_df)


def merge_changes(
    spark: SparkSession, log: str, store: str, period: Period = "day"
) -> None:
    """Merge a Parquet change log into a store and refresh the affected daily totals."""
    changes_df = read_parquet(spark, log, CHANGE_SCHEMA)
    changes.BookingStore(spark, store, period, keep_totals=True).merge(changes_df)


def stream_earnings(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    every: str = "10 minutes",
    period: Period = "day",
) -> None:
    """Continuously update daily driver earnings from change files arriving in a directory."""
    stream = stream_parquet(spark, log, CHANGE_SCHEMA)
    changes.start_earnings_stream(
        stream, output, checkpoint, every, period
    ).awaitTermination()
