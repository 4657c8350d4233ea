"""Change data capture for bookings: the current table, version history and derived aggregates.

Changes to a booking are ordered by ``change_id``; the highest is the latest.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeworks.operators.merge import UpsertPlan, insert_new, plan_upsert
from lakeworks.operators.sequences import KeyedSequences
from lakeworks.plans.rides.bookings import BOOKING_SCHEMA, CHANGE_SCHEMA, trip_period
from lakeworks.plans.rides.reports import total_bookings, total_tips
from lakeworks.session import run_concurrently
from lakeworks.sources.key_index import KeyIndex
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import start_foreach_batch
from lakeworks.workspace import materialize


class DailyTotals:
    """Aggregate table of booking counts and total tips per pickup date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "trip_date date, total_bookings bigint, total_tips decimal(22,2)"
        self._table = PartitionedTable(spark, path, schema, "trip_date", "month")

    def recount(self, bookings: DataFrame) -> None:
        """Recompute the totals from all bookings and overwrite the table."""
        self._table.overwrite(self._totals(bookings))

    def refresh(self, upsert: UpsertPlan) -> None:
        """Recompute the totals for only the dates affected by a pending upsert."""
        self._table.recover()
        trip_date = col("trip_date")
        in_upsert_dates = trip_date.isin(sorted(upsert.dates - {None}))
        is_affected = when(trip_date.isNull(), None in upsert.dates).otherwise(
            in_upsert_dates
        )
        recomputed = self._totals(upsert.rows).filter(is_affected)
        partitions = self._table.partitions_on(upsert.dates)
        unchanged = self._table.read(partitions).filter(~is_affected)
        self._table.replace(
            partitions, self._table.cluster(unchanged.union(recomputed))
        )

    def read(self) -> DataFrame:
        """Return the totals for every date with at least one ride."""
        return self._table.read()

    @staticmethod
    def _totals(bookings: DataFrame) -> DataFrame:
        return bookings.groupBy(trip_period("day")).agg(total_bookings(), total_tips())


class BookingStore:
    """Stores the current bookings and, with ``keep_totals``, their daily totals in one directory.

    A merge locates changed bookings through a booking id index and rewrites only their old and new
    partitions. ``period`` is the partition granularity: ``day`` or, for a small fleet, ``month``.
    Each row stores its latest change id, so merges are idempotent and accept out-of-order changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        period: str = "day",
        keep_totals: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        path = f"{base_dir}/bookings"
        schema = f"{BOOKING_SCHEMA}, change_id bigint"
        self._table = PartitionedTable(spark, path, schema, "pickup_timestamp", period)
        self._index = KeyIndex(self._table, ["booking_id"], f"{base_dir}/booking_days")
        self.totals = (
            DailyTotals(spark, f"{base_dir}/daily_totals") if keep_totals else None
        )

    def load(self, bookings: DataFrame) -> None:
        """Overwrite the stored bookings with a full snapshot of the source."""
        self._index.add(bookings)
        self._table.overwrite(
            bookings.withColumn("change_id", lit(None).cast("bigint"))
        )
        if self.totals:
            self.totals.recount(self.read())

    def read(self) -> DataFrame:
        """Return the current bookings."""
        return self._table.read().drop("change_id")

    def set_aside(self) -> PartitionedTable:
        """Open the quarantine table for changes with a null booking id, which cannot be merged."""
        path = f"{self._folder}/set_aside"
        return PartitionedTable(self._spark, path, CHANGE_SCHEMA, "changed_at", "month")

    def plan(self, changes: DataFrame) -> UpsertPlan:
        """Index the changes that have a booking id and plan their upsert, without applying it."""
        valid_changes = changes.filter("booking_id IS NOT NULL")
        find_partitions = self._index.partitions_of
        upsert = plan_upsert(
            self._table, valid_changes, ["booking_id"], "change_id", find_partitions
        )
        self._index.add(valid_changes)
        return upsert

    def merge(self, changes: DataFrame) -> None:
        """Upsert each booking's latest change as its only row; quarantine changes without an id."""

        def apply_upsert() -> None:
            upsert = self.plan(changes)
            if self.totals:
                self.totals.refresh(upsert)
            upsert.apply()

        null_key_changes = changes.filter("booking_id IS NULL").distinct()
        write_quarantine = partial(
            insert_new, self.set_aside(), null_key_changes, ["change_id"]
        )
        run_concurrently(self._spark, apply_upsert, write_quarantine)


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge daily totals, with each date's prior count as ``bookings_before``."""
    return (
        before.selectExpr("trip_date", "total_bookings AS bookings_before")
        .unionByName(after, allowMissingColumns=True)
        .groupBy("trip_date")
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("bookings_before", "total_bookings", "total_tips")
            )
        )
        .fillna(0, ["bookings_before", "total_bookings"])
    )


def _get_content_columns() -> list[str]:
    return [
        name
        for name in StructType.fromDDL(BOOKING_SCHEMA).names
        if name != "booking_id"
    ]


def _with_previous_content(changes: DataFrame, sequences: KeyedSequences) -> DataFrame:
    """Deduplicate changes and add the new (``content``) and old (``previous``) booking values."""
    entries = sequences.split(changes.filter("booking_id IS NOT NULL").distinct())
    entries = entries.withColumn("content", struct(*_get_content_columns()))
    return sequences.lag(
        entries.drop(*_get_content_columns()), "previous", col("content")
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return every version of each changed booking with its validity period (SCD Type 2).

    Duplicate deliveries and changes that modify no booking column do not create a version.
    """
    sequences = KeyedSequences(["booking_id"], "change_id")
    versions = _with_previous_content(changes, sequences).filter(
        "NOT content <=> previous"
    )
    versions = sequences.running_sum(
        materialize(versions.drop("previous")), "version", lit(1)
    )
    return sequences.lead(versions, "valid_to", col("changed_at")).select(
        "booking_id",
        col("version").cast("int"),
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "content.*",
    )


def count_changed_fields(changes: DataFrame) -> DataFrame:
    """Count the updates to each column (``altered``) and how many set it to null (``cleared``).

    A booking's first change in the log is excluded because it has no previous values to compare.
    """
    columns = _get_content_columns()
    comparisons = ", ".join(
        f"'{name}', content.{name} <=> previous.{name}, content.{name} IS NULL"
        for name in columns
    )
    return (
        _with_previous_content(changes, KeyedSequences(["booking_id"], "change_id"))
        .filter("previous IS NOT NULL")
        .selectExpr(
            f"stack({len(columns)}, {comparisons}) AS (column_name, same, empty)"
        )
        .filter("NOT same")
        .groupBy("column_name")
        .agg(count("*").alias("altered"), count_if("empty").alias("cleared"))
    )


def open_earnings_table(
    spark: SparkSession, base_dir: str, period: str = "day"
) -> PartitionedTable:
    """Open the earnings table that ``start_earnings_stream`` maintains under ``base_dir``."""
    schema = """driver_id bigint, trip_date date, currency_code string, rides bigint,
        total_fare decimal(22,2), total_tips decimal(22,2)"""
    return PartitionedTable(spark, f"{base_dir}/earnings", schema, "trip_date", period)


def compute_daily_earnings(bookings: DataFrame) -> DataFrame:
    """Aggregate rides, fares and tips per driver, pickup date and currency; nulls count as 0."""
    return bookings.groupBy("driver_id", trip_period("day"), "currency_code").agg(
        count("*").alias("rides"),
        coalesce(F.sum("trip_fare"), lit(0)).alias("total_fare"),
        coalesce(F.sum("tip_amount"), lit(0)).alias("total_tips"),
    )


def start_earnings_stream(
    changes: DataFrame,
    base_dir: str,
    checkpoint: str,
    trigger_interval: str,
    period: str = "day",
) -> StreamingQuery:
    """Start a streaming query that maintains daily driver earnings from a change stream.

    Each micro-batch recomputes the affected partitions from the current bookings. This retracts
    superseded values, even if a correction moves the ride to another driver or day, and makes
    batch replays idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert = BookingStore(batch.sparkSession, base_dir, period).plan(batch)
        earnings = open_earnings_table(batch.sparkSession, base_dir, period)
        earnings.recover()
        earnings.replace(
            upsert.partitions, earnings.cluster(compute_daily_earnings(upsert.rows))
        )
        upsert.apply()

    return start_foreach_batch(changes, process_batch, checkpoint, trigger_interval)
