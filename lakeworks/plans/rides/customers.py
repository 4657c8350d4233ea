"""Customer ride activity, retention and segmentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    ln,
    months_between,
)

from lakeworks.operators.learning import fit_kmeans
from lakeworks.plans.rides.bookings import trip_period
from lakeworks.workspace import materialize

_HAS_CUSTOMER_AND_TIME = "customer_id IS NOT NULL AND pickup_timestamp IS NOT NULL"


def count_rides_per_customer(bookings: DataFrame) -> DataFrame:
    """Count the rides with a non-null booking id per customer."""
    return bookings.groupBy("customer_id").agg(count("booking_id").alias("rides"))


def count_drivers_per_customer(bookings: DataFrame) -> DataFrame:
    """Return the exact number of distinct drivers per customer."""
    return bookings.groupBy("customer_id").agg(
        count_distinct("driver_id").alias("drivers")
    )


def build_retention_cohorts(bookings: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first ride month."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their cohort month, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        bookings.filter(_HAS_CUSTOMER_AND_TIME)
        .groupBy("customer_id")
        .agg(collect_set(trip_period("month")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def segment_customers(bookings: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on ride frequency, recency and share of rides tipped.

    ``recency_days`` is relative to the latest pickup date across all customers.
    """
    customer_stats = materialize(
        bookings.filter(_HAS_CUSTOMER_AND_TIME)
        .groupBy("customer_id")
        .agg(
            count("*").alias("rides"),
            F.max(trip_period("day")).alias("last_date"),
            (count_if(col("tip_amount") > 0) / count("*")).alias("tipped_share"),
        )
    )
    as_of_date = lit(customer_stats.agg(F.max("last_date")).first()[0])
    features = customer_stats.select(
        "customer_id",
        "rides",
        datediff(as_of_date, "last_date").alias("recency_days"),
        "tipped_share",
        ln("rides").alias("log_rides"),
    )
    segment = fit_kmeans(
        features, ["recency_days", "tipped_share", "log_rides"], num_segments
    )
    return features.withColumn("segment", segment).drop("log_rides")
