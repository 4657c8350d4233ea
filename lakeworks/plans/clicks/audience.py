"""App audience metrics. ``actions`` is the output of ``messages.clicks_to_actions``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    struct,
    to_date,
    unix_micros,
    when,
)

from lakeworks.functions.times import period_start
from lakeworks.operators.json_objects import might_contain
from lakeworks.plans.clicks.messages import filter_attributable, flatten

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_users_by_os(messages: DataFrame, os_name: str) -> DataFrame:
    """Count the distinct customers who used the given operating system (case-insensitive)."""
    candidates = messages.filter(
        might_contain(lower(col("msg_value").cast("string")), os_name.lower())
    )
    clicks = flatten(candidates, ["customer_id", "OS_version"])
    os_clicks = clicks.filter(lower("OS_version") == lower(lit(os_name)))
    return os_clicks.agg(count_distinct("customer_id").alias("users"))


def daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Compute a click count and a HyperLogLog sketch of customers per day and operating system."""
    return (
        filter_attributable(actions)
        .groupBy(to_date("time").alias("activity_date"), "os")
        .agg(
            count("*").alias("click_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    periods = [
        struct(
            lit(granularity).alias("period_kind"),
            period_start("activity_date", granularity).alias("period_start"),
        )
        for granularity in ("day", "week", "month")
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period_kind", "period_start", "os")
        .agg(
            F.sum("click_count").alias("click_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("users"),
        )
    )


def customer_profiles(bookings: DataFrame, actions: DataFrame) -> DataFrame:
    """Combine ride and click metrics into one row per customer present in either input."""
    ride_stats = (
        bookings.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("booking_id").alias("rides"),
            count_distinct("driver_id").alias("drivers"),
            F.min("pickup_timestamp").alias("first_pickup"),
            F.max("pickup_timestamp").alias("last_pickup"),
        )
    )
    has_time_and_os = col("time").isNotNull() & col("os").isNotNull()
    recency_key = when(has_time_and_os, struct(-unix_micros("time"), "os"))
    click_stats = (
        actions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("click_count"),
            count_if("is_press").alias("presses"),
            F.max("time").alias("last_click"),
            F.min(recency_key)["os"].alias("last_os"),
        )
    )
    count_cols = ["rides", "drivers", "click_count", "presses"]
    return ride_stats.join(click_stats, "customer_id", "full").fillna(0, count_cols)
