"""Delivery latency and late-data metrics for the invoice topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_trunc, explode, expr, lit

from lakeworks.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from lakeworks.operators import quantiles
from lakeworks.plans.retail.invoices import parse_invoices, summarize_messages


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Profile the lag in seconds from event time to broker arrival, per arrival hour.

    ``over_one_minute`` counts the invoices at risk of being dropped by a one-minute watermark.
    Percentiles are exact and exclude invoices with a null lag, which are counted in ``untimed``.
    """
    lags = parse_invoices(messages, keep=["msg_time"]).select(
        date_trunc("hour", "msg_time").alias("arrival_hour"),
        (micros_between("timestamp", "msg_time") / MICROS_PER_SECOND).alias("lag"),
    )
    return (
        quantiles.frequency_distribution(lags, ["arrival_hour"], "lag")
        .groupBy("arrival_hour")
        .agg(
            F.sum("frequency").alias("messages"),
            expr("sum(if(value IS NULL, frequency, 0))").alias("untimed"),
            expr("sum(if(value > 60, frequency, 0))").alias("over_one_minute"),
            quantiles.percentile(50).alias("median_lag"),
            quantiles.percentile(99).alias("p99_lag"),
            F.max("value").alias("max_lag"),
        )
    )


def estimate_lateness_losses(
    messages: DataFrame, delay_minutes: Sequence[int] = (0, 1, 2, 5, 15, 60)
) -> DataFrame:
    """Estimate the data dropped from the per-minute KPIs for each candidate watermark delay.

    An invoice counts as lost if it reached the broker at least ``delay_minutes`` after its
    one-minute window ended. This approximates what a stream drops if it keeps up with a busy topic.
    """
    one_minute = timedelta(minutes=1)
    minutes_late = (
        time_bucket("msg_time", one_minute) - time_bucket("timestamp", one_minute) - 1
    )
    return (
        summarize_messages(messages, keep=["msg_time"])
        .filter("timestamp IS NOT NULL")
        .groupBy(minutes_late.alias("overdue"))
        .agg(count("*").alias("invoices"), F.sum("total_cost").alias("volume"))
        .withColumn("lateness_minutes", explode(lit(list(delay_minutes))))
        .withColumn("lost", expr("overdue >= lateness_minutes"))
        .groupBy("lateness_minutes")
        .agg(
            expr("sum(if(lost, invoices, 0))").alias("lost_invoices"),
            expr("sum(if(lost, invoices, 0)) / sum(invoices)").alias("lost_share"),
            expr("sum(volume) FILTER (WHERE lost)").alias("lost_volume"),
        )
    )
