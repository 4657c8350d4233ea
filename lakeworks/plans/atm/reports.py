"""ATM transaction volume and reliability reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    max_by,
    struct,
    try_divide,
    weekday,
    when,
)

from lakeworks.functions.times import period_start
from lakeworks.operators.joins import join_null_safe
from lakeworks.operators.ranking import top_n
from lakeworks.plans.atm.transactions import (
    is_inactive,
    filter_valid_machine_and_time,
    transaction_time,
)
from lakeworks.workspace import materialize


def volume_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transactions by currency (``level`` 1), location, ATM and month (level 4)."""
    rollup_cols = ["currency", "atm_location", "atm_id", "month_start"]
    monthly_totals = (
        transactions.withColumn(
            "month_start", period_start(transaction_time(), "month")
        )
        .groupBy(*rollup_cols)
        .agg(
            F.count("*").alias("rows"),
            F.count("transaction_amount").alias("amounts"),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    grouping_sets = [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)]
    return (
        monthly_totals.groupingSets(grouping_sets, *rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
            F.sum("rows").alias("transactions"),
            F.sum("amount").alias("total_amount"),
            try_divide(F.sum("amount"), F.sum("amounts")).alias("average_amount"),
        )
        .select("level", *rollup_cols, "transactions", "total_amount", "average_amount")
    )


def _aggregate_inactivity(transactions: DataFrame, *group_cols: str) -> DataFrame:
    counts = transactions.groupBy(*group_cols).agg(
        F.count("*").alias("transactions"),
        count_if(is_inactive()).alias("inactive_transactions"),
    )
    return counts.withColumn(
        "inactive_share", expr("inactive_transactions / transactions")
    )


def most_inactive_machines(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` ATMs by number of transactions attempted while inactive."""
    atm_stats = _aggregate_inactivity(
        transactions.filter("atm_id IS NOT NULL"), "atm_id"
    )
    order_by = [desc("inactive_transactions"), asc("atm_id")]
    return top_n(atm_stats.filter("inactive_transactions > 0"), order_by, count)


def inactivity_by_weather(transactions: DataFrame) -> DataFrame:
    """Compute each manufacturer's inactivity rate by weather, and its ratio to their baseline."""
    rates = materialize(
        _aggregate_inactivity(transactions, "atm_manufacturer", "weather_main")
    )
    baseline_rates = rates.groupBy("atm_manufacturer").agg(
        (F.sum("inactive_transactions") / F.sum("transactions")).alias("usual_share")
    )
    return (
        join_null_safe(rates, baseline_rates, ["atm_manufacturer"], "inner")
        .withColumn("relative_rate", try_divide("inactive_share", "usual_share"))
        .drop("usual_share")
    )


def peak_hours(transactions: DataFrame) -> DataFrame:
    """Find each ATM's peak hour on workdays and on weekends; ties go to the earliest hour."""
    day_kind = when(weekday("full_date_time") >= 5, "weekend").otherwise("workday")
    return (
        filter_valid_machine_and_time(transactions)
        .groupBy("atm_id", day_kind.alias("day_kind"), "hour")
        .count()
        .groupBy("atm_id", "day_kind")
        .agg(
            F.sum("count").alias("transactions"),
            max_by("hour", struct("count", -col("hour"))).alias("peak_hour"),
            F.max("count").alias("peak_transactions"),
        )
    )


def fault_notices(transactions: DataFrame) -> DataFrame:
    """Count notices and affected ATMs per manufacturer and fault code, with first and last seen."""
    return (
        transactions.filter("message_code IS NOT NULL")
        .withColumn("time", transaction_time())
        .groupBy("atm_manufacturer", "message_code")
        .agg(
            F.count("*").alias("notices"),
            count_distinct("atm_id").alias("machines"),
            count_if(is_inactive()).alias("while_inactive"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
