"""Withdrawal forecasts and inactivity risk scores for planning ATM refills and repairs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from lakeworks.operators.forecasting import forecast_daily
from lakeworks.operators.joins import LookupTable
from lakeworks.operators.learning import logit, sigmoid
from lakeworks.plans.atm.transactions import (
    is_inactive,
    is_withdrawal,
    filter_valid_machine_and_time,
)
from lakeworks.workspace import materialize

# Maps each risk factor to its feature column.
_RISK_FACTORS = {
    "maker": "atm_manufacturer",
    "machine": "atm_id",
    "weather": "weather_main",
    "time": "quarter_of_day",
}
# Pseudo-count that smooths each rate towards its prior, so a few observations cannot dominate it.
_PRIOR_SAMPLE_SIZE = 30


def forecast_withdrawals(
    transactions: DataFrame, first_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each ATM's daily withdrawals from ``first_date``, alongside the actual amounts."""
    withdrawals = (
        filter_valid_machine_and_time(transactions)
        .filter(is_withdrawal() & (col("transaction_amount") > 0))
        .selectExpr(
            "atm_id AS series",
            "to_date(full_date_time) AS date",
            "transaction_amount AS value",
        )
    )
    forecast = forecast_daily(withdrawals, first_date, horizon_days)
    return forecast.toDF("atm_id", "forecast_date", "actual_amount", "forecast_amount")


def predict_inactivity_risk(transactions: DataFrame, first_date: date) -> DataFrame:
    """Predict the probability that an ATM is inactive, training on data before ``first_date``.

    Returns the remaining transactions with their actual status and predicted ``risk``. The model is
    a scorecard fitted in one pass: the ATM's own log-odds, adjusted by the average effects of
    weather and time of day. An unseen ATM falls back to its manufacturer's rate.
    """
    labelled_df = (
        filter_valid_machine_and_time(transactions)
        .withColumns(
            {"is_inactive": is_inactive(), "quarter_of_day": expr("hour div 6")}
        )
        .filter("is_inactive IS NOT NULL")
    )
    is_training = col("full_date_time") < first_date
    training_counts = materialize(
        labelled_df.filter(is_training)
        .groupBy(*_RISK_FACTORS.values())
        .agg(count("*").alias("readings"), count_if("is_inactive").alias("inactive"))
    )
    (inactive_rate,) = training_counts.selectExpr(
        "(sum(inactive) + 1) / (sum(readings) + 2)"
    ).first()
    base_rate = lit(inactive_rate or 0.5)

    scoring_df = labelled_df.filter(~is_training)
    for factor, column in _RISK_FACTORS.items():
        sums = (
            F.sum(name).alias(f"{factor}_{name}") for name in ("readings", "inactive")
        )
        scoring_df = LookupTable(
            training_counts.groupBy(column).agg(*sums), [column]
        ).join(scoring_df)

    def smoothed_rate(factor: str, prior: Column) -> Column:
        total_count, inactive_count = (
            zeroifnull(f"{factor}_{name}") for name in ("readings", "inactive")
        )
        return (inactive_count + _PRIOR_SAMPLE_SIZE * prior) / (
            total_count + _PRIOR_SAMPLE_SIZE
        )

    log_odds = logit(smoothed_rate("machine", smoothed_rate("maker", base_rate)))
    for factor in ("weather", "time"):
        log_odds += logit(smoothed_rate(factor, base_rate)) - logit(base_rate)
    risk = sigmoid(log_odds).alias("risk")
    return scoring_df.select("atm_id", "full_date_time", "is_inactive", risk)
