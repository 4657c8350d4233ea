"""ATM queries, each run against a directory of Parquet tables.

Queries that write output use a new path under the shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.atm import machines, models, reports
from lakeworks.plans.atm.transactions import TRANSACTION_SCHEMA
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.parquet import read_table, write_parquet
from lakeworks.sources.text_files import LINE_SCHEMA, export_csv, read_exported_csv
from lakeworks.workspace import make_temp_path


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "atm_transactions", TRANSACTION_SCHEMA)


def atm_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction volume by currency, location, ATM and month, with subtotals."""
    return reports.volume_rollup(_read_transactions(spark, data_dir))


def atm_most_inactive_machines(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ATMs with the most transactions attempted while inactive."""
    return reports.most_inactive_machines(_read_transactions(spark, data_dir), count)


def atm_inactive_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manufacturer's inactivity rate across weather conditions."""
    return reports.inactivity_by_weather(_read_transactions(spark, data_dir))


def atm_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ATM's peak hour on workdays and on weekends."""
    return reports.peak_hours(_read_transactions(spark, data_dir))


def atm_fault_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fault notices and affected ATMs per manufacturer and fault code."""
    return reports.fault_notices(_read_transactions(spark, data_dir))


def atm_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ATM's outages with their start, end and recovery times."""
    return machines.outage_episodes(_read_transactions(spark, data_dir))


def atm_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ATM's location history as a Type 2 slowly changing dimension (SCD)."""
    history = machines.address_history(_read_transactions(spark, data_dir))
    return write_parquet(history, make_temp_path(spark, "dim_atm_history"))


def atm_nearest_alternative(
    spark: SparkSession, data_dir: str, radius_metres: int = 10_000
) -> DataFrame:
    """Find each ATM's nearest neighbour, which customers can use during an outage."""
    return machines.nearest_alternatives(
        _read_transactions(spark, data_dir), radius_metres
    )


def atm_cash_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2023, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each ATM's daily cash demand for replenishment planning."""
    return models.forecast_withdrawals(
        _read_transactions(spark, data_dir), first_date, days
    )


def atm_inactive_risk_model(
    spark: SparkSession, data_dir: str, first_date: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict the probability that an ATM is inactive from machine, time and weather features."""
    return models.predict_inactivity_risk(
        _read_transactions(spark, data_dir), first_date
    )
