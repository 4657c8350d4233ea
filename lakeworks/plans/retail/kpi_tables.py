"""Load the JSON output of the two KPI feeds into typed tables and report on them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc, lit, min_by, replace, struct

from lakeworks.operators.audit import require_same_rows
from lakeworks.plans.retail.kpis import TIME_KPIS
from lakeworks.plans.retail.streams import KpiFeed
from lakeworks.session import run_concurrently
from lakeworks.sources.catalog import CatalogDatabase

TIME_FEED = KpiFeed(nested=True)
COUNTRY_FEED = KpiFeed(by_country=True, nested=True)
TIME_TABLE = "kpis_by_time"
COUNTRY_TABLE = "kpis_by_country"


def load_kpi_files(
    database: CatalogDatabase, time_folder: str, country_folder: str
) -> None:
    """Overwrite both KPI tables from their JSON folders, casting formatted amounts to decimals.

    The job fails if the per-country ``OPM`` of any minute does not sum to the overall ``OPM``.
    """

    def load_feed(feed: KpiFeed, folder: str, table: str) -> None:
        df = feed.read(database.spark, folder)
        amount_columns = [
            name for name, dtype in df.dtypes if name in TIME_KPIS and dtype == "string"
        ]
        decimal_casts = {
            name: replace(name, lit(",")).cast("decimal(38,2)")
            for name in amount_columns
        }
        database.replace(table, df.withColumns(decimal_casts))

    run_concurrently(
        database.spark,
        partial(load_feed, TIME_FEED, time_folder, TIME_TABLE),
        partial(load_feed, COUNTRY_FEED, country_folder, COUNTRY_TABLE),
    )
    overall_opm = database.read(TIME_TABLE).select("window_start", "OPM")
    summed_country_opm = database.read(COUNTRY_TABLE).groupBy("window_start").sum("OPM")
    require_same_rows(
        "The sum of the countries' orders per minute", overall_opm, summed_country_opm
    )


def compute_hourly_country_shares(database: CatalogDatabase) -> DataFrame:
    """Compute invoice count, sales volume, volume share and peak minute per hour and country."""
    hour = date_trunc("hour", "window_start").alias("hour_start")
    volume = F.sum("total_sale_volume")
    overall_volume = (
        database.read(TIME_TABLE).groupBy(hour).agg(volume.alias("overall"))
    )
    by_country = database.read(COUNTRY_TABLE).groupBy(hour, "country")
    by_country = by_country.agg(
        count("*").alias("minutes"),
        F.sum("OPM").alias("invoices"),
        volume.alias("total_sale_volume"),
        min_by("window_start", struct(-col("OPM"), "window_start")).alias(
            "peak_minute"
        ),
    )
    return by_country.join(overall_volume, "hour_start", "left").selectExpr(
        *by_country.drop("peak_minute").columns,
        "try_divide(double(total_sale_volume), double(overall)) AS volume_share",
        "peak_minute",
    )
