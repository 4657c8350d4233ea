"""Retail queries, each of which runs on a directory of Parquet tables.

Streaming queries process the recorded topic and then terminate. Each query writes any output to a
new temporary path in the shared folder.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.profiling import find_duplicate_keys
from lakeworks.plans.retail import (
    archive,
    delivery,
    invoices,
    kpi_tables,
    kpis,
    products,
    streams,
)
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.parquet import read_table, table_path, write_parquet
from lakeworks.streaming.sinks import TRIGGER_ONCE
from lakeworks.streaming.supervision import run_streaming_queries
from lakeworks.streaming.topics import MESSAGE_ID_COLUMNS, FolderTopic
from lakeworks.workspace import make_temp_path


def _open_invoice_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "invoice_messages"))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_archive", invoices.INVOICE_SCHEMA)


def _run_kpi_feed(
    spark: SparkSession, data_dir: str, feed: streams.KpiFeed
) -> DataFrame:
    folder = make_temp_path(spark, "kpis")
    messages = _open_invoice_topic(data_dir).from_earliest(spark)
    feed.start(
        messages, f"{folder}/windows", f"{folder}/checkpoint", every=TRIGGER_ONCE
    ).awaitTermination()
    return feed.read(spark, f"{folder}/windows")


def retail_kpi_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the invoice summary and both KPI feeds concurrently, and reconcile them per minute."""
    folder = make_temp_path(spark, "retail")
    messages = _open_invoice_topic(data_dir).from_earliest(spark)
    streams.run_kpi_app(
        messages, f"{folder}/output", f"{folder}/checkpoints", every=TRIGGER_ONCE
    )
    return streams.reconcile_kpi_app(spark, f"{folder}/output")


def invoice_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each invoice with its signed total cost, total quantity and type flags."""
    folder = make_temp_path(spark, "summary")
    messages = _open_invoice_topic(data_dir).from_earliest(spark)
    query = streams.start_summary(
        messages, f"{folder}/rows", f"{folder}/checkpoint", every=TRIGGER_ONCE
    )
    query.awaitTermination()
    return streams.read_summary(spark, f"{folder}/rows").drop(*MESSAGE_ID_COLUMNS)


def kpis_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four sales KPIs of each closed one-minute window to JSON files."""
    return _run_kpi_feed(spark, data_dir, streams.MINUTE_KPIS)


def kpis_by_minute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three per-country sales KPIs of each closed one-minute window to JSON files."""
    return _run_kpi_feed(spark, data_dir, streams.MINUTE_COUNTRY_KPIS)


def kpis_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-country sales KPIs over a ten-minute window that slides every minute."""
    window_kpis = _run_kpi_feed(spark, data_dir, streams.SLIDING_COUNTRY_KPIS)
    return window_kpis.withColumnRenamed("OPM", "invoices")


def kpi_files_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both KPI feeds with nested windows, load them, and compute hourly country shares."""
    folder = make_temp_path(spark, "kpi_files")
    messages = _open_invoice_topic(data_dir).from_earliest(spark)
    feeds = {"by_time": kpi_tables.TIME_FEED, "by_country": kpi_tables.COUNTRY_FEED}
    run_streaming_queries(
        {
            name: partial(
                feed.start,
                messages,
                f"{folder}/{name}",
                f"{folder}/state/{name}",
                TRIGGER_ONCE,
            )
            for name, feed in feeds.items()
        }
    )
    database = CatalogDatabase.scratch(spark, "kpis")
    kpi_tables.load_kpi_files(database, f"{folder}/by_time", f"{folder}/by_country")
    return kpi_tables.compute_hourly_country_shares(database)


def kpis_ten_minute_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 1, 12),
    minutes: int = 10,
) -> DataFrame:
    """Write the overall and per-country KPIs of one interval as separate JSON reports."""
    summaries = invoices.summarize_messages(_open_invoice_topic(data_dir).read(spark))
    return kpis.write_interval_report(
        summaries, start, minutes, make_temp_path(spark, "kpi_report")
    )


def invoice_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late invoices reach the broker, to help tune the watermark delay."""
    return delivery.profile_lateness(_open_invoice_topic(data_dir).read(spark))


def invoice_lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the invoices and volume dropped from the per-minute KPIs for each watermark delay."""
    return delivery.estimate_lateness_losses(_open_invoice_topic(data_dir).read(spark))


def invoice_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's nested invoices into a Parquet table of line items."""
    line_items = invoices.extract_line_items(_open_invoice_topic(data_dir).read(spark))
    return write_parquet(line_items, make_temp_path(spark, "invoice_lines"))


def invoice_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, merge in new invoices from the topic, and return an overview."""
    invoice_archive = archive.InvoiceArchive(
        spark, make_temp_path(spark, "invoice_archive")
    )
    invoice_archive.load(_read_archive(spark, data_dir))
    invoice_archive.merge(_open_invoice_topic(data_dir).read(spark))
    return invoice_archive.overview()


def invoice_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice numbers in the archive, distinguishing exact copies from conflicts."""
    return find_duplicate_keys(_read_archive(spark, data_dir), "invoice_no")


def kpis_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's sales KPIs by month, weekday and hour to show seasonality."""
    return kpis.compute_seasonal_kpis(
        invoices.summarize_invoices(_read_archive(spark, data_dir))
    )


def sales_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 3, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each country's daily sales volume from the archived invoices."""
    return archive.forecast_sales_volume(
        _read_archive(spark, data_dir), first_date, days
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, units returned, return rate and net sales per product."""
    return products.compute_return_rates(_read_archive(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List the best-selling products for each country and month."""
    return products.find_best_sellers(_read_archive(spark, data_dir), count)


def frequent_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products on the most line items, using approximate counts in bounded memory."""
    return products.find_frequent_products(_read_archive(spark, data_dir))


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that are ordered together, with their lift."""
    return products.compute_pair_affinity(_read_archive(spark, data_dir), min_baskets)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product itemsets of any size that are frequently ordered together."""
    return products.find_frequent_itemsets(_read_archive(spark, data_dir))
