"""CLI commands for the online retail jobs.

``topic`` is ``kafka://host:port/name`` or a Parquet path, and ``options_file`` holds the source
options. ``every`` is the trigger interval, or ``once`` to stop when the topic is drained.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.retail import kpi_tables, kpis, streams
from lakeworks.plans.retail.alerts import SalesAlerts
from lakeworks.plans.retail.archive import InvoiceArchive
from lakeworks.plans.retail.invoices import INVOICE_SCHEMA, summarize_messages
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.options import read_options
from lakeworks.sources.parquet import read_parquet
from lakeworks.streaming.topics import StartPosition, open_topic, subscribe


def kpi_app(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoints: str,
    every: str = "1 minute",
    start: StartPosition = "latest",
    printed_rows: int | None = None,
    options_file: str | None = None,
) -> None:
    """Print the invoice summary, and append per-minute and per-country KPIs to JSON directories."""
    messages = subscribe(spark, topic, start, checkpoints, options_file)
    streams.run_kpi_app(messages, output, checkpoints, every, printed_rows)


def reconcile(spark: SparkSession, output: str) -> DataFrame:
    """Reconcile the three outputs of kpi_app per minute, most recent first."""
    return streams.reconcile_kpi_app(spark, output).orderBy(
        "window_start", ascending=False
    )


def kpi_feed(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    start: StartPosition = "latest",
    by_country: bool = False,
    length: str = "1 minute",
    slide: str | None = None,
    lateness: str = "1 minute",
    as_text: bool = False,
    nested: bool = False,
    options_file: str | None = None,
) -> None:
    """Append KPIs over tumbling or sliding windows of any length to a JSON directory."""
    messages = subscribe(spark, topic, start, checkpoint, options_file)
    feed = streams.KpiFeed(by_country, length, slide, lateness, as_text, nested)
    feed.start(messages, folder, checkpoint, every).awaitTermination()


def load_kpis(
    spark: SparkSession, by_time: str, by_country: str, database: str
) -> DataFrame:
    """Load two kpi_feed --nested --as-text outputs into tables and return hourly country shares."""
    target = CatalogDatabase.open(spark, database)
    kpi_tables.load_kpi_files(target, by_time, by_country)
    return kpi_tables.compute_hourly_country_shares(target)


def alerts(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    start: StartPosition = "latest",
    baseline_minutes: int = SalesAlerts.baseline_minutes,
    min_baseline: float = SalesAlerts.min_baseline,
    factor: float = SalesAlerts.factor,
    options_file: str | None = None,
) -> None:
    """Write an alert for each minute whose orders surge or drop relative to the trailing average."""
    messages = subscribe(spark, topic, start, checkpoint, options_file)
    rule = SalesAlerts(baseline_minutes, min_baseline, factor)
    rule.start(messages, folder, checkpoint, every).awaitTermination()


def country_totals(
    spark: SparkSession,
    topic: str,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    start: StartPosition = "earliest",
    options_file: str | None = None,
) -> None:
    """Maintain running sales totals per country, deduplicating redelivered invoices."""
    messages = subscribe(spark, topic, start, checkpoint, options_file)
    streams.start_country_totals(messages, folder, checkpoint, every).awaitTermination()


def report(
    spark: SparkSession,
    topic: str,
    start: datetime,
    output: str,
    minutes: int = 10,
    options_file: str | None = None,
) -> None:
    """Write the per-minute and per-country KPIs for one interval as two JSON reports."""
    messages = open_topic(topic, read_options(options_file)).read(spark)
    kpis.write_interval_report(summarize_messages(messages), start, minutes, output)


def create_archive(spark: SparkSession, invoices: str, archive: str) -> None:
    """Initialize an archive from a Parquet table of historical invoices."""
    InvoiceArchive(spark, archive).load(read_parquet(spark, invoices, INVOICE_SCHEMA))


def merge_archive(
    spark: SparkSession, topic: str, archive: str, options_file: str | None = None
) -> None:
    """Insert invoices from the topic that are not yet in the archive."""
    InvoiceArchive(spark, archive).merge(
        open_topic(topic, read_options(options_file)).read(spark)
    )
