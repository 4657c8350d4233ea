"""Maintain the historical invoice archive and forecast sales from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, to_date, when

from lakeworks.operators.forecasting import forecast_daily
from lakeworks.operators.merge import first_per_key, insert_new
from lakeworks.plans.retail.invoices import INVOICE_SCHEMA, parse_invoices, total_cost
from lakeworks.session import run_concurrently
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.topics import MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA
from lakeworks.workspace import materialize


class InvoiceArchive:
    """An append-only table of invoices with their nested line items.

    ``is_new`` is true for invoices merged from the topic and false for those in the initial load.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = f"{INVOICE_SCHEMA}, is_new boolean"
        self._spark = spark
        self.invoices = PartitionedTable(
            spark, f"{base_dir}/invoices", schema, "timestamp", "month"
        )
        self.quarantine = PartitionedTable(
            spark, f"{base_dir}/quarantine", MESSAGE_SCHEMA, "msg_time", "day"
        )

    def load(self, invoices: DataFrame) -> None:
        """Overwrite the archived invoices with ``invoices``, without filtering or deduplication."""
        self.invoices.overwrite(invoices.withColumn("is_new", lit(False)))

    def merge(self, messages: DataFrame) -> None:
        """Insert invoices not yet in the archive, using the earliest message per invoice number.

        Messages without a valid invoice number are quarantined. The merge is idempotent.
        """
        has_invoice_no = col("invoice_no").isNotNull()
        parsed = parse_invoices(messages, keep=messages.columns)
        invalid_payload = when(~has_invoice_no, col("msg_value"))
        parsed = materialize(parsed.withColumn("msg_value", invalid_payload))
        deduplicated = first_per_key(
            parsed.filter(has_invoice_no),
            ["invoice_no"],
            ["msg_time", *MESSAGE_ID_COLUMNS],
        )
        deduplicated = deduplicated.withColumn("is_new", lit(True))
        run_concurrently(
            self._spark,
            lambda: insert_new(
                self.invoices, deduplicated, ["invoice_no"], key_fixes_time=False
            ),
            lambda: insert_new(
                self.quarantine, parsed.filter(~has_invoice_no), MESSAGE_ID_COLUMNS
            ),
        )

    def overview(self) -> DataFrame:
        """Return all archived invoices with a line item count and total cost in place of items."""
        return self.invoices.read().select(
            *("invoice_no", "country", "timestamp", "type"),
            array_size("items").alias("item_lines"),
            total_cost().alias("total_cost"),
            "is_new",
        )


def forecast_sales_volume(
    invoices: DataFrame, first_date: date, days: int = 28
) -> DataFrame:
    """Forecast daily sales volume per country starting on ``first_date``, alongside the actuals."""
    sales = invoices.filter("country IS NOT NULL AND timestamp IS NOT NULL").select(
        col("country").alias("series"),
        to_date("timestamp").alias("date"),
        total_cost().alias("value"),
    )
    forecast = forecast_daily(sales, first_date, days)
    return forecast.toDF("country", "forecast_date", "actual_volume", "forecast_volume")
