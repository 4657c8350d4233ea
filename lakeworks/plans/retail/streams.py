"""Structured Streaming queries on the invoice topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.parsing import digest
from lakeworks.operators.merge import filter_new_rows
from lakeworks.plans.retail.invoices import SUMMARY_SCHEMA, summarize_messages
from lakeworks.plans.retail.kpis import (
    COUNTRY_KPIS,
    TIME_KPIS,
    compute_kpis,
    aggregate_window_totals,
)
from lakeworks.sources.parquet import read_parquet
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.sources.text_files import read_json_lines
from lakeworks.streaming import sinks
from lakeworks.streaming.supervision import run_streaming_queries
from lakeworks.streaming.topics import MESSAGE_ID_COLUMNS
from lakeworks.workspace import materialize


def start_summary(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    every: str = "1 minute",
    printed_rows: int | None = None,
) -> StreamingQuery:
    """Start streaming invoice summaries, with their message IDs, to the console and a table."""
    summaries = summarize_messages(messages, keep=MESSAGE_ID_COLUMNS)
    return sinks.to_console_and_table(
        summaries, folder, checkpoint, every, printed_rows
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invoice summaries written by ``start_summary``."""
    schema = f"msg_partition int, msg_offset bigint, {SUMMARY_SCHEMA}"
    return read_parquet(spark, folder, schema).drop("batch_id")


@dataclass(frozen=True)
class KpiFeed:
    """A JSON Lines feed that appends each time window's KPIs once, when the window closes.

    Attributes:
        by_country: Whether to group by country, which omits the average transaction size.
        length: The window duration.
        slide: The slide interval for sliding windows, or None for tumbling windows.
        lateness: The watermark delay, i.e. how long a window accepts late invoices.
        as_text: Whether amounts and rates are formatted strings instead of unrounded numbers.
        nested: Whether window bounds are written as a ``window`` struct of ``start`` and ``end``.
    """

    by_country: bool = False
    length: str = "1 minute"
    slide: str | None = None
    lateness: str = "1 minute"
    as_text: bool = True
    nested: bool = False

    def compute(self, summaries: DataFrame) -> DataFrame:
        """Compute the windowed KPIs from a batch or streaming DataFrame of invoice summaries."""
        group_by, kpi_names = (
            (["country"], COUNTRY_KPIS) if self.by_country else ([], TIME_KPIS)
        )
        window_totals = aggregate_window_totals(
            summaries,
            *group_by,
            length=self.length,
            slide=self.slide,
            lateness=self.lateness,
        )
        return compute_kpis(window_totals, kpi_names, self.as_text)

    def start(
        self, messages: DataFrame, folder: str, checkpoint: str, every: str = "1 minute"
    ) -> StreamingQuery:
        """Start the feed on a stream of messages. The state of open windows is checkpointed."""
        return self.write(summarize_messages(messages), folder, checkpoint, every)

    def write(
        self, summaries: DataFrame, folder: str, checkpoint: str, every: str
    ) -> StreamingQuery:
        """Like ``start``, but for a stream of invoice summaries."""
        with sinks.limit_state_partitions(summaries.sparkSession):
            return sinks.start_json_sink(
                self._as_stored(summaries), folder, checkpoint, every
            )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the KPIs of the windows that have closed so far."""
        schema = self._as_stored(spark.createDataFrame([], SUMMARY_SCHEMA)).schema
        df = read_json_lines(spark, folder, schema)
        bounds = ["window.start AS window_start", "window.end AS window_end"]
        return df.selectExpr(*bounds, "* EXCEPT (window)") if self.nested else df

    def _as_stored(self, summaries: DataFrame) -> DataFrame:
        df = self.compute(summaries)
        window = expr("struct(window_start AS start, window_end AS end) AS window")
        return (
            df.select(window, "*").drop("window_start", "window_end")
            if self.nested
            else df
        )


MINUTE_KPIS = KpiFeed()
MINUTE_COUNTRY_KPIS = KpiFeed(by_country=True)
SLIDING_COUNTRY_KPIS = KpiFeed(
    by_country=True, length="10 minutes", slide="1 minute", as_text=False
)


def run_kpi_app(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    every: str = "1 minute",
    printed_rows: int | None = None,
) -> None:
    """Run the invoice summary, per-minute KPI and per-country KPI queries on one message stream.

    Each query has its own subdirectory under ``output_dir`` and ``checkpoint_dir``. If one fails,
    all are stopped and the exception is raised.
    """
    summaries = summarize_messages(messages, keep=MESSAGE_ID_COLUMNS)
    query_starters = {
        "summary": partial(sinks.to_console_and_table, printed_rows=printed_rows),
        "kpis_by_time": MINUTE_KPIS.write,
        "kpis_by_country": MINUTE_COUNTRY_KPIS.write,
    }
    run_streaming_queries(
        {
            name: partial(
                start_query,
                summaries,
                f"{output_dir}/{name}",
                f"{checkpoint_dir}/{name}",
                every,
            )
            for name, start_query in query_starters.items()
        }
    )


def reconcile_kpi_app(spark: SparkSession, output_dir: str) -> DataFrame:
    """Join the three outputs of ``run_kpi_app`` by minute. Open windows have null KPIs."""
    summary = (
        read_summary(spark, f"{output_dir}/summary")
        .groupBy(date_trunc("minute", "timestamp").alias("window_start"))
        .agg(
            count("*").alias("summary_rows"), F.sum("total_cost").alias("summary_cost")
        )
    )
    by_time = MINUTE_KPIS.read(spark, f"{output_dir}/kpis_by_time")
    by_country = (
        MINUTE_COUNTRY_KPIS.read(spark, f"{output_dir}/kpis_by_country")
        .groupBy("window_start")
        .agg(count("*").alias("country_rows"), F.sum("OPM").alias("country_opm"))
    )
    by_time = by_time.select("window_start", "OPM", "total_sale_volume")
    return summary.join(by_time, "window_start", "left").join(
        by_country, "window_start", "left"
    )


class CountryTotals:
    """Running sales totals per country, deduplicated by message payload.

    The digests of processed payloads are partitioned by invoice date. A duplicate has the same
    date as its original, so each batch scans only the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        totals_schema = """country string, invoices bigint, order_count bigint, return_count bigint,
            total_sale_volume decimal(38,4), batch_id bigint"""
        digest_schema = "digest binary, timestamp timestamp"
        self._totals = PartitionedTable(spark, f"{folder}/totals", totals_schema)
        self._counted = PartitionedTable(
            spark, f"{folder}/counted", digest_schema, "timestamp", "day"
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read().drop("batch_id")

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals, skipping duplicates and invoices without a number.

        The totals are written first, tagged with ``batch_id``, to make retries idempotent. A batch
        replayed after a restart finds its ID there and only appends the missing digests.
        """
        self._totals.recover()
        payloads = (
            messages.select("msg_value")
            .distinct()
            .withColumn("digest", digest("msg_value"))
        )
        invoices = summarize_messages(payloads, keep=["digest"])
        invoices = materialize(invoices.filter("invoice_no IS NOT NULL"))
        new_invoices = materialize(
            filter_new_rows(self._counted, invoices, ["digest"], key_fixes_time=True)
        )
        if self._totals.read().filter(col("batch_id") == batch_id).isEmpty():
            current_totals = self.read()
            increments = new_invoices.select(
                "country", lit(1), "is_order", "is_return", "total_cost"
            )
            sums = [
                F.sum(name).alias(name)
                for name in current_totals.drop("country").columns
            ]
            updated_totals = (
                current_totals.union(increments).groupBy("country").agg(*sums)
            )
            self._totals.replace_all(
                updated_totals.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
        self._counted.append(new_invoices)


def start_country_totals(
    messages: DataFrame, folder: str, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start a streaming query that updates the ``CountryTotals`` in ``folder`` per micro-batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        CountryTotals(batch.sparkSession, folder).add(batch, batch_id)

    sinks.bind_output_to_checkpoint(messages.sparkSession, folder, checkpoint)
    return sinks.start_foreach_batch(messages, process_batch, checkpoint, every)
