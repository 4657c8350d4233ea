"""Sales KPIs. ``summaries`` is the batch or streaming output of ``invoices.summarize_invoices``.

``OPM`` counts invoices with a non-null ``invoice_no``, including returns. ``total_sale_volume`` and
``average_transaction_size`` are the sum and mean of the signed costs, so both can be negative.
``rate_of_return`` is the share of returns among all invoices.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from lakeworks.functions.money import format_amount, format_quotient, mean_of
from lakeworks.functions.times import to_micros
from lakeworks.session import run_concurrently
from lakeworks.sources.text_files import write_json_lines
from lakeworks.workspace import materialize

TIME_KPIS = ("OPM", "total_sale_volume", "average_transaction_size", "rate_of_return")
COUNTRY_KPIS = ("OPM", "total_sale_volume", "rate_of_return")

# Additive measures behind the KPIs. Unlike means and rates, they can be rolled up by summing.
_TOTALS_EXPRESSIONS = {
    "numbered": "count(invoice_no)",
    "volume": "sum(total_cost)",
    "priced": "count(total_cost)",
    "returned": "sum(is_return)",
    "received": "count(*)",
}
# Spark's watermark starts at 1970, so shift event times forward by about this much for windowing.
_EVENT_TIME_OFFSET = timedelta(days=2000 * 365)


def totals(summaries: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate invoice summaries into the sums and counts that ``compute_kpis`` takes as input."""
    return summaries.groupBy(*group_by).agg(
        *(expr(f"{v} AS {k}") for k, v in _TOTALS_EXPRESSIONS.items())
    )


def roll_up_totals(group_totals: DataFrame, *group_by: Column | str) -> DataFrame:
    """Roll up the output of ``totals`` to a coarser grain."""
    return group_totals.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in _TOTALS_EXPRESSIONS)
    )


def compute_kpis(
    group_totals: DataFrame, kpi_names: Sequence[str] = TIME_KPIS, as_text: bool = False
) -> DataFrame:
    """Replace the ``totals`` columns with KPIs, as unrounded numbers or text like ``-1,234.50``."""
    divide = format_quotient if as_text else mean_of
    kpis = {
        "OPM": col("numbered"),
        "total_sale_volume": format_amount("volume") if as_text else col("volume"),
        "average_transaction_size": divide(col("volume"), col("priced")),
        "rate_of_return": divide(col("returned"), col("received")),
    }
    return group_totals.withColumns({name: kpis[name] for name in kpi_names}).drop(
        *_TOTALS_EXPRESSIONS
    )


def aggregate_window_totals(
    summaries: DataFrame,
    *group_by: str,
    length: str = "1 minute",
    slide: str | None = None,
    lateness: str = "1 minute",
) -> DataFrame:
    """Compute ``totals`` per event-time window (``window_start``, ``window_end``) and group.

    Invoices with a null timestamp are excluded. When streaming, a window closes once an event time
    ``lateness`` past its end is seen, and any invoices that arrive for it afterwards are dropped.
    """
    slide = slide or length
    slide_micros_sql = (
        f"unix_micros(TIMESTAMP '1970-01-01 00:00:00Z' + INTERVAL '{slide}')"
    )
    aligned_offset = expr(
        f"{to_micros(_EVENT_TIME_OFFSET)} DIV {slide_micros_sql} * {slide_micros_sql}"
    )

    def shift_timestamp(column: str, direction: int) -> Column:
        return timestamp_micros(unix_micros(column) + direction * aligned_offset)

    shifted = summaries.filter("timestamp IS NOT NULL").withColumn(
        "timestamp", shift_timestamp("timestamp", 1)
    )
    shifted = shifted.withWatermark("timestamp", lateness)
    window_totals = totals(shifted, window("timestamp", length, slide), *group_by)
    bounds = [
        shift_timestamp(f"window.{bound}", -1).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return window_totals.select(*bounds, *group_by, *_TOTALS_EXPRESSIONS)


def write_interval_report(
    summaries: DataFrame, start: datetime, minutes: int, folder: str
) -> DataFrame:
    """Write the per-minute KPIs of one interval, overall and per country, to two JSON folders.

    A naive ``start`` is treated as UTC. Returns the union of both reports, labeled by ``scope``.
    """
    start = start if start.tzinfo else start.replace(tzinfo=UTC)
    event_time = col("timestamp")
    in_interval = summaries.filter(
        (event_time >= start) & (event_time < start + timedelta(minutes=minutes))
    )
    country_totals = materialize(
        aggregate_window_totals(in_interval, "country").drop("window_end")
    )
    overall_kpis, country_kpis = run_concurrently(
        summaries.sparkSession,
        lambda: write_json_lines(
            compute_kpis(roll_up_totals(country_totals, "window_start")),
            f"{folder}/by_time",
        ),
        lambda: write_json_lines(
            compute_kpis(country_totals, COUNTRY_KPIS), f"{folder}/by_country"
        ),
    )
    return (
        overall_kpis.withColumn("scope", lit("all"))
        .unionByName(
            country_kpis.withColumn("scope", lit("country")), allowMissingColumns=True
        )
        .select("scope", "window_start", "country", *TIME_KPIS)
    )


def compute_seasonal_kpis(summaries: DataFrame) -> DataFrame:
    """Compute the KPIs per month (e.g. 202401), weekday (1 is Monday) and hour of the day."""
    timestamped = summaries.filter("timestamp IS NOT NULL")
    hourly_totals = totals(timestamped, date_trunc("hour", "timestamp").alias("at"))
    periods = hourly_totals.selectExpr(
        """stack(3, 'month', year(at) * 100 + month(at), 'weekday', weekday(at) + 1,
            'hour', hour(at)) AS (period_kind, period)""",
        *_TOTALS_EXPRESSIONS,
    )
    return compute_kpis(
        roll_up_totals(periods, "period_kind", "period")
    ).withColumnRenamed("OPM", "invoices")
