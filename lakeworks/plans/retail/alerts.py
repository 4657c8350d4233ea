"""Alerts on surges and drops in orders per minute (OPM) relative to a trailing average."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.times import time_bucket
from lakeworks.plans.retail.invoices import summarize_messages
from lakeworks.sources.parquet import read_parquet
from lakeworks.streaming import sinks
from lakeworks.streaming.state import BatchState
from lakeworks.workspace import materialize


@dataclass(frozen=True)
class SalesAlerts:
    """Evaluates each closed minute once, including empty ones that a windowed count would not emit.

    Attributes:
        baseline_minutes: Number of preceding minutes to average; empty minutes count as 0.
        min_baseline: Minimum baseline required to raise an alert; must be positive.
        factor: Alert when a minute is more than this many times above or below the baseline.
        lateness_minutes: Number of minutes to wait for late invoices before closing a minute.
    """

    baseline_minutes: int = 30
    min_baseline: float = 1.0
    factor: float = 2.0
    lateness_minutes: int = 1

    def start(
        self,
        messages: DataFrame,
        output_dir: str,
        checkpoint: str,
        every: str = "1 minute",
    ) -> StreamingQuery:
        """Append each alert to the table in ``output_dir``, in the batch that closes its minute."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            schema = "minute bigint, OPM bigint"
            state = BatchState(
                batch.sparkSession, f"{checkpoint}/minutes", schema, batch_id
            )
            minute = col("minute")
            prev_watermark = state.clock
            counts = (
                batch.filter(minute >= prev_watermark)
                .union(state.rows)
                .groupBy("minute")
            )
            counts = materialize(counts.agg(F.sum("OPM").alias("OPM")))
            candidate_watermark = F.max(minute) - self.lateness_minutes
            [watermark] = counts.agg(
                greatest(candidate_watermark, lit(prev_watermark))
            ).first()
            sinks.write_batch(
                self._judge(counts, prev_watermark, watermark), batch_id, output_dir
            )
            state.hand_on(
                counts.filter(minute >= watermark - self.baseline_minutes), watermark
            )

        invoices = summarize_messages(messages).select(
            time_bucket("timestamp", timedelta(minutes=1)).alias("minute"),
            col("invoice_no").isNotNull().cast("bigint").alias("OPM"),
        )
        sinks.bind_output_to_checkpoint(messages.sparkSession, output_dir, checkpoint)
        return sinks.start_foreach_batch(invoices, process_batch, checkpoint, every)

    @staticmethod
    def read(spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the alerts raised so far."""
        schema = "window_start timestamp, alert string, OPM bigint, baseline double"
        return read_parquet(spark, output_dir, schema).drop("batch_id")

    def _judge(
        self, counts: DataFrame, start_minute: int, end_minute: int
    ) -> DataFrame:
        minute = col("minute")
        window_size = self.baseline_minutes
        lagged_counts = counts.withColumn(
            "minute", explode(sequence(minute + 1, minute + window_size))
        )
        closed_minutes = lagged_counts.filter(
            minute.between(start_minute, end_minute - 1)
        ).groupBy("minute")
        with_baseline = (
            closed_minutes.agg(F.sum("OPM").alias("before"))
            .join(counts, "minute", "left")
            .fillna(0)
        )
        # Compare sums instead of means so rounding cannot trigger an alert exactly at the threshold.
        scaled_opm = col("OPM") * window_size
        baseline_sum = col("before")
        alert = when(scaled_opm > baseline_sum * self.factor, "surge").when(
            scaled_opm * self.factor < baseline_sum, "drop"
        )
        return with_baseline.select(
            timestamp_seconds(minute * 60).alias("window_start"),
            alert.alias("alert"),
            "OPM",
            (baseline_sum / window_size).alias("baseline"),
        ).filter(col("alert").isNotNull() & (col("baseline") >= self.min_baseline))
