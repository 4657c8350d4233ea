"""Streaming jobs that incrementally maintain tables from the clickstream.

Clicks arrive up to a day late and none may be dropped, so a watermark cannot be used to evict
state. State that grows with click volume is kept in date-partitioned tables instead: each batch
reads and writes only the affected partitions, and is pre-aggregated before any shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_trunc,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.parsing import digest
from lakeworks.operators.merge import plan_upsert, filter_new_rows
from lakeworks.operators.timelines import merge_sessions, build_session_fragments
from lakeworks.plans.clicks.conversion import conversion_metrics
from lakeworks.plans.clicks.messages import (
    BOOKING_FLOW,
    CLICK_SCHEMA,
    BookingFlow,
    filter_attributable,
    click_time,
    flatten,
    messages_to_actions,
)
from lakeworks.plans.clicks.pages import SESSION_GAP
from lakeworks.session import run_concurrently
from lakeworks.sources.folders import Folder
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import (
    bind_output_to_checkpoint,
    limit_state_partitions,
    start_foreach_batch,
    write_batch,
)
from lakeworks.workspace import materialize

_SESSION_SUM_COLUMNS = ("click_count", "presses")
# Tracks the maximum number of days between the start and end dates of any stored session.
_LONGEST_SESSION_METADATA_KEY = "_longest_session"


def open_click_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of deduplicated clicks, keyed by the payload hash ``digest``."""
    return PartitionedTable(
        spark, path, f"{CLICK_SCHEMA}, digest binary", click_time(), "day"
    )


def start_deduplication(
    messages: DataFrame, table: str, quarantine: str, checkpoint: str, every: str
) -> StreamingQuery:
    """Write clicks deduplicated by payload, and quarantine those without a valid timestamp."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        payloads = batch.groupBy("msg_value").agg(
            F.min("msg_time").alias("first_seen"), count("*").alias("messages")
        )
        has_timestamp = click_time().isNotNull()
        clicks = materialize(
            flatten(payloads, keep=payloads.columns)
            .withColumn("digest", digest("msg_value"))
            .withColumn("msg_value", when(~has_timestamp, col("msg_value")))
        )
        target = open_click_table(spark, table)
        new_clicks = filter_new_rows(
            target, clicks.filter(has_timestamp), ["digest"], key_fixes_time=True
        )
        invalid_payloads = clicks.filter(~has_timestamp).select(*payloads.columns)
        run_concurrently(
            spark,
            lambda: target.append(new_clicks),
            lambda: write_batch(invalid_payloads, batch_id, quarantine),
        )

    bind_output_to_checkpoint(messages.sparkSession, quarantine, checkpoint)
    return start_foreach_batch(messages, process_batch, checkpoint, every)


def open_session_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the session table; ``batch_id`` is the batch that last wrote each row."""
    schema = """customer_id bigint, session_start timestamp, session_end timestamp,
        click_count bigint, presses bigint, batch_id bigint"""
    return PartitionedTable(spark, path, schema, "session_end", "day")


def merge_into_sessions(
    sessions: PartitionedTable,
    actions: DataFrame,
    batch_id: int,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Merge a batch of actions into the session table, skipping a batch that is already applied."""
    sessions.recover()
    action_counts = filter_attributable(actions).selectExpr(
        "*", "1 AS click_count", "int(is_press) AS presses"
    )
    fragments = materialize(
        build_session_fragments(
            action_counts, ["customer_id"], "time", gap, _SESSION_SUM_COLUMNS
        )
    )
    metadata = Folder(sessions.spark, sessions.path)
    [max_days] = map(
        int,
        metadata.read_note(_LONGEST_SESSION_METADATA_KEY)
        or [_get_max_session_days(sessions.read())],
    )
    affected_sessions = _find_sessions_within_gap(sessions, fragments, gap, max_days)
    affected_partitions = sessions.partitions_of(affected_sessions.union(fragments))
    existing = sessions.read(affected_partitions)
    if affected_partitions and existing.filter(col("batch_id") == batch_id).isEmpty():
        combined = existing.drop("batch_id").unionByName(fragments)
        merged = merge_sessions(combined, ["customer_id"], gap, _SESSION_SUM_COLUMNS)
        merged = merged.withColumn("batch_id", lit(batch_id).cast("bigint"))
        staged = sessions.stage(sessions.cluster(merged))
        metadata.write_note(
            _LONGEST_SESSION_METADATA_KEY,
            [str(max(max_days, _get_max_session_days(staged)))],
        )
        sessions.publish(affected_partitions)


def _get_max_session_days(sessions: DataFrame) -> int:
    return sessions.agg(F.max(datediff("session_end", "session_start"))).first()[0] or 0


def _find_sessions_within_gap(
    sessions: PartitionedTable,
    fragments: DataFrame,
    gap: timedelta,
    max_session_days: int,
) -> DataFrame:
    """Return the stored sessions within ``gap`` of a fragment for the same customer.

    Partitions are pruned per fragment, so a click with an outlier timestamp from a wrong device
    clock does not pull in unrelated dates.
    """

    def explode_dates(start_col: str, end_col: str) -> Column:
        return explode(sequence(to_date(start_col), to_date(end_col)))

    range_start = col("session_start") - gap
    range_end = col("session_end") + gap
    ranges = fragments.select(
        "customer_id", range_start.alias("since"), range_end.alias("until")
    )
    ranges = ranges.withColumn("day", explode_dates("since", "until"))
    end_date_ranges = (
        ranges.select("day")
        .distinct()
        .withColumn("last", date_add("day", max_session_days))
    )
    partitions = sessions.partitions_of(
        end_date_ranges.select(explode_dates("day", "last").alias("session_end"))
    )
    return (
        sessions.read(partitions)
        .withColumn("day", explode_dates("session_start", "session_end"))
        .join(ranges, ["customer_id", "day"])
        .filter("session_end >= since AND session_start <= until")
        .select(*fragments.columns)
    )


def start_sessions(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    every: str,
    flow: BookingFlow = BOOKING_FLOW,
) -> StreamingQuery:
    """Maintain customer sessions, including open ones; a late click can merge two sessions."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_sessions(
            open_session_table(batch.sparkSession, table), batch, batch_id
        )

    bind_output_to_checkpoint(messages.sparkSession, table, checkpoint)
    return start_foreach_batch(
        messages_to_actions(messages, flow), merge_batch, checkpoint, every
    )


def open_hourly_conversion_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of conversion metrics per hour and operating system."""
    schema = """hour_start timestamp, os string, click_count bigint, visits bigint, presses bigint,
        conversion_ratio double"""
    return PartitionedTable(spark, path, schema, "hour_start", "month")


def start_hourly_conversion(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    every: str,
    flow: BookingFlow = BOOKING_FLOW,
) -> StreamingQuery:
    """Upsert visits, presses and conversion per hour and OS; late clicks update their hour.

    The running aggregates are small enough for Spark's state store: 24 rows per day per OS.
    """
    hourly_metrics = (
        messages_to_actions(messages, flow)
        .filter("time IS NOT NULL")
        .groupBy(date_trunc("hour", "time").alias("hour_start"), "os")
        .agg(count("*").alias("click_count"), *conversion_metrics())
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        target = open_hourly_conversion_table(updates.sparkSession, table)
        # An hour's click count increases monotonically, so it serves as the row version.
        key_cols = ["hour_start", "os"]
        version_col = "click_count"
        plan_upsert(
            target, updates, key_cols, version_col, locate=target.partitions_of
        ).apply()

    with limit_state_partitions(messages.sparkSession):
        return start_foreach_batch(
            hourly_metrics, upsert_batch, checkpoint, every, output_mode="update"
        )
