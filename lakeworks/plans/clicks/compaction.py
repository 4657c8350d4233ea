"""Compact small files of landed messages into a raw archive partitioned by click date."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from lakeworks.operators.audit import require_same_count
from lakeworks.plans.clicks.landing import LANDED_SCHEMA
from lakeworks.plans.clicks.messages import click_time, flatten
from lakeworks.session import setting, use_utc
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.streaming.sinks import (
    TRIGGER_ONCE,
    bind_output_to_checkpoint,
    start_foreach_batch,
)
from lakeworks.workspace import materialize


def open_raw_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the archive table; ``batch_id`` identifies the compaction batch that added each row."""
    schema = f"click_date date, {LANDED_SCHEMA}, batch_id bigint"
    return PartitionedTable(spark, path, schema, "click_date", "day")


def compact_landed(
    spark: SparkSession, landing_dir: str, archive_dir: str, file_size: str = "256m"
) -> None:
    """Archive the landing files that have been fully written since the last run.

    Only date partitions with new messages are rewritten, as compressed files of up to roughly
    ``file_size``. Retries are idempotent: rerunning an interrupted batch replaces its own rows.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = open_raw_archive(batch.sparkSession, archive_dir)
        observation = Observation()
        incoming = materialize(batch.observe(observation, count("*").alias("messages")))
        table.recover()
        partitions = table.partitions_of(incoming)
        existing = table.read(partitions).filter(col("batch_id") != batch_id)
        merged = existing.unionByName(incoming.withColumn("batch_id", lit(batch_id)))
        table.stage(table.cluster(merged))
        added_count = table.count_staged() - existing.count()
        require_same_count(
            "The growth of the archive", observation.get["messages"], added_count
        )
        # Every affected partition has at least one new message, so none can be empty.
        table.publish(partitions, may_empty=False)

    use_utc(spark)
    messages = spark.readStream.schema(LANDED_SCHEMA).json(landing_dir)
    payloads = messages.withColumn("msg_value", col("value"))
    clicks = flatten(payloads, ["timestamp"], keep=messages.columns)
    with_click_date = clicks.select(
        to_date(click_time()).alias("click_date"), *messages.columns
    )
    checkpoint = f"{archive_dir}/_checkpoint"
    bind_output_to_checkpoint(spark, archive_dir, checkpoint)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", file_size):
        query = start_foreach_batch(
            with_click_date, merge_batch, checkpoint, TRIGGER_ONCE
        )
    query.awaitTermination()
