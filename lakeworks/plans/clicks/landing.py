"""Ingest the raw click topic into the data lake's landing zone and flatten the landed messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.parsing import decode_utf8
from lakeworks.plans.clicks.messages import CLICK_SCHEMA, flatten
from lakeworks.sources.text_files import export_csv, read_exported_csv, read_json_lines
from lakeworks.streaming.sinks import start_json_sink

LANDED_SCHEMA = "key string, value string"

log = logging.getLogger(__name__)


def to_landed_schema(messages: DataFrame) -> DataFrame:
    """Decode each message's ``key`` and ``value`` as UTF-8 strings, without parsing them."""
    return messages.select(
        decode_utf8("msg_key").alias("key"), decode_utf8("msg_value").alias("value")
    )


def start_landing(
    messages: DataFrame, folder: str, checkpoint: str, every: str = "0 seconds"
) -> StreamingQuery:
    """Append every message to a JSON Lines directory, unparsed to avoid data loss."""
    return start_json_sink(to_landed_schema(messages), folder, checkpoint, every)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed messages as ``key`` and ``value`` columns."""
    return read_json_lines(spark, folder, LANDED_SCHEMA)


def flatten_landed(
    spark: SparkSession, landing_dir: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Flatten landed messages to headerless CSV, log the row count and return the written rows."""
    clicks = flatten(
        read_landed(spark, landing_dir).withColumnRenamed("value", "msg_value")
    )
    row_count = export_csv(clicks, output_dir, single_file)
    log.info("Flattened %d click records into %s", row_count, output_dir)
    return read_exported_csv(spark, output_dir, CLICK_SCHEMA)
