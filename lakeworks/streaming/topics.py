"""Message topic sources. Kafka and folder-backed topics share the same five-column schema."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from lakeworks.session import use_utc
from lakeworks.sources.folders import Folder
from lakeworks.sources.options import read_options
from lakeworks.sources.parquet import read_parquet, stream_parquet, write_parquet

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key binary, msg_value binary"
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

_KAFKA_SCHEME = "kafka://"
_START_METADATA_KEY = "_start"
# Spark's file source ignores a file that is this much older than the newest it has seen.
_MAX_FILE_AGE = timedelta(days=7)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reading it requires the ``spark-sql-kafka`` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka source columns to ``MESSAGE_SCHEMA``."""
        return kafka_df.selectExpr(
            "`offset` AS msg_offset",
            "`partition` AS msg_partition",
            "`timestamp` AS msg_time",
            "`key` AS msg_key",
            "`value` AS msg_value",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic."""
        use_utc(spark)
        reader = spark.read.format("kafka").options(**self.source_options("earliest"))
        return self.as_messages(reader.load())

    def from_earliest(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset."""
        return self._stream(spark, self.source_options("earliest"))

    def from_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages that arrive after the first run with this checkpoint."""
        return self._stream(spark, self.latest_options(spark, checkpoint))

    def latest_options(self, spark: SparkSession, checkpoint: str) -> dict[str, str]:
        """Return source options that start at the timestamp of this checkpoint's first run.

        The timestamp is persisted in the checkpoint folder. If each query resolved ``latest``
        independently, queries that share a stream would start at different offsets.
        """
        checkpoint_dir = Folder(spark, checkpoint)
        if not (start := checkpoint_dir.read_note(_START_METADATA_KEY)):
            checkpoint_dir.write_note(
                _START_METADATA_KEY, start := [str(time.time_ns() // 1_000_000)]
            )
        start_options = {
            "startingTimestamp": start[0],
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self.source_options("latest") | start_options

    def _stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        use_utc(spark)
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a recorded stream, or a folder that producers append files to."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the topic.

        Payloads are highly compressible, so a file too small to split can still be slow to parse.
        As with Kafka, the ``minPartitions`` option spreads the messages over that many partitions.
        """
        messages_df = read_parquet(spark, self.path, MESSAGE_SCHEMA)
        num_partitions = self.options.get("minPartitions")
        return (
            messages_df.repartition(int(num_partitions), *MESSAGE_ID_COLUMNS)
            if num_partitions
            else messages_df
        )

    def from_earliest(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest message."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.options)

    def from_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages that arrive after the first run with this checkpoint.

        A folder's offset is the set of files it contains. Files present on the first run are
        recorded in a backlog table in the checkpoint folder and excluded with an anti join. Later
        files are read, even if they arrive while the stream is stopped. Files that already exceeded
        Spark's maximum file age are skipped without being opened.
        """
        checkpoint_dir = Folder(spark, checkpoint)
        backlog_path = f"{checkpoint}/backlog"
        file_path = col("_metadata.file_path").alias("file")
        modified_at = unix_seconds("_metadata.file_modification_time")
        if not (start := checkpoint_dir.read_note(_START_METADATA_KEY)):
            files_df = spark.read.format("binaryFile").load(self.path)
            backlog_df = write_parquet(
                files_df.select(file_path, modified_at.alias("changed")), backlog_path
            )
            checkpoint_dir.write_note(
                _START_METADATA_KEY,
                start := [str(backlog_df.groupBy().max().first()[0] or 0)],
            )
        cutoff = int(start[0]) - _MAX_FILE_AGE.total_seconds()
        recent_df = (
            self.from_earliest(spark)
            .filter(modified_at >= cutoff)
            .select("*", file_path)
        )
        return recent_df.join(
            read_parquet(spark, backlog_path, "file string"), "file", "anti"
        ).drop("file")


Topic = KafkaTopic | FolderTopic
StartPosition = Literal["earliest", "latest"]


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, else a ``FolderTopic``."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(
            f"Expected {_KAFKA_SCHEME}host:port/topic, but got {address!r}"
        )
    return KafkaTopic(servers, name, options or {})


def subscribe(
    spark: SparkSession,
    address: str,
    start: StartPosition,
    checkpoint: str,
    options_file: str | None = None,
) -> DataFrame:
    """Stream the topic at ``address``. ``start`` only applies to a new checkpoint."""
    topic = open_topic(address, read_options(options_file))
    return (
        topic.from_latest(spark, checkpoint)
        if start == "latest"
        else topic.from_earliest(spark)
    )
