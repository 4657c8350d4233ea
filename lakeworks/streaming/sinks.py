"""Sinks for streaming queries.

Every sink takes a checkpoint location and a trigger interval, ``every``, such as ``1 minute`` or
``0 seconds`` to process messages as soon as they arrive. With ``TRIGGER_ONCE``, the query
processes all available data and then stops.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeworks.session import setting
from lakeworks.sources.console import print_rows
from lakeworks.sources.folders import Folder
from lakeworks.sources.parquet import write_parquet
from lakeworks.workspace import make_unique_name

TRIGGER_ONCE = "once"

_MAX_STATE_PARTITIONS = 4
_STREAM_ID_METADATA_KEY = "_stream"
_OWNER_METADATA_KEY = "_written_by"


class CheckpointMismatchError(RuntimeError):
    """The output was written from a different checkpoint, so its batch IDs are not comparable."""


def bind_output_to_checkpoint(
    spark: SparkSession, output_path: str, checkpoint: str
) -> None:
    """Bind an output that relies on batch IDs to one checkpoint, and reject any other.

    A new checkpoint restarts batch IDs at 0, so its batches would be treated as replays and lost.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    output_dir = Folder(spark, output_path)
    stream_id = checkpoint_dir.read_note(_STREAM_ID_METADATA_KEY)
    owner_id = output_dir.read_note(_OWNER_METADATA_KEY)
    if owner_id and owner_id != stream_id:
        raise CheckpointMismatchError(
            f"{output_path} was not written from the checkpoint at {checkpoint}"
        )
    if not stream_id:
        checkpoint_dir.write_note(
            _STREAM_ID_METADATA_KEY, stream_id := [make_unique_name("stream")]
        )
    if not owner_id:
        output_dir.write_note(_OWNER_METADATA_KEY, stream_id)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the number of state store partitions for queries started inside the ``with`` block.

    Use this for low-cardinality aggregations, such as by minute or country. Reads and partial
    aggregation still use the whole cluster. With the usual hundreds of partitions, each state
    store would write checkpoint files in every batch despite holding almost no rows.
    """
    return setting(spark, "spark.sql.shuffle.partitions", _MAX_STATE_PARTITIONS)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if every == TRIGGER_ONCE else {"processingTime": every}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_json_sink(
    rows: DataFrame, folder: str, checkpoint: str, every: str
) -> StreamingQuery:
    """Append a stream to a JSON Lines directory, with exactly-once semantics across restarts."""
    bind_output_to_checkpoint(rows.sparkSession, folder, checkpoint)
    writer = rows.writeStream.format("json").options(
        path=folder, ignoreNullFields="false"
    )
    return _start_query(writer.outputMode("append"), checkpoint, every)


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each batch and its ID. The last batch is replayed after a failure."""
    return _start_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(handler),
        checkpoint,
        every,
    )


def write_batch(batch_df: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Write a batch to its own Parquet partition, overwriting it so replays are idempotent."""
    return write_parquet(batch_df, f"{folder}/batch_id={batch_id}")


def to_console_and_table(
    rows: DataFrame,
    folder: str,
    checkpoint: str,
    every: str,
    printed_rows: int | None = None,
) -> StreamingQuery:
    """Write each batch to a Parquet table and print all its rows, or the first ``printed_rows``.

    Spark's built-in console sink would collect the entire batch to the driver.
    """

    def write_and_print(batch_df: DataFrame, batch_id: int) -> None:
        written_df = write_batch(batch_df, batch_id, folder)
        print(f"Batch: {batch_id}")
        print_rows(written_df, printed_rows)

    bind_output_to_checkpoint(rows.sparkSession, folder, checkpoint)
    return start_foreach_batch(rows, write_and_print, checkpoint, every)
