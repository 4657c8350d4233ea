"""A small state table and an event-time clock, persisted between micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sources.folders import Folder
from lakeworks.sources.parquet import read_parquet, write_parquet

MIN_EVENT_TIME = -(1 << 60)
_CLOCK_METADATA_KEY = "_clock"


class BatchState:
    """State for one micro-batch, for results that depend on all keys or on the absence of events.

    Writes alternate between two directories, so a batch replayed after a restart reads the same
    state as its first attempt.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, schema: str, batch_id: int
    ) -> None:
        previous_path, self._next = (
            f"{state_dir}/{n % 2}" for n in (batch_id - 1, batch_id)
        )
        if batch_id:
            self.rows = read_parquet(spark, previous_path, schema)
            self.clock = int(
                Folder(spark, previous_path).read_note(_CLOCK_METADATA_KEY)[0]
            )
        else:
            self.rows = spark.createDataFrame([], schema)
            self.clock = MIN_EVENT_TIME

    def hand_on(self, state_df: DataFrame, clock: int) -> None:
        """Save the state rows and event-time clock for the next batch."""
        write_parquet(state_df.select(*self.rows.columns), self._next)
        Folder(state_df.sparkSession, self._next).write_note(
            _CLOCK_METADATA_KEY, [str(clock)]
        )
