"""Partitioned Parquet tables, updated incrementally by overwriting only changed partitions."""

from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit
from pyspark.sql.types import StructType

from lakeworks.session import setting, use_utc
from lakeworks.sources.folders import Folder

_PARTITION_COLUMN = "period"
_STAGED_ROWS_PATH = "_staged/rows"
_PENDING_PARTITIONS = "_pending"
_NULL_PARTITION = "undated"

# A partition value is the common prefix of the ISO dates in that partition.
_PARTITION_DATE_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


class IncompleteWriteError(RuntimeError):
    """Another writer's partition overwrite is still in progress or was interrupted."""


class PartitionedTable:
    """A Parquet table partitioned by the ``month`` or ``day`` of its ``time`` column.

    Rows with a null time go to the null partition, as do all rows if ``time`` is not given.

    Only one writer at a time is supported. It should call ``recover`` before deciding what to
    write, in case the previous writer was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: Column | str | None = None,
        granularity: str = "day",
    ) -> None:
        use_utc(spark)
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self.time = lit(None).cast("date") if time is None else time
        self._label_format = _PARTITION_DATE_FORMATS[granularity]
        self._label = coalesce(
            date_format(self.time, self._label_format), lit(_NULL_PARTITION)
        )
        self._schema = schema
        self._folder = Folder(spark, path)
        self._folder.create()
        if any(
            len(partition) != len(self._label_format)
            for partition in self.partitions() - {_NULL_PARTITION}
        ):
            raise ValueError(f"The table at {path} is not partitioned by {granularity}")

    def partitions(self) -> set[str]:
        """Return the table's existing partition values."""
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}=") for name in self._folder.names()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self._label).distinct().collect()}

    def partitions_on(self, dates: Collection[date | None]) -> set[str]:
        """Return the partition values for these dates; None maps to the null partition."""
        return {
            day.isoformat()[: len(self._label_format)] if day else _NULL_PARTITION
            for day in dates
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current contents of all partitions, or only the given ones.

        Partitions with an in-progress or interrupted overwrite are read from the staged data.
        """
        pending = set(self._folder.read_note(_PENDING_PARTITIONS) or ())
        selected = self.partitions() | pending
        if partitions is not None:
            selected &= set(partitions)
        paths = [
            f"{self.path}/{_PARTITION_COLUMN}={partition}"
            for partition in sorted(selected - pending)
        ]
        with _limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(self._schema).parquet(*paths)
        if selected_pending := sorted(selected & pending):
            return df.union(self._staged().filter(self._label.isin(selected_pending)))
        return df

    def read_from(self, start_date: date | None) -> DataFrame:
        """Read partitions that may contain rows on or after ``start_date``; empty if it is None."""
        (start_partition,) = self.partitions_on([start_date])
        return self.read(
            [
                partition
                for partition in self.partitions() - {_NULL_PARTITION}
                if partition >= start_partition
            ]
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one task per small partition, several per large one."""
        with_partition_df = df.select(
            *self.columns, self._label.alias(_PARTITION_COLUMN)
        )
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self.cluster(df), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._write(self.cluster(df), "append")

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may itself read from this table.

        The data is fully staged before any partition is modified, so a failure at any point leaves
        either the old data or enough state to complete the write. ``df`` is not repartitioned, so
        call ``cluster`` first if its rows are scattered across many partitions.
        """
        if partitions:
            self.stage(df)
            self.publish(partitions)

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` without modifying the table and read it back (phase one of ``replace``)."""
        if self._folder.read_note(_PENDING_PARTITIONS):
            raise IncompleteWriteError(
                f"Partitions of {self.path} are only partly replaced"
            )
        with _maximize_write_parallelism(df.sparkSession):
            df.select(*self.columns).write.parquet(
                f"{self.path}/{_STAGED_ROWS_PATH}", "overwrite"
            )
        return self._staged()

    def count_staged(self) -> int:
        """Return the staged row count from the Parquet footers."""
        with _enable_aggregate_pushdown(self.spark):
            return self._staged().count()

    def publish(self, partitions: Collection[str], may_empty: bool = True) -> None:
        """Overwrite the given partitions with the staged data (phase two of ``replace``).

        Pass ``may_empty=False`` if every partition has staged rows. This skips the scan of the
        staged data that detects which partitions become empty.
        """
        self._folder.write_note(_PENDING_PARTITIONS, sorted(partitions))
        self.recover(may_empty)

    def replace_all(self, df: DataFrame) -> None:
        """Like ``replace``, but for all partitions. Intended for small tables."""
        self.replace(self.partitions() | {_NULL_PARTITION}, df)

    def recover(self, may_empty: bool = True) -> None:
        """Complete any pending or interrupted write; see also ``publish``."""
        if self._folder.has("_temporary"):
            # The next append would also commit the completed task files of a killed append. Trigger
            # that now, so those rows are visible before the caller determines which are missing.
            self._write(self.spark.createDataFrame([], self._schema), "append")
        pending = self._folder.read_note(_PENDING_PARTITIONS)
        if not pending:
            return
        staged_df = self._staged()
        self._write(staged_df, "overwrite", only_present_partitions=True)
        non_empty_partitions = (
            self.partitions_of(staged_df) if may_empty else set(pending)
        )
        for empty_partition in set(pending) - non_empty_partitions:
            staged_df.limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{_PARTITION_COLUMN}={empty_partition}"
            )
        self._folder.write_note(_PENDING_PARTITIONS, [])

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            f"{self.path}/{_STAGED_ROWS_PATH}"
        )

    def _write(
        self, df: DataFrame, mode: str, only_present_partitions: bool = False
    ) -> None:
        writer = (
            df.withColumn(_PARTITION_COLUMN, self._label)
            .write.partitionBy(_PARTITION_COLUMN)
            .mode(mode)
        )
        overwrite_mode = "dynamic" if only_present_partitions else "static"
        with _maximize_write_parallelism(df.sparkSession):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)


def _maximize_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop AQE from coalescing many small partitions into one task; per-file overhead dominates."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )


@contextmanager
def _enable_aggregate_pushdown(spark: SparkSession) -> Iterator[None]:
    """Push counts down to Parquet metadata, which requires Spark's V2 reader."""
    with (
        setting(spark, "spark.sql.sources.useV1SourceList", ""),
        setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        yield
