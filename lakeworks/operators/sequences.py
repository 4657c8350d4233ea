"""Window functions for skewed keys whose rows do not fit in one task.

A window partitioned by a key sends all of that key's rows to one task. ``KeyedSequences`` first
range-partitions the table by key and order column into evenly sized slices, so a hot key spans
several slices. Each slice is computed independently and then corrected with one carry row derived
from the key's other slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lakeworks.operators.joins import join_null_safe
from lakeworks.workspace import materialize


class KeyedSequences:
    """Window functions per key, ordered by a column that is unique within a key, nulls first.

    Call ``split`` once and pass its result to the other methods. Rows may be filtered in between.
    """

    def __init__(self, keys: Sequence[str], order_col: str) -> None:
        self._keys = list(keys)
        self._order = order_col
        self._slice = Window.partitionBy(*keys, "_slice")

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the ``_slice`` column that the other methods require."""
        partitioned_df = df.repartitionByRange(*self._keys, self._order)
        return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))

    def running_sum(
        self, df: DataFrame, output_col: str, value: Column, total: str | None = None
    ) -> DataFrame:
        """Add the running sum of the non-null ``value`` per key, including the current row.

        ``total`` optionally names an extra column for the sum over all of the key's rows.
        """
        local_sum = F.sum(value).over(
            self._ordered().rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = {output_col: local_sum + zeroifnull("_carry.before")}
        if total:
            sums[total] = coalesce("_carry.whole", F.sum(value).over(self._slice))
        return (
            self._carry(df, F.sum(value), _sums_if_split)
            .withColumns(sums)
            .drop("_carry")
        )

    def lag(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the non-null ``value`` of the key's previous row; null on its first row."""
        df = self._carry(
            df, max_by(value, struct(self._order)), _previous_slice_summary
        )
        local_lag = F.lag(value).over(self._ordered())
        return df.withColumn(output_col, coalesce(local_lag, "_carry")).drop("_carry")

    def lead(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the non-null ``value`` of the key's next row; null on its last row."""
        df = self._carry(df, min_by(value, struct(self._order)), _next_slice_summary)
        local_lead = F.lead(value).over(self._ordered())
        return df.withColumn(output_col, coalesce(local_lead, "_carry")).drop("_carry")

    def _ordered(self) -> WindowSpec:
        return self._slice.orderBy(self._order)

    def _carry(
        self,
        df: DataFrame,
        summary: Column,
        combine: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_carry``, the result of applying ``combine`` to the key's per-slice summaries.

        Only the first and last key of a slice can span other slices, so at most two rows per
        slice are broadcast.
        """
        slice_keys = [*self._keys, "_slice"]
        slices = Window.partitionBy(*self._keys).orderBy("_slice")
        carries = (
            df.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(*slice_keys, combine(col("_summary"), slices).alias("_carry"))
            .filter(col("_carry").isNotNull())
        )
        return join_null_safe(df, broadcast(carries), slice_keys, "left")


def _previous_slice_summary(summary: Column, slices: WindowSpec) -> Column:
    return F.lag(summary).over(slices)


def _next_slice_summary(summary: Column, slices: WindowSpec) -> Column:
    return F.lead(summary).over(slices)


def _sums_if_split(summary: Column, slices: WindowSpec) -> Column:
    preceding_slices = slices.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = [
        F.sum(summary).over(preceding_slices).alias("before"),
        F.sum(summary).over(all_slices).alias("whole"),
    ]
    return when(count("*").over(all_slices) > 1, struct(*sums))
