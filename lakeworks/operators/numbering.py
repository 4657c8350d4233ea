"""Gapless row numbering without collapsing the data into a single partition.

``row_number`` over a whole table runs in a single task. Here each partition numbers its own rows,
and only one count per partition is needed to compute the global offsets.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lakeworks.operators.joins import LookupTable
from lakeworks.workspace import as_table, materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _materialize_positions(
    df: DataFrame, materialize_fn: Callable = materialize
) -> DataFrame:
    """Add ``_partition`` and the 0-based ``_position`` in it, materialized to keep both stable."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize_fn(
        df.withColumns({"_partition": spark_partition_id(), "_position": position})
    )


def _compute_partition_offsets(
    indexed_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return a column with the total weight of all preceding partitions, and the grand total."""
    totals = dict(indexed_df.groupBy("_partition").agg(F.sum(weight)).collect())
    preceding_totals = [
        totals.get(partition, 0) for partition in range(max(totals, default=0))
    ]
    offsets = lit(np.cumsum([0, *preceding_totals], dtype=np.int64))
    return offsets[col("_partition")], sum(totals.values())


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a bigint row number ``output_col`` from ``start``, in ascending order with nulls first.

    The ``order_by`` columns should uniquely identify each row, so that the numbering is
    deterministic and the sort distributes the rows evenly.
    """
    indexed_df = _materialize_positions(df.orderBy(*order_by))
    offset, _ = _compute_partition_offsets(indexed_df, lit(1))
    row_number = offset + col("_position") + start
    return indexed_df.withColumn(output_col, row_number).drop("_partition", "_position")


def add_row_number_by_group(
    df: DataFrame, group_col: str, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add a bigint row number ``output_col`` from ``start``, in ascending ``group_col`` order.

    The order within a group is unspecified, so no rows need to be shuffled, regardless of skew.
    Each partition sorts its own rows into one run per group, and only the run lengths are sorted
    globally. Returns the numbered DataFrame and its row count.
    """
    indexed_df = _materialize_positions(
        df.sortWithinPartitions(group_col), as_table
    ).withColumnsRenamed({"_partition": "_home", "_position": "_place"})
    run_keys = [group_col, "_home"]
    runs = indexed_df.groupBy(*run_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    runs = _materialize_positions(runs.orderBy(*run_keys))
    running_count = F.sum("_rows").over(
        Window.partitionBy("_partition").orderBy("_position")
    )
    offset, row_count = _compute_partition_offsets(runs, col("_rows"))
    rows_before = offset + running_count - col("_rows")
    run_offsets = runs.select(
        *run_keys, (rows_before - col("_first") + start).alias("_shift")
    )
    numbered_df = (
        LookupTable(run_offsets, run_keys)
        .join(indexed_df)
        .withColumn(output_col, col("_place") + col("_shift"))
    )
    return numbered_df.drop("_home", "_place", "_shift"), row_count
