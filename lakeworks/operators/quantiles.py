"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all of a group's values in the memory of one task. Here equal values
are counted first and the counts are accumulated over range partitions, so no task has to hold a
whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lakeworks.functions.integers import floor_divide
from lakeworks.operators.sequences import KeyedSequences


def frequency_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, including null.

    ``frequency`` is the number of rows with the value, ``last_position`` is the cumulative count of
    the group's non-null values in ascending order, and ``population`` is their total count. Group
    the result by ``group_cols`` and aggregate with ``percentile`` or ``median``.
    """
    counts = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("frequency")
    )
    weight = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    sequences = KeyedSequences(group_cols, "value")
    return sequences.running_sum(
        sequences.split(counts), "last_position", weight, total="population"
    )


def _value_at_position(position: Column) -> Column:
    return F.min(when(col("last_position") >= position, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a frequency distribution to its nearest-rank percentile."""
    return _value_at_position(floor_divide(col("population") * percent + 99, 100))


def median() -> Column:
    """Aggregate a frequency distribution to its middle value, or the mean of the middle two."""
    return (
        percentile(50) + _value_at_position(floor_divide(col("population"), 2) + 1)
    ) / 2
