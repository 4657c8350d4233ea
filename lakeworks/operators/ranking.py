"""Top-N selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from lakeworks.operators.joins import LookupTable
from lakeworks.workspace import materialize


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their 1-based ``position`` as the first column.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their 1-based ``position``.

    Spark applies the limit before the shuffle too, so a large group sends only a few rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: each row's rank in its group by descending ``count_col``.

    As with SQL ``RANK``, ties share a rank and leave a gap. Only the distinct counts are ranked.
    Counts that sum to N have fewer than sqrt(2N) + 1 distinct values, so the window stays small
    regardless of group size.
    """
    df = materialize(df)
    tie_counts = df.groupBy(*group_cols, count_col).agg(count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col))
    )
    ranks = tie_counts.select(
        *group_cols,
        count_col,
        (running_count - col("_ties") + 1).cast("int").alias(output_col)
    )
    return LookupTable(materialize(ranks), [*group_cols, count_col]).join(df)
