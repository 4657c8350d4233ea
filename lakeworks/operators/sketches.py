"""Approximate frequent-item detection in bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from lakeworks.session import get_shuffle_partitions

# A frequent-items sketch that tracks M values has an error of at most this factor times N / M.
_ERROR_FACTOR = 3.5


def heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return each ``item`` that makes up at least ``min_share`` of a column's N non-null values.

    No item below ``min_share - error`` is returned. ``estimate`` is within ``error`` times N of the
    item's true count, and ``total`` is exactly N. The data is read once, and no task holds more
    than a sketch, regardless of the column's cardinality.
    """
    max_items_tracked = math.ceil(2 * _ERROR_FACTOR / error)
    top_k = math.ceil(1 / (min_share - error))
    # Merge in two stages so that the final task does not receive one sketch per input partition.
    bucket = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    return (
        df.filter(col(column).isNotNull())
        .select(col(column).alias("item"), bucket.alias("bundle"))
        .groupBy("bundle")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Spark cannot combine zero sketches; grouping by a constant skips the step on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, estimate)",
            "total",
        )
        .filter(col("estimate") >= col("total") * (min_share - error / 2))
    )
