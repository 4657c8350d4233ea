"""Single-pass profiling of a table's columns and keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from lakeworks.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN

# Types that can be inferred for a string column, from narrowest to widest.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def _column_names(df: DataFrame) -> DataFrame:
    """Return each column's 0-based index (``place``) and name, even if ``df`` is empty."""
    names = posexplode(lit(df.columns)).alias("place", "column_name")
    return df.sparkSession.range(0, 1, 1, 1).select(names)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``row_count``, ``null_count``, ``distinct_count`` and ``top_count``.

    ``top_count`` is how often the most frequent non-null value occurs. All counts are exact.
    """
    # Unpivot into one value column per data type, so that values are not cast to string to compare.
    distinct_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    stack_args = [
        ", ".join(
            [
                str(index),
                *(
                    f"`{name}`" if value_type == data_type else "NULL"
                    for value_type in distinct_types
                ),
            ]
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    value_cols = [f"value_{index}" for index in range(len(distinct_types))]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
    ).toDF("place", *value_cols)
    is_null = expr(" AND ".join(f"{value_col} IS NULL" for value_col in value_cols))
    profile = (
        unpivoted_df.groupBy("place", *value_cols)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, col("count"))).alias("top_count"),
        )
    )
    return _column_names(df).join(profile, "place", "left").drop("place").fillna(0)


def infer_types(df: DataFrame) -> DataFrame:
    """Return each string column's 1-based ``position``, ``column_name`` and ``inferred_type``.

    The inferred type is the narrowest that fits every non-null value, or ``string`` if all are
    null. Unlike Spark's schema inference, this treats neither ``NaN`` nor ``12d`` as numeric.
    """
    value = col("value")
    as_bigint = value.try_cast("bigint")
    integer_type_index = when(as_bigint.between(-(2**31), 2**31 - 1), 0).when(
        as_bigint.isNotNull(), 1
    )
    type_index = (
        when(value.rlike(INTEGER_PATTERN), integer_type_index.otherwise(2))
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )
    widest_types = (
        df.select(posexplode(array(*df.columns)).alias("place", "value"))
        .groupBy("place")
        .agg(F.max(type_index).alias("width"))
    )
    inferred_type = coalesce(get(lit(INFERRED_TYPES), "width"), lit("string"))
    position = (col("place") + 1).alias("position")
    columns = _column_names(df).join(widest_types, "place", "left")
    return columns.select(position, "column_name", inferred_type.alias("inferred_type"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null ``key`` with its ``row_count`` and ``variants``.

    ``variants`` is the number of distinct rows with the key. One means exact duplicates, which are
    safe to drop. More mean that the key was reused for different records.
    """
    return (
        df.filter(col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
    )
