"""Null-safe joins that handle key skew by broadcasting or salting."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from lakeworks.session import get_shuffle_partitions
from lakeworks.workspace import materialize

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its uncompressed size in bytes."""
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    variable_bytes_sql = "".join(
        f" + coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return df.selectExpr(f"sum({fixed_bytes}{variable_bytes_sql})").first()[0] or 0


class LookupTable:
    """A lookup table with one or a few rows per key, joinable to a DataFrame of any size.

    The table's size is estimated once. If it is within the session's broadcast threshold, the table
    is broadcast and the other side is not shuffled. Otherwise both sides are shuffled, with the
    other side's hot keys salted. Estimating the size scans the table, so pass one that is stored or
    materialized.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]) -> None:
        self.table = lookup_df
        self.on = list(on)
        threshold = broadcast_limit(lookup_df.sparkSession)
        self.fits_broadcast = (
            threshold >= 0 and estimate_size_bytes(lookup_df) <= threshold
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        return self.prepare(df, how)(self.table)

    def prepare(self, df: DataFrame, how: str) -> Callable[[DataFrame], DataFrame]:
        """Plan the join once and return a function that runs it on updated versions of the table."""
        if self.fits_broadcast:
            return lambda lookup_df: join_null_safe(
                df, broadcast(lookup_df), self.on, how
            )
        hot_keys_df = broadcast(self._hot_keys(df))
        num_salts = coalesce("_ways", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = join_null_safe(side_df, hot_keys_df, self.on, "left")
            return joined_df.withColumn("_salt", salt).drop("_ways")

        def join_with_salt(lookup_df: DataFrame) -> DataFrame:
            # Salt by partition ID rather than randomly so that task retries are deterministic.
            salted_df = add_salt(df, pmod(spark_partition_id(), num_salts))
            replicated_df = add_salt(
                lookup_df, explode(sequence(lit(0), num_salts - 1))
            )
            return join_null_safe(
                salted_df, replicated_df, [*self.on, "_salt"], how
            ).drop("_salt")

        return join_with_salt

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys with more rows than an average shuffle partition, and their salt counts.

        There are fewer such keys than shuffle partitions, so the result is safe to broadcast.
        """
        counts_df = materialize(df.groupBy(*self.on).agg(count("*").alias("_rows")))
        rows_per_partition = counts_df.agg(
            F.sum("_rows")
        ).scalar() / get_shuffle_partitions(df.sparkSession)
        num_salts = ceil(col("_rows") / rows_per_partition).cast("int")
        return materialize(
            counts_df.select(*self.on, num_salts.alias("_ways")).filter("_ways > 1")
        )
