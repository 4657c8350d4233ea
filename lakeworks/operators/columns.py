"""Helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, transform


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it,
    which would parse the same text several times. A generator acts as an optimization barrier.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def let_bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as a single expression in which ``expr`` is evaluated only once."""
    return transform(array(expr), func)[0]
