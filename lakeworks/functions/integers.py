"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive integer, without floating-point precision loss."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
