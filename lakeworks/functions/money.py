"""Formatting and averaging of decimal monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, lit, nullif, signum, try_divide


def format_amount(amount: Column | str) -> Column:
    """Format a decimal like ``-1,234.50``, rounding half to even; negatives keep their sign."""
    return format_number(amount, 2)


def format_quotient(total: Column, count: Column) -> Column:
    """Format ``total / count`` with ``format_amount``, or return null if ``count`` is 0.

    Decimal division rounds, and double rounding can give the wrong result near a tie. To avoid it,
    the quotient is truncated to thousandths and any remainder is replaced by half a thousandth.
    """
    divisor = nullif(count, lit(0))
    scaled = total.cast("decimal(38,4)") * 1000
    remainder = scaled % divisor
    thousandths = (scaled - remainder) / divisor + signum(remainder).cast(
        "decimal(1,0)"
    ) / 2
    return format_amount(thousandths / 1000)


def mean_of(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, avoiding the rounding ``avg`` applies to decimals."""
    return try_divide(total.cast("double"), count)
