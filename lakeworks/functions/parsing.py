"""Strict parsing of strings into numbers and timestamps.

Spark's built-in casts are too lenient for a data feed: they accept ``NaN``, ``12d``, padded digits,
or a bare year as a timestamp. These expressions validate the format first and return null for
invalid input, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sha2, unhex, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
# UTC timestamp formats, from strictest to most permissive.
TIMESTAMP_SECONDS_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?Z?\z"
DATE_OR_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?)?\z"


def parse_timestamp(text: Column, pattern: str = DATE_OR_TIMESTAMP_PATTERN) -> Column:
    """Parse a timestamp matching the regex ``pattern``; mismatches and invalid dates are null."""
    return when(text.rlike(pattern), text.try_cast(TimestampType()))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(DECIMAL_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    raise ValueError(f"Cannot parse text as {data_type.simpleString()}")


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, substituting replacement characters for invalid bytes."""
    return make_valid_utf8(col(col_name).cast("string"))


def digest(col_name: str) -> Column:
    """Return the 32-byte SHA-256 digest of a binary column."""
    return unhex(sha2(col_name, 256))
