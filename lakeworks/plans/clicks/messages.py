"""Parse raw messages into click records and derive the user actions for downstream analyses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    map_keys,
    substring,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from lakeworks.functions.parsing import (
    TIMESTAMP_SECONDS_PATTERN,
    parse_as,
    parse_timestamp,
)
from lakeworks.operators.json_objects import might_contain, parse_objects

# Schema of the click table; column names match the payload field names.
CLICK_SCHEMA = """
    customer_id bigint, app_version string, OS_version string, lat float, lon float,
    page_id string, button_id string,
    is_button_click string, is_page_view string, is_scroll_up string, is_scroll_down string,
    timestamp string
"""
# Columns required by ``clicks_to_actions``.
BEHAVIOUR_COLUMNS = (
    "customer_id",
    "OS_version",
    "page_id",
    "button_id",
    "is_button_click",
    "is_page_view",
    "timestamp",
)

# Older app versions send the timestamp field name with a trailing newline.
_LEGACY_TIMESTAMP_FIELD = "timestamp\n"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


@dataclass(frozen=True)
class BookingFlow:
    """IDs of the app's booking page and its Book Now button."""

    page_id: str = "5b0c1d7e-42aa-4c19-9e63-7d20f8a1b001"
    button_id: str = "9f3e6a24-8c57-4b0d-a1f2-3c64d5e7b002"


BOOKING_FLOW = BookingFlow()


def flatten(
    messages: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each batch or streaming message into one click row, with the ``keep`` columns first.

    Field names must match exactly, and numbers may be quoted. Missing or malformed fields are null,
    as are all fields if ``msg_value`` is not a JSON object. The timestamp is truncated to seconds
    but remains a string. Selecting fewer ``columns`` reduces the parsing cost.
    """
    fields = [
        c
        for c in StructType.fromDDL(CLICK_SCHEMA)
        if columns is None or c.name in columns
    ]
    field_names = [*(field.name for field in fields), _LEGACY_TIMESTAMP_FIELD]
    payload_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    payload = col("payload")
    exprs = {
        field.name: parse_as(payload[field.name], field.dataType) for field in fields
    }
    if "timestamp" in exprs:
        raw_timestamp = coalesce(payload["timestamp"], payload[_LEGACY_TIMESTAMP_FIELD])
        exprs["timestamp"] = substring(raw_timestamp, 1, _TIMESTAMP_LENGTH)
    parsed = parse_objects(
        messages, col("msg_value").cast("string"), payload_schema, keep
    )
    return parsed.select(*keep, *(expr.alias(name) for name, expr in exprs.items()))


def prefilter_by_ids(messages: DataFrame, *ids: str) -> DataFrame:
    """Drop messages that cannot contain any of the given page or button IDs, before parsing."""
    return messages.filter(might_contain(col("msg_value").cast("string"), *ids))


def is_yes(flag_col: str) -> Column:
    """Return whether a flag column equals "yes" (case-insensitive); never null."""
    return lower(flag_col).eqNullSafe("yes")


def click_time() -> Column:
    """Parse a click's ``timestamp`` string as UTC, returning null if it is invalid."""
    return parse_timestamp(col("timestamp"), TIMESTAMP_SECONDS_PATTERN)


def clicks_to_actions(
    clicks: DataFrame, flow: BookingFlow = BOOKING_FLOW, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each click to a user action row, with the ``keep`` columns first.

    Returns ``customer_id``, ``time``, lowercase ``os``, ``page_id`` and three non-null flags:
    ``is_view`` (any page view), ``is_visit`` (booking page view) and ``is_press`` (Book Now press).
    """
    is_view = is_yes("is_page_view")
    is_click = is_yes("is_button_click")
    return clicks.select(
        *keep,
        "customer_id",
        click_time().alias("time"),
        lower("OS_version").alias("os"),
        "page_id",
        is_view.alias("is_view"),
        (col("page_id").eqNullSafe(flow.page_id) & is_view).alias("is_visit"),
        (col("button_id").eqNullSafe(flow.button_id) & is_click).alias("is_press"),
    )


def messages_to_actions(
    messages: DataFrame, flow: BookingFlow = BOOKING_FLOW, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw messages and convert them to actions with ``clicks_to_actions``."""
    return clicks_to_actions(flatten(messages, BEHAVIOUR_COLUMNS, keep), flow, keep)


def filter_attributable(actions: DataFrame) -> DataFrame:
    """Keep actions with a non-null ``customer_id`` and ``time``."""
    return actions.filter("customer_id IS NOT NULL AND time IS NOT NULL")


def audit_payload_keys(messages: DataFrame) -> DataFrame:
    """Count the payloads containing each top-level field, per app version, to detect schema drift.

    Payloads that are not JSON objects are grouped under a null version and field name.
    """
    raw_json = col("msg_value").cast("string")
    payload_schema = MapType(StringType(), StringType())
    keys = coalesce(
        array_distinct(map_keys("payload")), array(lit(None).cast("string"))
    )
    is_expected = col("field_name").isin(StructType.fromDDL(CLICK_SCHEMA).names)
    return (
        parse_objects(messages, raw_json, payload_schema, keep=["msg_time"])
        .withColumn("app_version", col("payload")["app_version"])
        .select("msg_time", "app_version", explode(keys).alias("field_name"))
        .groupBy("app_version", "field_name")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("is_expected", coalesce(is_expected, lit(False)))
    )
