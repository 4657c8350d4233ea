"""Invoice message parsing and per-invoice metrics, for batch and streaming DataFrames.

Monetary amounts are decimals, so totals are exact and do not depend on how the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode_outer,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType, StructType

from lakeworks.functions.parsing import TIMESTAMP_PATTERN, parse_timestamp
from lakeworks.operators.json_objects import parse_objects
from lakeworks.streaming.topics import MESSAGE_ID_COLUMNS

INVOICE_SCHEMA = """
    invoice_no string, country string, timestamp timestamp, type string,
    items array<struct<sku: string, title: string, unit_price: decimal(18,4), quantity: int>>
"""
SUMMARY_SCHEMA = """
    invoice_no string, country string, timestamp timestamp,
    total_cost decimal(28,4), total_items bigint, is_order int, is_return int
"""

_COST_TYPE = DecimalType(28, 4)
_ITEM_AMOUNT_FIELDS = "unit_price: decimal(18,4), quantity: int"


def parse_invoices(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into one row: the ``keep`` columns followed by the invoice fields.

    Missing or malformed fields are null. All fields are null if ``msg_value`` is not a JSON object.
    """
    invoices = _parse_invoice_payloads(
        messages, keep, f"SKU: string, title: string, {_ITEM_AMOUNT_FIELDS}"
    )
    items_type = StructType.fromDDL(INVOICE_SCHEMA)["items"].dataType
    return invoices.withColumn("items", col("items").cast(items_type))


def summarize_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages directly into ``summarize_invoices`` rows, skipping item SKUs and titles."""
    return summarize_invoices(
        _parse_invoice_payloads(messages, keep, _ITEM_AMOUNT_FIELDS)
    )


def _parse_invoice_payloads(
    messages: DataFrame, keep: Sequence[str], item_fields: str
) -> DataFrame:
    payload_schema = StructType.fromDDL(
        f"""invoice_no string, country string, timestamp string, type string,
        items array<struct<{item_fields}>>"""
    )
    return (
        parse_objects(messages, col("msg_value").cast("string"), payload_schema, keep)
        .select(*keep, "payload.*")
        .withColumn("timestamp", parse_timestamp(col("timestamp"), TIMESTAMP_PATTERN))
    )


def is_invoice_type(invoice_type: str) -> Column:
    """Return whether the ``type`` column equals ``invoice_type``, using a null-safe comparison."""
    return col("type").eqNullSafe(invoice_type)


def _apply_invoice_sign(amount: Column) -> Column:
    return amount * when(is_invoice_type("ORDER"), 1).otherwise(-1).cast("decimal(1,0)")


def line_cost() -> Column:
    """Return a line item's quantity times its unit price, negated unless the invoice is an ORDER."""
    return _apply_invoice_sign(col("quantity") * col("unit_price")).cast(_COST_TYPE)


def total_cost() -> Column:
    """Return the sum of an invoice's line costs: 0 if it has no items, null if any cost is null."""
    # Select only these two nested fields so that the Parquet reader can prune the others.
    line_costs = zip_with(
        "items.quantity", "items.unit_price", lambda quantity, price: quantity * price
    )
    zero = lit(0).cast(_COST_TYPE)
    total = aggregate(
        line_costs, zero, lambda acc, cost: (acc + cost).try_cast(_COST_TYPE)
    )
    return _apply_invoice_sign(total).cast(_COST_TYPE)


def summarize_invoices(invoices: DataFrame) -> DataFrame:
    """Replace ``type`` and ``items`` with total cost, total quantity and 0/1 order/return flags."""
    total_quantity = aggregate(
        "items.quantity", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    measures = {
        "total_cost": total_cost(),
        "total_items": total_quantity,
        "is_order": is_invoice_type("ORDER").cast("int"),
        "is_return": is_invoice_type("RETURN").cast("int"),
    }
    return invoices.withColumns(measures).drop("type", "items")


def explode_items(invoices: DataFrame, *fields: str) -> DataFrame:
    """Explode ``items`` into one row per item, with the given item fields as columns."""
    projected_items = arrays_zip(*(col(f"items.{name}").alias(name) for name in fields))
    return invoices.select("*", inline(projected_items)).drop("items")


def extract_line_items(messages: DataFrame) -> DataFrame:
    """Return one row per line item, keyed by message ID and a 1-based ``line_no``."""
    header_columns = ["invoice_no", "country", "timestamp", "type"]
    return (
        parse_invoices(messages, keep=MESSAGE_ID_COLUMNS)
        # Plain posexplode would add a filter on the array size that converts the items again.
        .select(
            *MESSAGE_ID_COLUMNS,
            *header_columns,
            posexplode_outer("items").alias("place", "item"),
        )
        .filter("place IS NOT NULL")
        .select(
            *MESSAGE_ID_COLUMNS,
            (col("place") + 1).alias("line_no"),
            *header_columns,
            "item.*",
        )
        .withColumn("line_cost", line_cost())
    )
