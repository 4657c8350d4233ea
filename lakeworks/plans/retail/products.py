"""Product sales, returns and market basket analysis on invoices with nested ``items``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, try_divide, when

from lakeworks.functions.times import period_start
from lakeworks.operators.baskets import frequent_itemsets, frequent_item_pairs
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.operators.sketches import heavy_hitters
from lakeworks.plans.retail.invoices import is_invoice_type, line_cost, explode_items


def compute_return_rates(invoices: DataFrame) -> DataFrame:
    """Compute units sold, units returned, return rate and net sales per product.

    The return rate is ``units_returned / (units_sold + units_returned)``.
    """
    orders_and_returns = invoices.filter(col("type").isin("ORDER", "RETURN"))
    units_sold, units_returned = (
        F.sum(when(is_invoice_type(name), col("quantity")).otherwise(0))
        for name in ("ORDER", "RETURN")
    )
    return (
        explode_items(orders_and_returns, "sku", "quantity", "unit_price")
        .filter("sku IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("sku")
        .agg(
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
            try_divide(units_returned, units_sold + units_returned).alias(
                "return_rate"
            ),
            F.sum(coalesce(line_cost(), lit(0))).alias("net_sales"),
        )
    )


def find_best_sellers(invoices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by net sales for each country and month."""
    sales = (
        explode_items(
            invoices.filter("timestamp IS NOT NULL"), "sku", "quantity", "unit_price"
        )
        .filter("sku IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL")
        .groupBy(
            "country", period_start("timestamp", "month").alias("sales_month"), "sku"
        )
        .agg(F.sum(line_cost()).alias("net_sales"))
    )
    group_columns = ["country", "sales_month"]
    top_products = top_n_per_group(
        sales, group_columns, [desc("net_sales"), asc("sku")], top_n
    )
    return top_products.select(*group_columns, "position", "sku", "net_sales")


def find_frequent_products(
    invoices: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the products on at least ``min_share`` of all line items, to within ``max_error``."""
    frequent_products = heavy_hitters(
        explode_items(invoices, "sku"), "sku", min_share, max_error
    )
    return frequent_products.toDF("sku", "estimated_lines", "total_lines")


def _ordered(invoices: DataFrame) -> DataFrame:
    """Return (basket, item) rows, treating orders with the same invoice number as one basket."""
    orders = invoices.filter("type = 'ORDER' AND invoice_no IS NOT NULL")
    return explode_items(orders, "sku").selectExpr(
        "invoice_no AS basket", "sku AS item"
    )


def compute_pair_affinity(invoices: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    pairs = frequent_item_pairs(_ordered(invoices), min_baskets)
    return pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})


def find_frequent_itemsets(
    invoices: DataFrame, min_baskets: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find product itemsets of any size that are frequently ordered together."""
    itemsets = frequent_itemsets(_ordered(invoices), min_baskets, min_support)
    return itemsets.selectExpr(
        "items AS skus", "size(items) AS set_size", "baskets", "support"
    )
