"""Market basket analysis. The input has ``basket`` and ``item`` columns and may have duplicates."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from lakeworks.operators.joins import LookupTable
from lakeworks.operators.numbering import add_row_number
from lakeworks.session import get_shuffle_partitions
from lakeworks.workspace import iteration_store, materialize


def _distinct_basket_items(df: DataFrame) -> DataFrame:
    return materialize(df.select("basket", "item").dropna().distinct())


def frequent_itemsets(df: DataFrame, min_baskets: int, min_share: float) -> DataFrame:
    """Return every itemset, ``items``, that meets both ``min_baskets`` and ``min_share``.

    ``baskets`` is the number of baskets containing the itemset and ``support`` is their fraction of
    all baskets. Itemsets grow by one item per iteration, and are extended only with items that were
    frequent together with the itemset's prefix (Agrawal and Srikant, 1994). Infrequent items are
    dropped before baskets are aggregated, and every iteration repartitions its itemsets, so a very
    large basket is distributed across the cluster. MLlib's FP-growth is unsuitable because a single
    large basket causes a stack overflow.
    """
    df = _distinct_basket_items(df)
    num_baskets = df.select("basket").distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(Fraction(str(min_share)) * num_baskets)
    )
    counts_df = df.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items_df = materialize(counts_df.filter(is_frequent))
    prefixes_df = (
        LookupTable(frequent_items_df.select("item"), ["item"])
        .join(df, "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", lit(1).alias("copies"))
    )
    itemset_dfs = [frequent_items_df.select(array("item").alias("items"), "baskets")]
    checkpoint = iteration_store(df.sparkSession, "itemsets")
    while True:
        level_df = checkpoint(_extend_itemsets(prefixes_df))
        counts_df = level_df.withColumn("item", explode("rest")).groupBy(
            "items", "item"
        )
        frequent_df = materialize(
            counts_df.agg(F.sum("copies").alias("baskets")).filter(is_frequent)
        )
        if frequent_df.isEmpty():
            support = try_divide("baskets", lit(num_baskets))
            return reduce(DataFrame.union, itemset_dfs).withColumn("support", support)
        itemset_dfs.append(
            frequent_df.select(array_append("items", col("item")), "baskets")
        )
        extensions_df = frequent_df.groupBy("items").agg(
            collect_list("item").alias("followers")
        )
        prefixes_df = LookupTable(extensions_df, ["items"]).join(level_df, "inner")
        prefixes_df = prefixes_df.withColumn(
            "rest", array_intersect("rest", "followers")
        )


def _extend_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Extend ``items`` with each item in ``rest``, keeping the items after it as the new ``rest``.

    The partition count is fixed because the itemsets are small in bytes but expensive to count.
    """
    extended_df = itemsets_df.select(
        "*", posexplode("rest").alias("place", "item")
    ).selectExpr(
        "concat(items, array(item)) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "copies",
    )
    merged_df = extended_df.filter("size(rest) > 0").groupBy("items", "rest")
    merged_df = merged_df.agg(F.sum("copies").alias("copies"))
    return merged_df.repartition(get_shuffle_partitions(itemsets_df.sparkSession))


def frequent_item_pairs(
    df: DataFrame, min_baskets: int, items_per_block: int = 256
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the co-occurrence count, ``baskets_a`` and ``baskets_b`` are the per-item counts,
    and ``lift`` is the ratio of observed co-occurrence to that expected under independence.

    Three optimizations limit the cost of large baskets without changing the result. Infrequent
    items are dropped. The ``min_baskets - 1`` largest baskets are excluded from candidate
    generation, since a frequent pair must also occur in another basket; they are added to the
    counts afterwards. Any other basket with more than ``items_per_block`` items is counted in tiles
    that are distributed across the cluster.
    """
    df = _distinct_basket_items(df)
    sizes_df = materialize(df.groupBy("basket").agg(count("*").alias("size")))
    largest_baskets = sizes_df.orderBy(desc("size"), "basket").take(min_baskets - 1)
    is_withheld = col("basket").isin([row.basket for row in largest_baskets])

    items_df = df.groupBy("item").agg(
        count("*").alias("baskets"),
        collect_list(when(is_withheld, col("basket"))).alias("withheld"),
    )
    items_df = add_row_number(
        items_df.filter(col("baskets") >= min_baskets), ["item"], "code"
    )
    encoded_df = LookupTable(items_df.select("item", "code"), ["item"]).join(
        df.filter(~is_withheld), "inner"
    )
    blocks_df = sizes_df.select(
        "basket", ceil(col("size") / items_per_block).alias("blocks")
    )
    pairs_df = _count_pairs(
        LookupTable(blocks_df.filter("blocks > 1"), ["basket"]).join(encoded_df)
    )

    for side in "ab":
        item_stats_df = items_df.toDF(*(f"{name}_{side}" for name in items_df.columns))
        pairs_df = LookupTable(item_stats_df, [f"code_{side}"]).join(pairs_df, "inner")
    pair_count = col("count") + size(array_intersect("withheld_a", "withheld_b"))
    count_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        pairs_df.select(
            "item_a", "item_b", pair_count.alias("baskets"), "baskets_a", "baskets_b"
        )
        .filter(col("baskets") >= min_baskets)
        .withColumn(
            "lift", col("baskets").cast("double") * sizes_df.count() / count_product
        )
    )


def _count_pairs(df: DataFrame) -> DataFrame:
    """Count baskets per pair ``code_a`` < ``code_b``, hashing each basket's items into ``blocks``.

    A tile holds the items of two blocks of one basket. Its pairs feed directly into a map-side
    partial aggregation, so only one row per task and distinct pair is shuffled.
    """
    num_blocks = coalesce("blocks", lit(1))
    tile_items_df = df.select(
        "basket",
        "code",
        pmod(xxhash64("code"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    # The partition count is fixed because tiles are small in bytes but expensive to count.
    tiles_df = (
        tile_items_df.repartition(
            get_shuffle_partitions(df.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(code) FILTER (WHERE own = low)").alias("rows"),
            expr("collect_list(code) FILTER (WHERE own = high)").alias("columns"),
        )
    )
    return (
        tiles_df.select("low", "high", "columns", explode("rows").alias("one"))
        .select("low", "high", "one", explode("columns").alias("two"))
        .filter("low != high OR one < two")
        .groupBy(
            least("one", "two").alias("code_a"), greatest("one", "two").alias("code_b")
        )
        .count()
    )
