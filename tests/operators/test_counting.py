"""Test market basket analysis, heavy hitters and column profiling against brute-force references."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lakeworks.operators.baskets import frequent_itemsets, frequent_item_pairs
from lakeworks.operators.profiling import profile_columns, infer_types
from lakeworks.operators.sketches import heavy_hitters
from lakeworks.workspace import as_table
from tests.support.builders import assert_rows, collect_rows, table


def make_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return table(
        spark, "basket string, item int", [*rows, *rows[:20], (None, 1), ("none", None)]
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_item_pairs_do_not_truncate_large_baskets(spark, many_tasks, min_baskets):
    sample = random.Random(1).sample
    baskets = [
        sorted(sample(range(45), size)) for size in [45, 40, 30, 25, *[1, 2, 3, 6] * 10]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_rows(
        frequent_item_pairs(
            make_basket_items_df(spark, baskets), min_baskets, items_per_block=4
        ),
        expected,
    )


def test_frequent_itemsets_min_support_is_inclusive(spark):
    sample = random.Random(2).sample
    baskets = (
        [sorted(sample(range(9), 4)) for _ in range(87)] + [[20, 21]] * 7 + [[30]] * 6
    )
    counts = Counter(
        s for b in baskets for size in range(1, 5) for s in combinations(b, size)
    )
    actual = collect_rows(
        frequent_itemsets(
            make_basket_items_df(spark, baskets), min_baskets=2, min_share=0.07
        )
    )
    assert {(tuple(items), n, support) for items, n, support in actual} == {
        (items, count, count / 100) for items, count in counts.items() if count >= 7
    }


def test_frequent_itemsets_handle_basket_containing_every_frequent_item(spark):
    items = range(1_500)
    baskets = [items, *([item] for item in items)]
    actual = collect_rows(
        frequent_itemsets(
            make_basket_items_df(spark, baskets), min_baskets=2, min_share=0
        )
    )
    assert sorted(itemset for itemset, _, _ in actual) == [[item] for item in items]


def test_large_basket_candidates_are_distributed_across_partitions(spark):
    items = range(2_000)
    co_occurring_items = (3, 500, 1_000, 1_999)
    candidate_counts = []

    def store_and_count_candidates(level_df):
        level_df = as_table(level_df)
        partition_counts_df = level_df.groupBy(spark_partition_id()).agg(
            F.sum(F.size("rest"))
        )
        candidate_counts.append(
            [count for _, count in collect_rows(partition_counts_df)]
        )
        return level_df

    basket_items_df = make_basket_items_df(
        spark, [items, co_occurring_items, *([item] for item in items)]
    )
    with patch(
        "lakeworks.operators.baskets.iteration_store",
        return_value=store_and_count_candidates,
    ):
        itemsets_df = frequent_itemsets(
            basket_items_df, min_baskets=2, min_share=0
        ).filter("size(items) > 1")
    expected = [
        list(itemset)
        for size in (2, 3, 4)
        for itemset in combinations(co_occurring_items, size)
    ]
    assert sorted(itemset for itemset, _, _ in collect_rows(itemsets_df)) == sorted(
        expected
    )
    pair_counts, *later_level_counts = candidate_counts
    assert (
        max(pair_counts) < 0.4 * sum(pair_counts)
        and sum(map(sum, later_level_counts)) < 10
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 END"
    df = spark.range(0, 300_000, 1, 9).selectExpr(
        f"string(coalesce({value_expr}, id)) AS value"
    )
    actual = {
        item: counts
        for item, *counts in collect_rows(heavy_hitters(df, "value", 0.005, 0.001))
    }
    assert actual == {
        "-1": [pytest.approx(100_000, abs=300), 300_000],
        "-2": [pytest.approx(2_000, abs=300), 300_000],
    }


def test_column_profile_compares_values_not_string_representations(spark):
    records = [
        (0.0, "", None),
        (-0.0, "a", None),
        (float("nan"), "A", None),
        (None, None, None),
    ]
    df = table(spark, "x double, word string, unused int", records)
    expected = [("x", 4, 1, 2, 2), ("word", 4, 1, 3, 1), ("unused", 4, 4, 0, 0)]
    assert_rows(profile_columns(df), expected)
    assert_rows(
        profile_columns(df.limit(0)), [(name, 0, 0, 0, 0) for name in df.columns]
    )


def test_single_outlier_widens_inferred_type(spark):
    edge_case_values = ["-007", "2147483648", "9" * 20, "1e3", "NaN", None]
    schema = ", ".join(f"c{index} string" for index in range(len(edge_case_values)))
    df = table(
        spark, schema, [("1", "1", "1", "1", "1", None), tuple(edge_case_values)]
    )
    expected = ["int", "bigint", "double", "double", "string", "string"]
    assert_rows(infer_types(df).drop("column_name"), list(enumerate(expected, start=1)))
