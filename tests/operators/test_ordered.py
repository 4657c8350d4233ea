"""Test sliced window functions, quantiles and ranks against their standard single-task equivalents."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, rank

from lakeworks.operators import quantiles
from lakeworks.operators.ranking import rank_by_count
from lakeworks.operators.sequences import KeyedSequences
from lakeworks.session import setting
from tests.support.builders import assert_rows, collect_rows, table


@pytest.fixture
def rows(spark, many_tasks):
    choice = random.Random(3).choice
    keys = [None, None, None, None, "a", "b", "c"]
    values = [None, *range(-5, 40)]
    records = [(choice(keys), step, choice(values)) for step in range(600)] + [
        ("blank", 0, None)
    ]
    with setting(spark, "spark.sql.shuffle.partitions", 12):
        yield table(spark, "key string, step int, amount bigint", records)


def test_hot_key_is_split_into_multiple_slices(rows):
    sliced_df = KeyedSequences(["key"], "step").split(rows)
    assert sliced_df.filter("key IS NULL").select("_slice").distinct().count() >= 6


def test_sequences_match_native_windows_with_empty_slices(rows):
    window = Window.partitionBy("key").orderBy("step")
    expected_cols = {
        "so_far": F.sum("amount").over(window),
        "total": F.sum("amount").over(Window.partitionBy("key")),
        "previous": lag("amount").over(window),
        "next": lead("amount").over(window),
    }
    predicate = "amount IS NOT NULL AND step NOT BETWEEN 100 AND 400"
    amount = col("amount")
    sequences = KeyedSequences(["key"], "step")
    result_df = sequences.running_sum(
        sequences.split(rows).filter(predicate), "so_far", amount, "total"
    )
    result_df = sequences.lead(
        sequences.lag(result_df, "previous", amount), "next", amount
    )
    assert_rows(
        result_df.drop("_slice"),
        collect_rows(rows.filter(predicate).withColumns(expected_cols)),
    )


def test_quantiles_are_exact(rows):
    expected = [("blank", None, None)]
    for key in (None, "a", "b", "c"):
        values = sorted(
            v for k, _, v in collect_rows(rows) if k == key and v is not None
        )
        expected.append(
            (key, statistics.median(values), values[math.ceil(len(values) * 0.9) - 1])
        )
    grouped = quantiles.frequency_distribution(rows, ["key"], "amount").groupBy("key")
    assert_rows(grouped.agg(quantiles.median(), quantiles.percentile(90)), expected)


def test_rank_by_count_matches_native_rank_with_ties(rows):
    counts_df = rows.filter("amount >= 0")
    expected_rank = rank().over(Window.partitionBy("key").orderBy(desc("amount")))
    assert_rows(
        rank_by_count(counts_df, ["key"], "amount", "rank"),
        collect_rows(counts_df.select("*", expected_rank)),
    )
