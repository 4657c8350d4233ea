"""Test lookup joins, gapless row numbers and dimension keys when one hot key holds half the rows."""

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id
from lakeworks.operators.joins import LookupTable, broadcast_limit
from lakeworks.operators.numbering import add_row_number_by_group, add_row_number
from lakeworks.session import setting
from tests.support.builders import assert_rows, collect_rows, table

NUM_ROWS = 2_000


@pytest.fixture
def skewed(spark):
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 50) AS key"
    )


@pytest.fixture
def names(spark):
    return table(
        spark, "key bigint, name string", [(None, "hot"), (1, "one"), (99, "unused")]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_broadcast_and_salted_lookups_return_same_rows(
    spark, skewed, names, how, threshold
):
    name_by_key = dict(collect_rows(names))
    rows = collect_rows(skewed)
    expected = {
        "left": [(*row, name_by_key.get(row[1])) for row in rows],
        "inner": [(*row, name_by_key[row[1]]) for row in rows if row[1] in name_by_key],
        "semi": [row for row in rows if row[1] in name_by_key],
        "anti": [row for row in rows if row[1] not in name_by_key],
    }
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert_rows(LookupTable(names, ["key"]).join(skewed, how), expected[how])


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, names, no_broadcasts
):
    with setting(spark, "spark.sql.shuffle.partitions", 32):
        joined_df = (
            LookupTable(names, ["key"])
            .join(skewed)
            .withColumn("task", spark_partition_id())
        )
        partition_sizes = [
            count for _, count in collect_rows(joined_df.groupBy("task").count())
        ]
    assert max(partition_sizes) < NUM_ROWS / 5


def test_lookup_size_estimate_uses_actual_string_length(spark):
    long_texts_df = spark.range(100).withColumn("text", repeat(lit("x"), 1_000))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "64k"):
        assert broadcast_limit(spark) == 65_536
        assert LookupTable(long_texts_df.select("id"), ["id"]).fits_broadcast
        assert not LookupTable(long_texts_df, ["id"]).fits_broadcast


def test_add_row_number_follows_sort_order_across_partitions(skewed, many_tasks):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (row[1] or -1, row[0]))
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=10)
    ]
    assert_rows(add_row_number(skewed, ["key", "id"], "number", start=10), expected)


def test_add_row_number_by_group_is_gapless_for_duplicate_rows(skewed, no_broadcasts):
    numbered_df, row_count = add_row_number_by_group(
        skewed.select("key"), "key", "number", start=5
    )
    rows = sorted(collect_rows(numbered_df, "number", "key"))
    assert row_count == NUM_ROWS
    assert [row_number for row_number, _ in rows] == list(range(5, NUM_ROWS + 5))
    assert [key or -1 for _, key in rows] == sorted(
        key or -1 for _, key in collect_rows(skewed)
    )
