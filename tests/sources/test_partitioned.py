"""Tests for merging into partitioned tables, including recovery from interrupted writes."""

from datetime import date
from unittest.mock import patch

import pytest

from lakeworks.operators.merge import insert_new, plan_upsert
from lakeworks.sources.key_index import KeyIndex
from lakeworks.sources.partitioned import PartitionedTable, IncompleteWriteError
from tests.support.builders import assert_rows, table

SCHEMA = "id string, version int, day date"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
EXISTING_ROWS = [
    ("a", None, JANUARY),
    ("a", None, None),
    *[("b", 5, FEBRUARY)] * 2,
    (None, None, MARCH),
]


@pytest.fixture
def stored(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, "day", "month")
    partitioned_table.overwrite(table(spark, SCHEMA, EXISTING_ROWS))
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(spark, stored, tmp_path):
    february_files = set(tmp_path.glob("period=2024-02/*"))
    changes_df = table(
        spark, SCHEMA, [("a", 2, MARCH), ("a", 1, FEBRUARY), ("a", 2, MARCH)]
    )
    upsert_plan = plan_upsert(stored, changes_df, ["id"], "version")
    upsert_plan.apply()
    assert upsert_plan.dates == {JANUARY, MARCH, None}
    assert_rows(stored.read(), [("a", 2, MARCH), *EXISTING_ROWS[2:]])
    assert set(tmp_path.glob("period=2024-02/*")) == february_files


def test_small_partitions_are_written_in_parallel_as_one_file_each(spark, tmp_path):
    day_expr = "date_add(DATE '2024-01-01', int(id % 40)) AS day"
    df = spark.range(2_000).selectExpr(
        "md5(string(id)) AS id", "1 AS version", day_expr
    )
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    partitioned_table.overwrite(df)
    task_ids = [file.name.split("-")[1] for file in tmp_path.glob("period=*/part-*")]
    assert len(task_ids) == 40 and len(set(task_ids)) > 1
    assert partitioned_table.read().count() == 2_000


def test_upsert_ignores_stale_changes(spark, stored, no_broadcasts):
    plan_upsert(
        stored, table(spark, SCHEMA, [("b", 4, MARCH)]), ["id"], "version"
    ).apply()
    assert_rows(stored.read().filter("id = 'b'"), [("b", 5, FEBRUARY)])


def test_interrupted_partition_swap_is_readable_and_completed_by_next_run(
    spark, stored, tmp_path
):
    def truncate_march_then_fail(*_, **__):
        table(spark, SCHEMA, []).write.mode("overwrite").parquet(
            f"{tmp_path}/period=2024-03"
        )
        raise InterruptedError

    changes_df = table(spark, SCHEMA, [("a", 2, MARCH)])
    with patch.object(stored, "_write", truncate_march_then_fail), pytest.raises(
        InterruptedError
    ):
        plan_upsert(stored, changes_df, ["id"], "version").apply()
    assert_rows(stored.read(), [("a", 2, MARCH), *EXISTING_ROWS[2:]])
    assert_rows(stored.read(["2024-01", "2024-02"]), EXISTING_ROWS[2:4])
    with pytest.raises(IncompleteWriteError):
        stored.stage(changes_df)
    plan_upsert(stored, changes_df, ["id"], "version").apply()
    assert_rows(stored.read(), [("a", 2, MARCH), *EXISTING_ROWS[2:]])


def test_key_index_on_existing_table_finds_all_partitions_for_key(
    spark, stored, tmp_path
):
    index = KeyIndex(stored, ["id"], f"{tmp_path}/_index")
    changes_df = table(spark, SCHEMA, [("a", 2, MARCH), ("new", 1, FEBRUARY)])
    assert index.partitions_of(changes_df) == {"2024-01", "undated"}
    assert index.partitions_of(changes_df.limit(0)) == set()


def test_insert_new_skips_existing_keys(spark, stored):
    df = table(spark, SCHEMA, [("b", 9, MARCH), ("c", 1, MARCH)])
    for _ in range(2):
        insert_new(stored, df, ["id"], key_fixes_time=False)
    assert_rows(stored.read(), [*EXISTING_ROWS, ("c", 1, MARCH)])


def test_orphaned_files_from_killed_insert_do_not_create_duplicates(
    spark, stored, tmp_path
):
    df = table(spark, SCHEMA, [("c", 1, MARCH), ("d", 1, MARCH)])
    committed_task_path = f"{tmp_path}/_temporary/0/task_202401010000_0001_m_000009"
    df.filter("id = 'c'").write.parquet(f"{committed_task_path}/period=2024-03")
    insert_new(stored, df, ["id"])
    assert_rows(stored.read(), [*EXISTING_ROWS, ("c", 1, MARCH), ("d", 1, MARCH)])


def test_opening_table_with_different_partition_granularity_raises(spark, stored):
    with pytest.raises(ValueError, match="not partitioned by day"):
        PartitionedTable(spark, stored.path, SCHEMA, "day", "day")
