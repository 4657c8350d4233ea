"""Tests for intermediate data storage."""

from unittest.mock import Mock

import pytest

from lakeworks.workspace import iteration_store, make_temp_path, get_shared_folder


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert make_temp_path(spark, "star").startswith("hdfs:///shared/star_")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))


def test_size_estimate_does_not_compound_across_iterations(spark):
    store_state = iteration_store(spark, "test")
    state_df = spark.range(100)
    for _ in range(4):
        state_df = store_state(state_df.join(state_df, "id"))
    assert state_df.count() == 100
    assert (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    )
