"""Persist intermediate data to the cluster's shared folder so it survives executor loss."""

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, setting it as the checkpoint directory if unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode falls back to a
    temporary folder, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="lakeworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_unique_name(label: str) -> str:
    """Return ``label`` with a unique suffix, usable as a folder name or SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage.

    Subsequent actions see the same rows in the same partitions, even after executor loss.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def as_table(rows: DataFrame, label: str = "table") -> DataFrame:
    """Materialize ``rows`` as Parquet, which is more compact and supports column pruning."""
    return write_parquet(rows, make_temp_path(rows.sparkSession, label))


def iteration_store(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a replacement for ``materialize`` that persists the state of an iterative algorithm.

    A checkpoint retains the optimizer's size estimate, which each self-join of the state squares.
    After a few iterations, query planning stalls on numbers with millions of digits. A Parquet
    table reports its actual size instead. Writes alternate between two folders, so only the last
    two states remain readable.
    """
    folder = make_temp_path(spark, label)
    paths = itertools.cycle([f"{folder}/even", f"{folder}/odd"])
    return lambda state_df: write_parquet(state_df, next(paths))
