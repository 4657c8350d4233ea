"""Spark session creation and configuration helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # This is also the minimum file split size. With the 4 MB default, one core spends seconds
    # parsing a split of compressed JSON while the others are idle.
    "spark.sql.files.openCostInBytes": "512k",
    # A long-running stream would otherwise retain the checkpointed data of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active ``setting`` override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all stored timestamps and reported dates use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks may overlap, including across threads. The most recent active override takes precedence,
    and the original value is restored when the last block exits.
    """
    token = object()
    with _overrides_lock:
        values = _overrides.setdefault(
            (spark, name), {"original": spark.conf.get(name, None)}
        )
        spark.conf.set(name, str(value))
        values[token] = str(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            if len(values) == 1:
                del _overrides[spark, name]
            if (current := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, current)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
