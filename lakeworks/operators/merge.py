"""Idempotent inserts and upserts for partitioned tables."""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, expr, struct, to_date

from lakeworks.operators.joins import LookupTable, join_null_safe
from lakeworks.sources.partitioned import PartitionedTable
from lakeworks.workspace import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the smallest ``order_by`` row. Uses map-side aggregation."""
    return _one_per_key(rows, key, order_by, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest ``order_by`` row. Nulls sort lowest."""
    return _one_per_key(rows, key, order_by, "max_by")


def _one_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in key)
    row = call_function(agg_name, expr(f"struct({value_cols_sql})"), struct(*order_by))
    return rows.groupBy(*key).agg(row.alias("_row")).select(*key, "_row.*")


def filter_new_rows(
    table: PartitionedTable, rows: DataFrame, key: Sequence[str], key_fixes_time: bool
) -> DataFrame:
    """Return the ``rows`` whose key is not yet in the table, for the table's writer to append.

    ``rows`` must be materialized and unique by key. ``key_fixes_time`` means a key always has the
    same timestamp, so the scan is pruned to the partitions of the incoming rows. A small batch is
    broadcast to avoid shuffling the stored keys.
    """
    table.recover()
    partitions = table.partitions()
    if partitions and key_fixes_time:
        partitions &= table.partitions_of(rows)
    if not partitions:
        return rows
    stored_keys_df = table.read(partitions).select(*key)
    matched_keys_df = (
        LookupTable(rows.select(*key), key).join(stored_keys_df, "semi").distinct()
    )
    return join_null_safe(rows, matched_keys_df, key, "anti")


def insert_new(
    table: PartitionedTable,
    rows: DataFrame,
    key: Sequence[str],
    key_fixes_time: bool = True,
) -> None:
    """Append the ``rows`` whose key is not yet in the table. ``rows`` must be unique by key.

    The table itself is the source of truth for what was written. Retrying after a failure, even a
    partial write, appends only the missing rows.
    """
    table.append(filter_new_rows(table, materialize(rows), key, key_fixes_time))


@dataclass(frozen=True)
class UpsertPlan:
    """An upsert that has been staged but not yet applied.

    Refresh downstream tables from ``rows`` before calling ``apply``. Once it is applied, the
    previous dates of the changed rows are lost, so a failure before the refresh would be
    unrecoverable.

    Attributes:
        table: The target table.
        dates: The old and new dates of the changed rows; None represents a null timestamp.
        partitions: The target partitions that contain these dates.
        rows: The staged replacement data for those partitions.
    """

    table: PartitionedTable
    dates: set[datetime.date | None]
    partitions: set[str]
    rows: DataFrame

    def apply(self) -> None:
        """Overwrite the affected partitions with the staged data."""
        self.table.publish(self.partitions)


def plan_upsert(
    table: PartitionedTable,
    changes_df: DataFrame,
    key: Sequence[str],
    version_col: str,
    locate: Callable[[DataFrame], set[str]] | None = None,
) -> UpsertPlan:
    """Stage an upsert that keeps only the highest ``version_col`` row per key in ``changes_df``.

    Stored rows are included in the comparison, so a replayed or stale change is a no-op. Rows with
    other keys are unchanged, including duplicates. ``locate`` returns the partitions that may
    contain a DataFrame's keys; without it, the whole table is scanned.
    """
    table.recover()
    changes_df = materialize(
        last_per_key(changes_df.select(*table.columns), key, [version_col])
    )
    changed_keys = LookupTable(changes_df.select(*key), key)

    def get_candidate_rows(stored_df: DataFrame) -> DataFrame:
        return changed_keys.join(stored_df, "semi").unionByName(changes_df)

    scanned_df = table.read(locate(changes_df) if locate else None)
    affected_dates_df = (
        get_candidate_rows(scanned_df).select(to_date(table.time)).distinct()
    )
    dates = {row[0] for row in affected_dates_df.collect()}
    partitions = table.partitions_on(dates)
    stored_df = table.read(partitions)
    latest_df = last_per_key(get_candidate_rows(stored_df), key, [version_col])
    merged_df = table.cluster(
        changed_keys.join(stored_df, "anti").unionByName(latest_df)
    )
    return UpsertPlan(table, dates, partitions, table.stage(merged_df))
