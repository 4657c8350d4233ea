"""A key-to-partition index for looking up keys without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, to_date, xxhash64

from lakeworks.sources.folders import Folder
from lakeworks.sources.parquet import read_parquet
from lakeworks.sources.partitioned import PartitionedTable

_NUM_BUCKETS = 1 << 16


class KeyIndex:
    """An append-only index from each key of a table to every date on which it has had a row.

    Files are sorted by hash bucket, so a lookup reads only the Parquet pages of matching buckets.
    A false positive only costs one extra partition scan. Writers therefore update the index before
    writing to the table, and need no transaction.
    """

    def __init__(self, table: PartitionedTable, key: Sequence[str], path: str) -> None:
        self._table = table
        self._key = key
        self._path = path
        self._folder = Folder(table.spark, path)
        self._folder.create()

    def add(self, df: DataFrame) -> None:
        """Index rows that are about to be written to the table."""
        self._entries(df).distinct().orderBy("bucket").write.mode("append").parquet(
            self._path
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that may contain the keys in ``df``.

        An empty index is first backfilled from the table.
        """
        if not self._folder.names() and self._table.partitions():
            self.add(self._table.read())
        lookup_df = self._entries(df)
        buckets = ", ".join(
            str(row.bucket) for row in lookup_df.select("bucket").distinct().collect()
        )
        index_df = read_parquet(
            self._table.spark, self._path, "bucket int, hash bigint, day date"
        )
        matched_df = index_df.filter(f"bucket IN ({buckets or 'NULL'})").join(
            lookup_df, "hash", "semi"
        )
        days = [row.day for row in matched_df.select("day").distinct().collect()]
        return self._table.partitions_on(days)

    def _entries(self, df: DataFrame) -> DataFrame:
        key_hash = xxhash64(*self._key)
        return df.select(
            pmod(key_hash, lit(_NUM_BUCKETS)).cast("int").alias("bucket"),
            key_hash.alias("hash"),
            to_date(self._table.time).alias("day"),
        )
