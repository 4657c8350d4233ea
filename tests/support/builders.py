"""Helpers for building small test inputs and collecting results as Python values."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.streaming.topics import MESSAGE_SCHEMA, FolderTopic


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _make_arrow_table(schema: str, records: list[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: str, records: list[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_make_arrow_table(schema, records))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting only ``columns``."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(collect_rows(df))
    missing = Counter(expected) - actual
    unexpected = actual - Counter(expected)
    assert (
        not missing and not unexpected
    ), f"missing: {dict(missing)}, surplus: {dict(unexpected)}"


def _make_arrow_messages(
    payloads: tuple, first_offset: int = 0, arrival: str = "2024-04-01"
) -> pa.Table:
    values = [json.dumps(p).encode() if isinstance(p, dict) else p for p in payloads]
    records = [
        (first_offset + i, 0, parse_utc(arrival), None, v) for i, v in enumerate(values)
    ]
    return _make_arrow_table(MESSAGE_SCHEMA, records)


def make_messages_df(spark: SparkSession, *payloads: dict | bytes | None) -> DataFrame:
    """Create a DataFrame of messages with offsets starting at 0."""
    return spark.createDataFrame(_make_arrow_messages(payloads))


class Producer:
    """Publishes messages to a folder topic, writing one Parquet file per ``send`` call."""

    def __init__(self, spark: SparkSession, parent: Path) -> None:
        self._spark = spark
        self._sent = 0
        self.folder = parent / "topic"
        self.folder.mkdir()

    def send(self, *payloads: dict | bytes | None, arrival: str = "2024-04-01") -> None:
        filename = f"{uuid.uuid4().hex}.parquet"
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(
            _make_arrow_messages(payloads, self._sent, arrival),
            self.folder / f".{filename}",
        )
        (self.folder / f".{filename}").rename(self.folder / filename)
        self._sent += len(payloads)

    def stream(self) -> DataFrame:
        return FolderTopic(str(self.folder)).from_earliest(self._spark)
