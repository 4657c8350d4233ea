"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _normalize_table(table: pa.Table) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Return column (name, type) pairs and sorted rows, with timestamps cast to naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    types = [
        "list" if pa.types.is_list(column.type) else str(column.type)
        for column in columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return list(zip(table.column_names, types)), sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so rounding error cannot reorder rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, reference_sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the reference SQL run in DuckDB."""
    columns, rows = _normalize_table(df.toArrow())
    expected_columns, expected_rows = _normalize_table(
        connect_duckdb(data_dir).sql(reference_sql).to_arrow_table()
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    for row, expected in zip(rows, expected_rows):
        assert all(map(_values_match, row, expected)), f"{row} != {expected}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
