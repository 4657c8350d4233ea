"""Readers and writers for plain Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import use_utc
from lakeworks.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``; it may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with an explicit schema, treating timestamps without a time zone as UTC."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and newly added files in a directory."""
    use_utc(spark)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
