"""Corpus table readers and helpers for joining narrow results back to the full rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from lakeworks.operators.joins import LookupTable
from lakeworks.sources.parquet import read_table
from lakeworks.workspace import make_unique_name

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return read_table(spark, data_dir, "documents", DOCUMENT_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``quality`` is 1 for good and 0 for bad."""
    return read_table(spark, data_dir, "labels", "doc_id bigint, quality int")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data."""
    return read_table(spark, data_dir, "benchmark", "item_id bigint, text string")


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_hash() -> Column:
    """Return ``text_hash``, which distinguishes rows with a duplicate or null ``doc_id``."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def select_unique_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` and ``text_hash`` pair in ``selected``.

    Rows are deduplicated map-side before the shuffle, and the join reuses that shuffle. A struct
    join key would prevent the reuse, since Spark casts one side when field nullability differs.
    """
    key = make_unique_name("document")
    deduped = docs.withColumn(
        key, concat_ws(":", "doc_id", text_hash())
    ).dropDuplicates([key])
    selected_keys = selected.select(concat_ws(":", "doc_id", "text_hash").alias(key))
    return deduped.join(selected_keys, key, "semi").drop(key)


def enrich_from_table(
    df: DataFrame, keys: Mapping[str, Column], table: DataFrame
) -> DataFrame:
    """Left join the non-key columns of a materialized ``table`` that is unique on ``keys``.

    The added columns are null for unmatched rows and overwrite existing columns of the same name.
    """
    row_col = make_unique_name("row")
    keyed_df = df.select(
        struct("*").alias(row_col), *(key.alias(n) for n, key in keys.items())
    )
    lookup_cols = [name for name in table.columns if name not in keys]
    original_cols = [
        col(row_col)[name].alias(name) for name in df.drop(*lookup_cols).columns
    ]
    return (
        LookupTable(table, list(keys))
        .join(keyed_df)
        .select(*original_cols, *lookup_cols)
    )
