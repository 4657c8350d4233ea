"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lakeworks.llm.corpus import read_benchmark, read_documents, read_labels
from lakeworks.llm.decontamination import with_leaks
from lakeworks.llm.exact_duplicates import exact_duplicate_groups
from lakeworks.llm.languages import identify_languages, train_language_model
from lakeworks.llm.packing import build_packing_manifest
from lakeworks.llm.pretokens import resolve_tokenizer_path
from lakeworks.llm.pseudonyms import pseudonymize
from lakeworks.llm.quality import resample
from lakeworks.llm.simhash import near_duplicate_groups
from lakeworks.llm.token_counts import count_tokens, frequent_pretokens
from lakeworks.workspace import make_temp_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.lakeworks.pseudonyms.secret"
_TRIAL_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def quality_sample(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Score each document by its similarity to those labelled good, and sample the ones to keep."""
    return resample(
        read_documents(spark, data_dir), read_labels(spark, data_dir), size
    ).decisions


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps with, and at which positions."""
    leaks_df = with_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII using the key in spark.lakeworks.pseudonyms.secret."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized_df = pseudonymize(read_documents(spark, data_dir), key.encode())
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(pii_spans)) AS n_pii", "pii_spans"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is kept, ignoring ASCII case."""
    return exact_duplicate_groups(read_documents(spark, data_dir)).drop("text_hash")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the token limit."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(docs, tokenizer_path, frequent_pretokens(docs))
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)
