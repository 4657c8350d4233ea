"""Corpus jobs that write files or maintain state. Inputs are Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import packing
from lakeworks.llm.exact_duplicates import TextIndex
from lakeworks.llm.secret_scans import SecretLedger
from lakeworks.llm.url_lists import flag_blocked_captures


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = packing.END_OF_DOCUMENT_ID,
    pad_id: int = 0,
) -> None:
    """Write the documents as padded training sequences of token ids."""
    packed = packing.pack_documents(
        spark.read.parquet(documents), tokenizer, end_id, capacity
    )
    packing.assemble_sequences(packed, capacity, pad_id).write.parquet(output)


def index_texts(spark: SparkSession, delivery: str, index: str) -> DataFrame:
    """Add a batch of documents to the deduplication index and report which are duplicates."""
    return TextIndex(spark, index).add(spark.read.parquet(delivery))


def scan_secrets(spark: SparkSession, history: str, ledger: str) -> DataFrame:
    """List file versions that contain secrets, scanning only content not yet in the ledger."""
    return (
        SecretLedger(spark, ledger)
        .scan(spark.read.parquet(history))
        .filter("size(secrets) > 0")
    )


def judge_urls(spark: SparkSession, captures: str, entries: str) -> DataFrame:
    """Flag blocked captures using the URL list entries in effect at each capture's fetch time."""
    return flag_blocked_captures(
        spark.read.parquet(captures), spark.read.parquet(entries)
    )
