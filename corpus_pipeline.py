"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one. All stages but the last are filters that return a
subset of the rows unchanged, including any extra columns. Null text is treated as an empty string,
other columns are nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm.corpus import read_benchmark, read_documents, read_labels
from lakeworks.llm.decontamination import drop_contaminated
from lakeworks.llm.exact_duplicates import drop_exact_duplicates
from lakeworks.llm.packing import build_packing_manifest
from lakeworks.llm.quality import resample
from lakeworks.llm.simhash import drop_near_duplicates
from lakeworks.workspace import as_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards good labels; duplicate rows get the same outcome."""
    return resample(docs, read_labels(spark, sf_dir)).documents


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id; identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the manifest of chunk positions."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir), name)
    return docs
