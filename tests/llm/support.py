"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import table

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vel",
    "or",
    "ni",
    "des",
    "ba",
    "quo",
)
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "kept",
        "key",
        "score",
        "rank",
        "length",
        "start",
        "offset",
        "ids",
        "fingerprint",
        "leaks",
    ),
    *(
        "text_hash",
        "digest",
        "blob_id",
        "secrets",
        "versions",
        "good",
        "lot",
        "number",
        "count",
    ),
    *(
        "n_tokens",
        "lang_pred",
        "pii_spans",
        "log_weight",
        "host",
        "day",
        "rule",
        "_salt",
        "_ways",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate reproducible synthetic text from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [".", ","]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Twice the same row."),
    (4, "Twice the same row."),
    (5, "One id with"),
    (5, "two texts."),
    (None, "A row without an id."),
    (None, "And quite another such row, which is longer."),
    (-(2**63), "İstanbul ǅ é 😀 中文没有空格   \x00\x1c\x85 <|endoftext|> it's"),
    (2**63 - 1, generate_text(0, 60_000)),
    (6, "x" * 5_000),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, "doc_id bigint, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns({name: lit("foreign") for name in CONFLICTING_COLUMN_NAMES})
