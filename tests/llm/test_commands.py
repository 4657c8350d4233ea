"""End-to-end CLI tests for the corpus jobs."""

from datetime import date

import pytest

from lakeworks.cli import main
from lakeworks.llm.__main__ import GROUPS
from lakeworks.llm.packing import PACKING_TOKENIZER
from lakeworks.llm.pretokens import resolve_tokenizer_path
from tests.support.builders import assert_rows, parse_utc, table

# The password is a dummy value for testing.
TEXTS = {1: "the cat", 2: "The cat", 3: "password=made-up-for-a-test"}


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("corpus pack @documents.parquet {} @out --capacity 60", "length(ids)", [240]),
        (
            "corpus index_texts @documents.parquet @index --save @out",
            "keep_id",
            [2, 2, 3],
        ),
        ("corpus scan_secrets @documents.parquet @ledger --save @out", "doc_id", [3]),
        (
            "corpus judge_urls @documents.parquet @lists --save @out",
            "int(blocked)",
            [0, 0, 1],
        ),
        ("query token_counts @ --limit 2 --save @out", "int(over_limit)", [0, 0, 1]),
    ],
    ids=["pack", "index", "secrets", "urls", "query"],
)
def test_command_runs_expected_job(spark, tmp_path, line, column, expected):
    rows = [
        (doc_id, text, f"http://{doc_id}.example", parse_utc("2024-01-02"))
        for doc_id, text in TEXTS.items()
    ]
    docs_df = table(
        spark, "doc_id bigint, text string, url string, fetched_at timestamp", rows
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    block_rule = ("spam", "2.example", "block", date(2024, 1, 1))
    url_lists_df = table(
        spark,
        "list_name string, pattern string, action string, listed_on date",
        [block_rule],
    )
    url_lists_df.write.parquet(f"{tmp_path}/lists")

    line = line.replace("@", f"{tmp_path}/").format(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    main(line.split(), spark, GROUPS)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").selectExpr(column), [*zip(expected)]
    )
