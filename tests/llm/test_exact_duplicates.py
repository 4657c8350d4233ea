"""Test the extendible hash index against a plain group-by, forcing bucket splits and collisions."""

from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest

from lakeworks.llm import queries, sql
from lakeworks.llm.corpus import select_unique_documents, read_documents, text_hash
from lakeworks.llm.exact_duplicates import Directory, TextIndex, drop_exact_duplicates
from lakeworks.sources.folders import Folder
from lakeworks.workspace import as_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows
from tests.support.comparison import assert_matches_sql

DUPLICATE_ROWS = [(10 + n, generate_text(n % 40, 20)) for n in range(100)]
CASE_VARIANT_ROWS = [
    (200, "Été"),
    (201, "ÉTé"),
    (202, "été"),
    (203, "ÉTÉ"),
    (None, "été"),
    (204, "été "),
]


def normalise_text(text):
    return (text or "").encode().lower()


def brute_force_duplicate_groups(rows, indexed_rows=()):
    groups = defaultdict(list)
    for doc_id, text in [*indexed_rows, *rows]:
        groups[normalise_text(text)].append(doc_id)
    result = []
    for doc_id, content in ((doc_id, normalise_text(text)) for doc_id, text in rows):
        keep_id = max((n for n in groups[content] if n is not None), default=None)
        digest = sha256(content).hexdigest()
        result.append(
            (doc_id, keep_id, len(groups[content]), doc_id == keep_id, digest)
        )
    return result


def test_only_overflowing_buckets_split_and_directory_doubles():
    single_bucket = Directory.from_lines(["0 first"])
    directory = single_bucket.split(np.array([1, 1, 1, 1, 3, 3, 0, 50]), capacity=10)
    assert directory.buckets.tolist() == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]
    assert (
        Directory.from_lines(directory.to_lines()).locations() == directory.locations()
    )
    assert single_bucket.split(np.ones(8), capacity=4).buckets.tolist() == [0b10, 0b11]


@pytest.mark.parametrize("hash_bits", [63, 2], ids=["whole hash", "colliding"])
def test_duplicate_groups_match_brute_force_on_edge_cases(
    spark, tmp_path, no_broadcasts, hash_bits
):
    rows = [*EDGE_CASE_ROWS, *DUPLICATE_ROWS, *CASE_VARIANT_ROWS]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=2_000, hash_bits=hash_bits)
    groups_df = index.add(with_conflicting_columns(documents(spark, rows)))
    assert_rows(groups_df.drop("text_hash"), brute_force_duplicate_groups(rows))
    assert_rows(
        index.entries().select("content"),
        [*{(normalise_text(text),) for _, text in rows}],
    )
    assert len(index.directory().locations()) > 3


def test_incremental_batches_grow_index_and_rewrite_only_affected_buckets(
    spark, tmp_path
):
    def add_batch(rows):
        index = TextIndex(spark, str(tmp_path), bucket_bytes=1_500)
        assert_rows(
            index.add(documents(spark, rows)).drop("text_hash"),
            brute_force_duplicate_groups(rows, indexed_rows),
        )
        indexed_rows.extend(rows)
        return index.directory().locations()

    indexed_rows = []
    add_batch([])
    after_small_batch = add_batch(DUPLICATE_ROWS[:10])
    after_large_batch = add_batch(DUPLICATE_ROWS[10:])
    after_duplicate = add_batch([(0, DUPLICATE_ROWS[0][1].upper())])
    assert len(after_small_batch) < len(after_large_batch) == len(after_duplicate)
    assert len(after_duplicate.items() - after_large_batch.items()) == 1
    add_batch([(1_000 + doc_id, text) for doc_id, text in DUPLICATE_ROWS])


def test_interrupted_batch_is_not_committed(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path))
    index.add(documents(spark, DUPLICATE_ROWS[:50]))
    with patch.object(Folder, "write_note", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            index.add(documents(spark, DUPLICATE_ROWS[50:]))
    groups_df = index.add(documents(spark, DUPLICATE_ROWS[50:]))
    assert_rows(
        groups_df.drop("text_hash"),
        brute_force_duplicate_groups(DUPLICATE_ROWS[50:], DUPLICATE_ROWS[:50]),
    )


def test_deduplication_keeps_one_row_per_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, "tie"), (7, "TIE")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(7,), *((n,) for n, _ in set(EDGE_CASE_ROWS) if n != 1)],
    )


def test_select_unique_documents_shuffles_each_side_once(spark, data, no_broadcasts):
    docs_df = read_documents(spark, data["sf0.001"])
    deduped_df = select_unique_documents(
        docs_df, as_table(docs_df.select("doc_id", text_hash()))
    )
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_query_matches_reference_sql(spark, data):
    result_df = queries.exact_duplicates(spark, data["sf0.01"])
    assert_matches_sql(result_df, sql.EXACT_DUPLICATES, data["sf0.01"])
