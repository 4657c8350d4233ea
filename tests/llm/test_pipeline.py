"""Test that each corpus pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from lakeworks.llm.corpus import DOCUMENT_SCHEMA, read_documents
from lakeworks.workspace import as_table
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support.builders import assert_rows, collect_rows, table

BENCHMARK_ITEM = generate_text(500, 40)
CLEAN_DOCS = [(100 + n, generate_text(100 + n, 150)) for n in range(60)]
# The low-quality text is synthetic test data.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(n, 150).replace(" ", "### ")) for n in range(10)
]
EXACT_DUPLICATE = (99, CLEAN_DOCS[0][1])
NEAR_DUPLICATE = (300, CLEAN_DOCS[1][1].replace(" ", "\n", 3))
CONTAMINATED_DOC = (
    301,
    f"{generate_text(301, 100)} {BENCHMARK_ITEM} {generate_text(302, 100)}",
)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        records = [(doc_id, text, None, "web", None) for doc_id, text in rows]
        labels = [
            *((n, 1) for n, _ in CLEAN_DOCS[::2]),
            *((n, 0) for n, _ in LOW_QUALITY_DOCS[::2]),
        ]
        tables = {
            "documents": table(spark, DOCUMENT_SCHEMA, records),
            "labels": table(spark, "doc_id bigint, quality int", labels),
            "benchmark": table(
                spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_rows(spark, corpus):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        CONTAMINATED_DOC,
        *EDGE_CASE_ROWS,
    ]
    removed_by_stage = {
        "quality": LOW_QUALITY_DOCS,
        "exact_dedup": [EXACT_DUPLICATE, (1, None), (4, "Twice the same row.")],
        "near_dedup": [NEAR_DUPLICATE, (3, " \t\r\n")],
        "decontamination": [CONTAMINATED_DOC],
    }
    corpus_dir = corpus(rows)
    docs_df = with_conflicting_columns(read_documents(spark, corpus_dir))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs_df
        docs_df = as_table(stage(spark, docs_df, corpus_dir), name)
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df.select("doc_id", "text"), rows)
    first_chunks_df = pack_stage(spark, docs_df, corpus_dir).filter("start = 0")
    assert_rows(first_chunks_df.select("doc_id"), collect_rows(docs_df, "doc_id"))


@pytest.mark.parametrize("kept", [CLEAN_DOCS, []], ids=["planted", "empty"])
def test_end_to_end_run_packs_only_clean_documents(spark, corpus, kept):
    rows = kept and [
        *kept,
        *LOW_QUALITY_DOCS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        CONTAMINATED_DOC,
    ]
    assert_rows(
        corpus_pipeline.run(spark, corpus(rows)).select("doc_id"),
        [(n,) for n, _ in kept],
    )
