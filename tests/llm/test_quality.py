"""Tests for importance resampling: accuracy on held-out labels and sampling properties."""

import numpy as np
import pytest

from lakeworks.llm.corpus import read_documents, read_labels
from lakeworks.llm.quality import resample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows, collect_rows, table

HIGH_QUALITY_DOCS = [(100 + n, generate_text(n, 150)) for n in range(80)]
# The low-quality documents are synthetic.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(n, 150).replace(" ", " | ")) for n in range(10)
]
LOW_QUALITY_DOCS += [(210 + n, f"{generate_text(n, 1)} " * 150) for n in range(10)]
LABELS = [
    *((n, 1) for n, _ in HIGH_QUALITY_DOCS[::2]),
    *((n, 0) for n, _ in LOW_QUALITY_DOCS[::2]),
]


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, quality int", rows)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, data):
    labels_df = read_labels(spark, data["sf0.1"])
    sample = resample(
        read_documents(spark, data["sf0.1"]), labels_df.where("doc_id % 2 = 0")
    )
    held_out_pdf = sample.decisions.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    keep_rates = held_out_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.998 and keep_rates[0] <= 0.05


def test_keeps_language_underrepresented_in_labels(spark):
    rare_language_docs = [
        (300 + n, generate_text(n, 300, ("zu", "ei", "ach"))) for n in range(12)
    ]
    short_low_quality_doc = (400, "ka | " * 6)
    docs_df = documents(
        spark,
        [
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            *rare_language_docs,
            short_low_quality_doc,
        ],
    )
    sample = resample(
        docs_df,
        make_labels_df(spark, [*LABELS, (300, 1), (301, 1), (302, 1), (400, 0)]),
    )
    assert_rows(
        sample.documents.where("doc_id != 400"),
        [*HIGH_QUALITY_DOCS, *rare_language_docs],
    )


def test_scores_edge_case_rows_and_returns_sampled_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *EDGE_CASE_ROWS])
    )
    edge_case_labels = [(None, 1), (101, None), (200, 1), (999, 1), (100, 1)]
    sample = resample(docs_df, make_labels_df(spark, [*LABELS, *edge_case_labels]))
    assert sample.documents.columns == docs_df.columns
    assert_rows(
        sample.documents.select("doc_id", "text"), [*HIGH_QUALITY_DOCS, *EDGE_CASE_ROWS]
    )
    assert_rows(
        sample.decisions.where("NOT kept").select("doc_id"),
        [(n,) for n, _ in LOW_QUALITY_DOCS],
    )
    assert_rows(
        sample.decisions.where("doc_id IN (1, 2)").select("log_weight"), [(0,), (0,)]
    )


@pytest.mark.parametrize("size", [0, 17, 1_000])
def test_sample_is_top_k_regardless_of_partitioning(spark, many_tasks, size):
    single_partition, multi_partition = (
        resample(
            documents(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS], num_partitions),
            make_labels_df(spark, LABELS),
            size,
        )
        for num_partitions in (1, 4)
    )
    assert_rows(multi_partition.decisions, collect_rows(single_partition.decisions))
    top_k = sorted(
        collect_rows(single_partition.decisions, "sampling_key", "doc_id"), reverse=True
    )[:size]
    assert_rows(
        single_partition.decisions.where("kept").select("sampling_key", "doc_id"), top_k
    )
    assert_rows(
        multi_partition.documents.select("doc_id"), [(doc_id,) for _, doc_id in top_k]
    )


def test_noise_is_standard_gumbel_and_depends_on_seed(spark):
    docs_df = documents(spark, [(n, "") for n in range(5_000)])
    seed1_pdf, seed2_pdf = (
        resample(docs_df, make_labels_df(spark, []), seed=seed)
        .decisions.orderBy("doc_id")
        .toPandas()
        for seed in (1, 2)
    )
    assert seed1_pdf.sampling_key.mean() == pytest.approx(np.euler_gamma, abs=0.06)
    assert seed1_pdf.sampling_key.var() == pytest.approx(np.pi**2 / 6, abs=0.15)
    assert abs(seed1_pdf.sampling_key.corr(seed2_pdf.sampling_key)) < 0.05


@pytest.mark.parametrize("quality", [0, 1, None])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, quality):
    single_class_labels = [label for label in LABELS if label[1] == quality]
    sample = resample(
        documents(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS]),
        make_labels_df(spark, single_class_labels),
    )
    assert_rows(sample.documents, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS])


def test_empty_corpus_returns_empty_sample(spark):
    for df in resample(documents(spark, []), make_labels_df(spark, LABELS)):
        assert_rows(df, [])
