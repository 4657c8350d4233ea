"""Test that chunked processing of long texts limits memory use without changing results."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeworks.llm import decontamination, languages, quality, texts
from tests.llm.support import generate_text

BENCHMARK_ITEM = generate_text(1, 30).rstrip(".,")
MATCH_RULE = decontamination.MatchRule()
MIXED_TEXTS = pa.array(
    [
        "",
        generate_text(2, 300),
        "?! " * 90,
        "a",
        f"İx{' ' * 200}中文 {generate_text(3, 40)}",
        "",
    ]
)


def leaks(docs, item=BENCHMARK_ITEM):
    index = decontamination._Index.of([(7, item)], MATCH_RULE)
    return decontamination._find_leaks(index, MATCH_RULE, docs).to_pylist()


def language_grams(docs):
    return [part.tolist() for part in languages._distinct_ngram_buckets(docs)]


def quality_totals(docs):
    chunks = quality._ngram_buckets(docs)
    return sum(
        texts.sum_per_text(buckets.sum(axis=0), bounds) for buckets, bounds in chunks
    ).tolist()


@given(st.lists(st.text("aB 1.é"), min_size=1), st.integers(1, 4), st.integers(1, 9))
def test_chunks_reassemble_into_normalized_texts(docs, overlap, chunk_size):
    chars_by_doc = [{} for _ in docs]
    for chunk in texts.iter_normalized_chunks(docs, "L", overlap, chunk_size):
        for doc_index, offset, code_point in zip(
            texts.text_indices(chunk.bounds), chunk.origins, chunk.codes
        ):
            chars_by_doc[doc_index][offset] = chr(code_point)
    words = (
        "".join(c if c.isalpha() else " " for c in doc).lower().split() for doc in docs
    )
    assert ["".join(chars.values()) for chars in chars_by_doc] == [
        " ".join(["", *w, ""]) for w in words
    ]


@pytest.mark.parametrize("size", [1, 7, 100])
@pytest.mark.parametrize("features", [language_grams, quality_totals])
def test_features_are_independent_of_chunk_size(monkeypatch, features, size):
    expected = features(MIXED_TEXTS)
    monkeypatch.setattr(texts, "_STRETCH_CHARS", size)
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", size)
    assert features(MIXED_TEXTS) == expected


def test_longest_match_is_found_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(texts, "_STRETCH_CHARS", 100)
    item = "".join(filter(str.isalpha, BENCHMARK_ITEM))[: MATCH_RULE.window]
    edited = "z".join(
        item[offset : offset + 11] for offset in range(0, MATCH_RULE.window, 11)
    )
    for start in range(100, 200):
        expected_leak = dict(
            item_id=7,
            start=start,
            end=start + len(edited),
            edits=MATCH_RULE.edits,
            coverage=1,
        )
        docs = pa.array(["", "y" * start + edited + "y" * 150, "clean"])
        assert leaks(docs, item) == [[], [expected_leak], []]


@pytest.mark.parametrize("work", [leaks, language_grams, quality_totals])
def test_peak_memory_is_under_ten_times_input_size(work):
    docs = pa.array([generate_text(4, 1_000) * 1_500])
    tracemalloc.start()
    try:
        work(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * docs.nbytes
