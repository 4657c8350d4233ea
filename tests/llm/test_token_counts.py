"""Test pre-token splitting and token counts against tokenizing the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lakeworks.llm import queries
from lakeworks.llm.corpus import read_documents
from lakeworks.llm.packing import PACKING_TOKENIZER
from lakeworks.llm.pretokens import CachingEncoder, split, resolve_tokenizer_path
from lakeworks.llm.token_counts import count_tokens, frequent_pretokens
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support.builders import assert_rows, collect_rows

TOKENIZER_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
BYTE_LEVEL_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_LEVEL_TOKENIZER = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
FRAGMENTS = [*"  \n\t\r\x0b\x1c\x85  　aJs1.,=-'<|éΣİ中😀̸́̌"]
FRAGMENTS += ["'ll", "the", "<|endoftext|>", "<|startoftext|>"]


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "tokenizer", [BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER], ids=["bytes", "words"]
)
@settings(max_examples=1_000, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_pretokens_separately_preserves_token_ids(tokenizer, texts):
    pretokens, offsets = split(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        text_pretokens = pretokens[start:end].to_pylist()
        assert [
            n for pretoken in text_pretokens for n in ids(tokenizer, pretoken)
        ] == ids(tokenizer, text)


def test_splits_plain_text_into_pretokens():
    pretokens, _ = split(pa.array(["Hello, wide  wörld 42.\nBye"]))
    expected = ["Hello", ",", " wide", " ", " wörld", " 42", ".", "\n", "Bye"]
    assert pretokens.to_pylist() == expected


@pytest.mark.parametrize(
    ("table_size", "cache_size"), [(0, 4), (50, 100), (100_000, 100_000)]
)
def test_counts_are_independent_of_lookup_table_and_cache_size(
    spark, table_size, cache_size
):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    counts_df = count_tokens(
        docs_df, TOKENIZER_PATH, frequent_pretokens(docs_df, table_size), cache_size
    )
    expected = [
        (n, len((t or "").encode()), len(ids(BYTE_LEVEL_TOKENIZER, t)))
        for n, t in EDGE_CASE_ROWS
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_frequent_pretokens_aggregates_across_partitions(spark):
    docs_df = documents(
        spark, [(n, f" often often again r{'e' * n}") for n in range(12)], 6
    )
    assert sorted(frequent_pretokens(docs_df, 2).to_pylist()) == [" again", " often"]


def test_query_matches_tokenizer_without_shuffle(spark, data):
    result_df = queries.token_counts(spark, data["sf0.001"])
    rows = collect_rows(read_documents(spark, data["sf0.001"]), "doc_id", "text")
    counts = [
        (n, len(text.encode()), len(ids(BYTE_LEVEL_TOKENIZER, text)))
        for n, text in rows
    ]
    assert_rows(result_df, [(*row, row[-1] > 1024) for row in counts])
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_corpus_returns_no_counts(spark):
    docs_df = documents(spark, [])
    assert_rows(count_tokens(docs_df, TOKENIZER_PATH, frequent_pretokens(docs_df)), [])


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        CachingEncoder(spark, str(tmp_path / "prefixed.json"))
