"""Test the subset-sum search against brute force, and that sequence packing is lossless."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeworks.llm import packing, queries
from lakeworks.llm.corpus import read_documents
from lakeworks.llm.pretokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows, collect_rows

TOKENIZER_PATH = resolve_tokenizer_path(packing.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4)


def encode_text(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def split_into_chunks(rows, capacity):
    return [
        (doc_id, start, ids[start : start + capacity].tobytes(), len(ids))
        for doc_id, ids in ((doc_id, encode_text(text)) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
    ]


def pack(docs_df, capacity):
    return packing.pack_documents(docs_df, TOKENIZER_PATH, 2, capacity)


@settings(deadline=None, database=None)
@given(stock=HISTOGRAMS, room=st.integers(0, 100))
def test_find_best_fill_is_optimal(stock, room):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in stock.items())
    )
    best_fill = packing.find_best_fill(room, stock.items())
    assert sum(best_fill.elements()) == max(
        total for total in map(sum, candidates) if total <= room
    )
    assert best_fill <= Counter(stock)


@settings(deadline=None, database=None)
@given(histogram=HISTOGRAMS)
def test_plan_uses_each_chunk_exactly_once(histogram):
    plan = list(packing.plan_sequences(histogram, 40))
    used_counts = Counter(
        length
        for pattern, repeats in plan
        for length in [*pattern.elements()] * repeats
    )
    assert used_counts == histogram
    assert all(sum(pattern.elements()) <= 40 for pattern, _ in plan)


def test_plan_beats_first_fit_and_does_not_grow_with_corpus_size():
    count = 10**12
    plan = list(
        packing.plan_sequences({7: count, 5: count, 4: 2 * count, 3: 2 * count}, 13)
    )
    assert plan == [({7: 1, 3: 2}, count), ({5: 1, 4: 2}, count)]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        list(packing.plan_sequences({11: 1}, 10))


def test_packing_round_trips_every_document(spark, many_tasks):
    rows = [*EDGE_CASE_ROWS, *((10 + n, generate_text(n, n % 40)) for n in range(200))]
    packed_df = pack(with_conflicting_columns(documents(spark, rows)), 96)
    assert_rows(
        packed_df.select("doc_id", "start", "ids", "doc_tokens"),
        split_into_chunks(rows, 96),
    )

    expected = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "ids")
    ):
        assert len(expected[sequence_id]) == 4 * offset
        expected[sequence_id] += ids
    assert list(expected) == list(range(len(expected)))
    sequences = collect_rows(
        packing.assemble_sequences(packed_df, 96), "sequence_id", "n_tokens", "ids"
    )
    assert {
        sequence_id: ids[: 4 * n_tokens] for sequence_id, n_tokens, ids in sequences
    } == expected


@pytest.mark.parametrize(("texts", "ids"), [(3, [2, 2, 2, 9, 9, 9]), (4, [2, 2, 2, 2])])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, texts, ids):
    packed_df = pack(documents(spark, [(n, "") for n in range(texts)]), 6)
    sequences_df = packing.assemble_sequences(packed_df, 6, pad_id=9)
    assert_rows(sequences_df.select("ids"), [(np.array(ids, "<u4").tobytes(),)])


def test_splits_documents_too_long_to_share_a_sequence(spark):
    rows = [(n, "the " * 35) for n in range(32)]
    packed_df = pack(documents(spark, rows), 64)
    assert_rows(
        packed_df.select("doc_id", "start", "ids", "doc_tokens"),
        split_into_chunks(rows, 32),
    )
    assert_rows(
        packed_df.groupBy("sequence_id").sum("length"), [(n, 64) for n in range(18)]
    )


def test_packing_is_independent_of_partitioning(spark, many_tasks):
    rows = [(n, generate_text(n % 7, n % 7)) for n in range(60)]
    assert_rows(
        pack(documents(spark, rows, 1), 32),
        collect_rows(pack(documents(spark, rows, 5), 32)),
    )


def test_query_uses_minimum_number_of_sequences(spark, data):
    result_df = queries.packed_sequences(spark, data["sf0.01"])
    chunks = split_into_chunks(
        collect_rows(read_documents(spark, data["sf0.01"]), "doc_id", "text"), 4096
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in chunks
    ]
    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    lengths = [
        length
        for _, length in collect_rows(result_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) <= 4096 and len(lengths) == -(-sum(lengths) // 4096)


def test_empty_corpus_produces_no_sequences(spark):
    assert_rows(packing.assemble_sequences(pack(documents(spark, []), 8), 8), [])
