"""Test the q-gram filter and banded alignment against a brute-force edit distance."""

import random
import re

import numpy as np
import pytest

from lakeworks.llm import queries
from lakeworks.llm.corpus import read_benchmark, read_documents
from lakeworks.llm.decontamination import MatchRule, drop_contaminated, with_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows, collect_rows, table

# The question is synthetic test data.
QUESTION = "Which of the seven bridges of Velmarö was rebuilt after the flood, and who paid for it"


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(pattern, text):
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        diagonal = np.append(costs[0] + 1, costs[:-1] + (text_chars != char))
        costs = (
            np.minimum.accumulate(np.minimum(diagonal, costs + 1) - positions)
            + positions
        )
    return costs.min()


def brute_force_leaks(docs, items, rule):
    for item_id, item in ((item_id, folded(item)) for item_id, item in items):
        width = min(len(item), rule.window)
        max_edits = min(width * rule.edits // rule.window, width // rule.gram - 1)
        starts = {*range(0, len(item) - width, rule.stride), len(item) - width}
        for doc_id, text in docs:
            distances = [
                min_edit_distance(item[start : start + width], folded(text))
                for start in starts
            ]
            if matched := [distance for distance in distances if distance <= max_edits]:
                yield doc_id, item_id, min(matched), len(matched) / len(starts)


@pytest.mark.parametrize(
    ("rule", "alphabet", "block_chars"),
    [
        (MatchRule(), "abcdefgh ", 10_000),
        (MatchRule(window=16, stride=3, edits=3, gram=4), "ab", 100),
        (MatchRule(window=60, stride=20, edits=19, gram=3), "abcd", 10_000),
    ],
    ids=["default", "repetitive, in blocks", "wide bands"],
)
def test_filter_and_alignment_match_brute_force(spark, rule, alphabet, block_chars):
    rng = random.Random(3)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3 * rule.edits)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + random_text(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return (
            random_text(rng.choice([0, 30])) + text + random_text(rng.choice([0, 30]))
        )

    items = list(enumerate(map(random_text, (2, 12, 30, 64, 90, 130))))
    docs = [(n, apply_random_edits(rng.choice(items)[1])) for n in range(80)]
    leaks_df = with_leaks(
        documents(spark, docs), make_benchmark_df(spark, items), rule, block_chars
    )
    expected = list(brute_force_leaks(docs, items, rule))
    assert len(expected) > 20
    assert_rows(
        leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )


def test_fuzzy_match_offsets_refer_to_original_text(spark):
    passage = QUESTION.upper().replace(" ", " -\n").replace("SEVEN", "SEVN")
    docs_df = documents(spark, [(1, f"😀  Quiz!  {passage}?  {generate_text(1, 50)}")])
    leaks_df = with_leaks(docs_df, make_benchmark_df(spark, [(7, f" {QUESTION}?")] * 2))
    assert_rows(
        leaks_df.selectExpr("inline(leaks)"), [(7, 10, 10 + len(passage), 0, 1.0)]
    )


def test_match_does_not_span_document_boundaries(spark):
    halves_df = table(
        spark, "doc_id bigint, text string", [(1, QUESTION[:45]), (2, QUESTION[45:])]
    )
    assert (
        drop_contaminated(
            halves_df.coalesce(1), make_benchmark_df(spark, [(1, QUESTION)])
        ).count()
        == 2
    )


def test_many_candidate_hits_are_processed_in_batches(spark):
    docs_df = documents(spark, [(1, f"{'a' * 20_000} {QUESTION}")])
    leaks_df = with_leaks(
        docs_df, make_benchmark_df(spark, [(1, "a" * 200), (2, QUESTION)])
    )
    repeat_end = pytest.approx(20_000, abs=MatchRule.edits)
    expected = [(1, 0, repeat_end, 0, 1.0), (2, 20_001, 20_001 + len(QUESTION), 0, 1.0)]
    assert collect_rows(leaks_df.selectExpr("inline(leaks)")) == expected


def test_edge_case_rows_are_kept_unless_contaminated(spark):
    contaminated_rows = [
        (None, QUESTION),
        (4, f"{generate_text(2, 50_000)} {QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, QUESTION), (2, None), (3, ""), (4, "row"), (5, "?!")]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text", "leaks"),
        [(*row, "foreign") for row in EDGE_CASE_ROWS],
    )


def test_empty_tables(spark):
    assert_rows(
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ),
        [],
    )
    for items in ([], [(1, None)]):
        clean_df = drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, items)
        )
        assert_rows(clean_df, EDGE_CASE_ROWS)


def test_query_flags_only_documents_containing_benchmark_items(spark, data):
    items = [
        folded(text) for _, text in collect_rows(read_benchmark(spark, data["sf0.01"]))
    ]
    rows = collect_rows(read_documents(spark, data["sf0.01"]), "doc_id", "text")
    match_counts = [
        (doc_id, sum(map(folded(text).__contains__, items))) for doc_id, text in rows
    ]
    result_df = queries.benchmark_leaks(spark, data["sf0.01"])
    assert_rows(
        result_df.drop("leaks"),
        [(doc_id, count > 0, count) for doc_id, count in match_counts],
    )
