"""Test error-correcting output codes, decoding and held-out accuracy on synthetic languages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lakeworks.llm import queries
from lakeworks.llm.corpus import read_documents
from lakeworks.llm.languages import (
    decode,
    identify_languages,
    make_codewords,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows, table

SYLLABLE_POOL = [consonant + vowel for consonant in "ptkmnslrж" for vowel in "aeiouя"]


def generate_language_text(language, seed, num_words=30):
    return generate_text(
        seed, num_words, tuple(random.Random(language).sample(SYLLABLE_POOL, 14))
    )


def make_labelled_df(spark, languages, seeds, extra_rows=()):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in languages
        for seed in seeds
    ]
    return table(spark, "lang string, text string", [*rows, *extra_rows])


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 32), (8, 26), (100, 19)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = make_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = make_codewords(4)
    uniform_weights = np.full(codewords.shape, 1 / 7)
    one_bit_flipped = codewords[2] * (1 - 2 * np.eye(7))
    assert (
        decode(one_bit_flipped, codewords, uniform_weights).argmin(axis=1) == 2
    ).all()

    equidistant = np.where(
        np.cumsum(codewords[1] != codewords[2]) <= 2, codewords[1], codewords[2]
    )
    adjusted_weights = uniform_weights.copy()
    adjusted_weights[2] = (equidistant == codewords[2]) / (
        equidistant == codewords[2]
    ).sum()
    [tied], [weighted] = (
        decode(equidistant[None], codewords, weights)
        for weights in (uniform_weights, adjusted_weights)
    )
    assert tied[1] == pytest.approx(tied[2]) and weighted[2] < weighted[1]


@pytest.mark.parametrize("languages", ["ab", "abcdefghijkl"])
def test_identifies_language_of_held_out_texts(spark, languages):
    model = train_language_model(
        make_labelled_df(spark, languages, range(40)), texts_per_language=25
    )
    result_pdf = identify_languages(
        make_labelled_df(spark, languages, range(40, 60)), model
    ).toPandas()
    assert (result_pdf.lang == result_pdf.lang_pred).mean() >= 0.98
    assert result_pdf.score.between(0, 1).all() and result_pdf.ambiguous.mean() < 0.05


def test_long_bilingual_text_is_ambiguous(spark):
    model = train_language_model(make_labelled_df(spark, "abcd", range(40)))
    text_a = generate_language_text("a", 99, 300)
    text_b = generate_language_text("b", 99, 300)
    result_df = identify_languages(
        documents(spark, [(1, text_a), (2, f"{text_a} {text_b}")]), model
    )
    assert_rows(result_df.select("doc_id", "ambiguous"), [(1, False), (2, True)])


def test_handles_edge_case_rows_and_ambiguous_text(spark):
    invalid_rows = [(None, "unlabelled"), ("c", None), ("d", "123")]
    model = train_language_model(
        with_conflicting_columns(make_labelled_df(spark, "ab", range(30), invalid_rows))
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, "12 + 3 😀"), (8, "zzz")])
    )
    result_df = identify_languages(docs_df, model)
    assert (
        model.languages == ["a", "b"] and result_df.count() == len(EDGE_CASE_ROWS) + 2
    )
    undetermined_df = result_df.where("lang_pred = 'und'").select(
        "doc_id", "score", "ambiguous"
    )
    assert_rows(undetermined_df, [(doc_id, 0, True) for doc_id in (1, 2, 3, 7)])
    unknown_df = result_df.where("doc_id = 8").select("lang_pred", "score", "ambiguous")
    assert_rows(unknown_df, [("a", 0.5, True)])


@pytest.mark.parametrize(("languages", "expected"), [("", ("und", 0)), ("a", ("a", 1))])
def test_model_with_fewer_than_two_languages(spark, languages, expected):
    model = train_language_model(make_labelled_df(spark, languages, range(3)))
    result_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert_rows(result_df.select("lang_pred", "score"), [expected])
    assert_rows(identify_languages(documents(spark, []), model), [])


def test_query_is_accurate_without_label_leakage(spark, data, tmp_path):
    docs_df = read_documents(spark, data["sf0.01"])
    result_pdf = (
        queries.document_languages(spark, data["sf0.01"])
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.99

    is_held_out = col("doc_id").isin(result_pdf.doc_id[result_pdf.held_out].tolist())
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = queries.document_languages(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert_rows(rerun_df, list(zip(result_pdf.doc_id, result_pdf.lang_pred)))
