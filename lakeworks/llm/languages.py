"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of it is predicted by a binary naive Bayes classifier
over hashed character n-grams (Dietterich and Bakiri, 1995). Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2010): the distance to a codeword is the logistic loss of each bit's margin,
weighted by that bit's accuracy on the language's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_if,
    expr,
    posexplode,
    xxhash64,
)

from lakeworks.llm.corpus import text_or_empty
from lakeworks.llm.texts import (
    chunk_slices,
    iter_normalized_chunks,
    hash_ngrams,
    text_indices,
    map_text_batches,
    sum_per_text,
)
from lakeworks.workspace import as_table

UNDETERMINED = "und"
_NGRAM_LENGTHS = (2, 3, 5)
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Probability mass spread uniformly within each binary class to account for unseen n-grams.
_SMOOTHING = 0.01
_MAX_BITS = 63
# Bounds the counts collected in training; a column with more labels is not a language column.
_MAX_LANGUAGES = 512
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (+1/-1) and loss weights for each language, and n-gram weights for each bit.

    The n-gram weights take at most 17 MB, regardless of corpus size.
    """

    languages: list[str]
    codewords: np.ndarray
    loss_weights: np.ndarray
    gram_weights: np.ndarray


def make_codewords(num_languages: int) -> np.ndarray:
    """Return a code matrix with one row per language and one binary partition per column.

    The code is exhaustive for up to seven languages. Above that, the best separated of many random
    codes is used.
    """
    if num_languages < 2:
        return np.ones((num_languages, 0))
    if 2 ** (num_languages - 1) - 1 <= _MAX_BITS:
        partitions = np.arange(1, 2 ** (num_languages - 1))
        return 1.0 - 2 * (partitions >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.resize([1.0, -1.0], (num_languages, 1)), _MAX_BITS)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def train_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Samples up to ``texts_per_language`` distinct texts per language, taking the smallest hashes.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "lang", text_or_empty().alias("text"), xxhash64("text").alias("lot")
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values")
    languages = sorted(lang for lang, _ in lang_counts)
    codewords = make_codewords(len(lang_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, codewords, np.zeros((0, _NUM_BUCKETS), np.float32)
        )

    sample = as_table(
        _sample_per_language(valid_docs, sorted(lang_counts), texts_per_language),
        "language_sample",
    )
    distributions = _ngram_distributions(sample, len(languages))
    class_probs = [
        (mask / mask.sum(axis=0)).T @ distributions
        for mask in (codewords > 0, codewords < 0)
    ]
    log_positive, log_negative = (
        np.log(probs + _SMOOTHING / _NUM_BUCKETS) for probs in class_probs
    )
    gram_weights = (log_positive - log_negative).astype(np.float32)
    accuracy = _bit_accuracy(sample, codewords, gram_weights)
    loss_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, loss_weights, gram_weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and ``ambiguous``, using only the text.

    A row is ambiguous if its top two scores differ by less than ``min_gap``, as with very short
    texts. It is also ambiguous if the distance gap from the nearest codeword to the runner-up is
    less than ``min_gap`` times the mean gap, as with a mix of two languages. Ties are broken by
    language name.

    Null texts, texts with no letters, and all texts under a model with no languages are ``und``
    with score 0, and ambiguous. Each row is classified independently, including duplicates.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.gram_weights)
    codewords = model.codewords
    loss_weights = model.loss_weights
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        if len(codewords):
            valid_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, r"\pL")
            ).to_numpy()
            distances = decode(
                _compute_margins(texts, broadcast_weights.value)[valid_rows],
                codewords,
                loss_weights,
            )
            label_ids[valid_rows] = distances.argmin(axis=1) + 1
            score[valid_rows], ambiguous[valid_rows] = _compute_confidence(
                distances, min_gap
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), score, ambiguous], _PREDICTION_FIELDS
        )

    prediction = map_text_batches(
        predict, ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
    )
    predicted = docs.withColumn("lang_pred", prediction)
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in _PREDICTION_FIELDS}
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted loss of each row of bit margins against each codeword."""
    positive_loss = np.logaddexp(0, -margins) @ (loss_weights * (codewords > 0)).T
    return positive_loss + np.logaddexp(0, margins) @ (loss_weights * (codewords < 0)).T


def _compute_confidence(
    distances: np.ndarray, min_gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax score of the nearest codeword and whether the prediction is ambiguous."""
    gaps = np.sort(distances) - distances.min(axis=1, keepdims=True)
    score = 1 / np.exp(-gaps).sum(axis=1)
    runner_up_gap = gaps[:, 1:].min(axis=1, initial=np.inf)
    is_low_confidence = score * (1 - np.exp(-runner_up_gap)) < min_gap
    return score, is_low_confidence | (runner_up_gap < min_gap * gaps.mean(axis=1))


def _sample_per_language(
    docs: DataFrame, lang_counts: list[tuple[str, int]], sample_size: int
) -> DataFrame:
    """Return each language's id (``number``) with its ``sample_size`` lowest-hash distinct texts.

    Hashes (``lot``) are uniform, so a language's text count gives an upper threshold for its
    smallest ones. Texts above the threshold are filtered out before the shuffle.
    """
    fractions = [
        (lang, i, 1.5 * (sample_size + 20) / count)
        for i, (lang, count) in enumerate(lang_counts)
    ]
    fractions = docs.sparkSession.createDataFrame(
        fractions, "lang string, number int, share double"
    )
    return (
        docs.join(broadcast(fractions), "lang")
        .filter(col("lot") / 2.0**64 + 0.5 <= col("share"))
        .distinct()
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY number ORDER BY lot)")
        )
        .filter(col("place") <= sample_size)
        .select("number", "text")
    )


def _distinct_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hash buckets of each text, flattened, and the per-text offsets."""
    key_type = np.min_scalar_type(len(texts) << _BUCKET_BITS)
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << _BUCKET_BITS
    keys = np.zeros(0, key_type)
    for chunk in iter_normalized_chunks(
        texts.to_pylist(), "LM", max(_NGRAM_LENGTHS) - 1
    ):
        text_keys = np.repeat(base_keys[:-1], np.diff(chunk.bounds))
        ngrams = (hash_ngrams(chunk, length) for length in _NGRAM_LENGTHS)
        new_keys = [
            (text_keys | hashes >> (32 - _BUCKET_BITS))[is_complete]
            for hashes, is_complete in ngrams
        ]
        keys = np.sort(np.concatenate([keys, *new_keys, base_keys[-1:]]))
        keys = keys.take(np.flatnonzero(keys[:-1] != keys[1:]))
    return (keys & (_NUM_BUCKETS - 1)).astype(np.int64), np.searchsorted(
        keys, base_keys
    )


def _compute_margins(texts: pa.Array, gram_weights: np.ndarray) -> np.ndarray:
    """Return each text's log odds per bit, scaled down because its n-grams are not independent."""
    buckets, bounds = _distinct_ngram_buckets(texts)
    log_odds = np.zeros((len(texts), len(gram_weights)))
    for bit, weights in enumerate(gram_weights):
        log_odds[:, bit] = sum_per_text(weights.take(buckets), bounds)
    return log_odds / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]


def _ngram_distributions(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Return each language's probability distribution over the n-gram hash buckets."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_languages * _NUM_BUCKETS, np.int64)
        for batch in batches:
            lang_ids = batch["number"].to_numpy()
            for chunk in chunk_slices(batch["text"]):
                buckets, bounds = _distinct_ngram_buckets(batch["text"][chunk])
                np.add.at(
                    counts,
                    lang_ids[chunk][text_indices(bounds)] * _NUM_BUCKETS + buckets,
                    1,
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "texts": counts[nonzero_cells]})

    cell_counts = (
        sample.mapInArrow(count_buckets, "cell bigint, texts bigint")
        .groupBy("cell")
        .sum("texts")
    )
    cell_ids, text_counts = (
        column.to_numpy() for column in cell_counts.toArrow().columns
    )
    counts = np.bincount(cell_ids, text_counts, num_languages * _NUM_BUCKETS).reshape(
        num_languages, _NUM_BUCKETS
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _bit_accuracy(
    sample: DataFrame, codewords: np.ndarray, gram_weights: np.ndarray
) -> np.ndarray:
    """Return the accuracy of each bit's classifier on each language, with Laplace smoothing."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(gram_weights)
    bits = map_text_batches(
        lambda texts: pa.array(
            (_compute_margins(texts, broadcast_weights.value) > 0).tolist()
        ),
        "array<boolean>",
    )
    predictions = sample.select("number", bits.alias("bits"))
    predictions = predictions.select(
        "number", posexplode("bits").alias("bit", "is_set")
    )
    bit_counts = predictions.groupBy("number", "bit").agg(
        count_if("is_set"), F.count("*")
    )
    positive_rates = np.zeros(codewords.shape)
    for lang_id, bit, num_positive, num_texts in bit_counts.collect():
        positive_rates[lang_id, bit] = (num_positive + 1) / (num_texts + 2)
    return np.where(codewords > 0, positive_rates, 1 - positive_rates)
