"""Quality filtering of documents by importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
generative models of hashed n-grams are fitted, one on target text and one on the whole corpus.
Their likelihood ratio is a document's importance weight. Taking the top k log weights after adding
Gumbel noise gives a weighted sample without replacement.

The features are word unigrams, word bigrams and word-shape bigrams. A shape records whether a word
repeats one of the two before it, which hashed words alone cannot capture for rare words.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from lakeworks.llm.corpus import text_or_empty
from lakeworks.llm.texts import (
    build_byte_class_table,
    chunk_slices,
    classify_bytes,
    flatten_bytes,
    map_text_batches,
    sum_per_text,
)
from lakeworks.operators.numbering import add_row_number
from lakeworks.workspace import as_table

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Pseudocount added to each bucket of both models, so a rare bucket has a ratio near 1.
_SMOOTHING = 8.0
# Log ratios are quantized to multiples of this, so their sums do not depend on batch boundaries.
_RESOLUTION = 2.0**-20
# Weights are only comparable at equal length, so longer texts are normalized to this many words.
_PASSAGE_WORDS = 32
# Dropping one good document costs as much as keeping this many bad ones.
_COST_OF_LOSS = 5
_WORDS_AT_ONCE = 1 << 17
# A word's n-grams include the previous word's shape, which depends on the two words before that.
_CONTEXT_WORDS = 3

_BLANK, _SYMBOL, _LOWER, _UPPER, _DIGIT, _WIDE = range(6)
_CLASSES = build_byte_class_table(
    {
        _BLANK: string.whitespace.encode(),
        _LOWER: string.ascii_lowercase.encode(),
        _UPPER: string.ascii_uppercase.encode(),
        _DIGIT: string.digits.encode(),
        _WIDE: bytes(range(128, 256)),
    },
    default=_SYMBOL,
)
_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class ResampleResult(NamedTuple):
    """The result of ``resample``.

    ``decisions`` has ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` for every row.
    ``documents`` has the sampled rows unchanged, selected by a map-side filter without a join.
    """

    decisions: DataFrame
    documents: DataFrame


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = 50_000,
    seed: int = 0,
) -> ResampleResult:
    """Sample ``size`` documents that resemble those with a ``quality`` of 1 in ``labels``.

    The target model is fitted on at most ``max_labels`` labelled documents, selected by a hash of
    their id; the raw model and the sampling cover all rows. By default, ``size`` is the number of
    rows above the weight threshold that best separates good labels from bad. If either class is
    missing, all rows are kept.

    Labels containing a null are ignored, and conflicting labels resolve to the lowest quality. A
    null or empty text has log weight 0. Rows with the same id and text get the same noise, so they
    are kept or dropped together.
    """
    labels_df = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    labels_df = labels_df.agg((F.min("quality") > 0).alias("good"))
    labels_df = as_table(
        labels_df.orderBy(xxhash64("doc_id")).limit(max_labels), "labels"
    )

    def with_labels(rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(labels_df), "doc_id", "left")

    log_ratios = _fit_log_ratios(with_labels(docs.select("doc_id", "text")))
    log_weight = _log_weight(log_ratios)
    noise = _gumbel_noise(seed)
    weights_df = docs.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    weights_df = weights_df.selectExpr(
        "doc_id", "log_weight", "log_weight + noise AS sampling_key"
    )
    weights_df = as_table(weights_df, "weights")
    if size is None:
        size = weights_df.filter(
            col("log_weight") > _find_weight_threshold(with_labels(weights_df))
        ).count()

    min_sampling_key = _kth_largest(weights_df, "sampling_key", size)
    return ResampleResult(
        decisions=weights_df.withColumn(
            "kept", col("sampling_key") >= min_sampling_key
        ),
        documents=docs.filter(log_weight + noise >= min_sampling_key),
    )


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the three n-grams ending at each word, and each text's bounds.

    Words are processed in fixed-size chunks, so a long text can span several of them.
    """
    data, byte_bounds = flatten_bytes(texts)
    classes = classify_bytes(data, _CLASSES)
    starts, ends = _word_spans(classes, byte_bounds)
    bounds = np.searchsorted(starts, byte_bounds)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    for start in range(0, len(starts), _WORDS_AT_ONCE):
        context_start = max(start - _CONTEXT_WORDS, 0)
        stop = min(start + _WORDS_AT_ONCE, len(starts))
        spans = starts[context_start:stop], ends[context_start:stop]
        buckets = _hash_ngrams(
            byte_windows,
            classes,
            *spans,
            bounds.clip(context_start, stop) - context_start,
        )
        yield buckets[:, start - context_start :], bounds.clip(start, stop) - start


def _word_spans(
    classes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. A word is a run of symbols, or of letters and digits."""
    coarse_classes = np.minimum(classes, _LOWER)
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = coarse_classes[1:] != coarse_classes[:-1]
    is_boundary[bounds] = True
    in_word = coarse_classes != _BLANK
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def _hash_ngrams(
    byte_windows: np.ndarray,
    classes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the n-gram buckets, hashing each word by its length and its first and last 8 bytes."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[bounds] = 0
        return shifted[:-1]

    lengths = (ends - starts).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    head = byte_windows[starts] << unused_bits >> unused_bits
    tail = byte_windows[np.maximum(starts, ends - 8)] << unused_bits >> unused_bits
    word_hashes = (head + lengths) * _MIXERS[0] + tail * _MIXERS[1]
    word_hashes ^= word_hashes >> 32

    prev_hashes = lag(word_hashes)
    is_repeat = (word_hashes == prev_hashes) | (word_hashes == lag(prev_hashes))
    shapes = (classes[starts] * 16 + classes[ends - 1] * 2 + is_repeat).astype(
        np.uint64
    )
    ngrams = np.stack(
        [
            word_hashes,
            prev_hashes * _MIXERS[0] + word_hashes,
            lag(shapes) * 128 + shapes,
        ]
    )
    return (ngrams * _MIXERS[2] >> (64 - _BUCKET_BITS)).view(np.int64)


def _fit_log_ratios(labelled_df: DataFrame) -> np.ndarray:
    """Fit both models in one pass and return each bucket's log ratio in units of ``_RESOLUTION``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _BUCKETS, np.int64)
        for batch in batches:
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            for chunk in chunk_slices(batch["text"]):
                for buckets, bounds in _ngram_buckets(batch["text"][chunk]):
                    buckets += np.repeat(is_target[chunk] * _BUCKETS, np.diff(bounds))
                    np.add.at(counts, buckets.ravel(), 1)
        non_target, target = counts.reshape(2, -1)
        seen = np.flatnonzero(raw := non_target + target)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    is_target = col("good").eqNullSafe(True).alias("is_target")
    totals = (
        labelled_df.select(text_or_empty().alias("text"), is_target)
        .mapInArrow(count_ngrams, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    bucket, raw, target = (column.to_numpy() for column in totals.columns)
    scaled_raw = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(_BUCKETS)
    log_ratios[bucket] = np.log((target + _SMOOTHING) / (scaled_raw + _SMOOTHING))
    return np.rint(log_ratios / _RESOLUTION).astype(np.int32)


def _log_weight(log_ratios: np.ndarray) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        totals, word_counts = np.zeros((2, len(texts)), np.int64)
        for buckets, bounds in _ngram_buckets(texts):
            totals += sum_per_text(
                log_ratios.take(buckets).sum(axis=0, dtype=np.int64), bounds
            )
            word_counts += np.diff(bounds)
        return pa.array(
            totals * _RESOLUTION / np.maximum(word_counts / _PASSAGE_WORDS, 1)
        )

    return map_text_batches(score_batch, "double")


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the row, so it is deterministic across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((bits + 0.5) / 2.0**52))


def _find_weight_threshold(labelled_df: DataFrame) -> float:
    """Return the log weight that best separates the labels, breaking ties by the widest margin.

    The threshold is always negative, so a text that is at least as likely under the target model
    is never classified as bad.
    """
    min_weights_df = (
        labelled_df.filter("good IS NOT NULL")
        .groupBy("doc_id", "good")
        .agg(F.min("log_weight"))
    )
    _, is_good, weights = (
        column.to_numpy() for column in min_weights_df.toArrow().columns
    )
    unique_weights = np.unique([*np.minimum(weights, 0), 0])
    if is_good.all() or not is_good.any() or len(unique_weights) == 1:
        return -np.inf
    thresholds = (unique_weights[1:] + unique_weights[:-1]) / 2
    costs = np.searchsorted(np.sort(weights[is_good]), thresholds) * _COST_OF_LOSS
    gains = np.searchsorted(np.sort(weights[~is_good]), thresholds)
    best_idx = np.lexsort([np.diff(unique_weights), gains - costs])[-1]
    return float(thresholds[best_idx]) if gains[best_idx] > costs[best_idx] else -np.inf


def _kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Return the smallest of the top ``k`` values, using a distributed sort."""
    ranked_df = add_row_number(
        rows.select((-col(column)).alias("negated")), ["negated"], "rank"
    )
    negated = ranked_df.filter(col("rank") <= k).agg(F.max("negated")).first()[0]
    return np.inf if negated is None else -negated
