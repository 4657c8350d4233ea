"""Exact token counts using a two-tier map-side lookup.

The first tier is a compact broadcast hash table with the token counts of the most frequent
pre-tokens. The second is a per-worker cache in front of the tokenizer. Pre-tokens are never
exploded into rows, so counting requires no shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from lakeworks.llm.corpus import text_or_empty
from lakeworks.llm.pretokens import CHUNK_BYTES, ID_TYPE, CachingEncoder, split
from lakeworks.llm.texts import (
    chunk_slices,
    flatten_bytes,
    map_text_batches,
    sum_per_text,
)

# A key is the zero-padded pre-token with its length in the last byte, so there are no false positives.
_KEY_BYTES = 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SUMMARY_SCHEMA = "pretokens array<string>, counts array<double>"
_SUMMARIES_PER_MERGE = 16

HashTable = tuple[np.ndarray, np.ndarray]


def frequent_pretokens(docs: DataFrame, limit: int = 1 << 17) -> pa.Array:
    """Return the approximate top ``limit`` pre-tokens that are short enough for the hash table.

    Each partition is reduced to one summary of that size, and the summaries are merged by tree
    aggregation. The result only affects performance, so it can be reused for any similar corpus.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_chunks = (
            batch[0][chunk]
            for batch in batches
            for chunk in chunk_slices(batch[0], CHUNK_BYTES)
        )
        pretokens = (split(texts)[0] for texts in text_chunks)
        yield _most_frequent(
            ((p.dictionary, np.bincount(p.indices)) for p in pretokens), limit
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _most_frequent(
            ((batch[0].flatten(), batch[1].flatten()) for batch in batches), limit
        )

    summaries_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    num_partitions = docs.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return summaries_df.select("pretokens").toArrow()[0].combine_chunks().flatten()


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    top_pretokens: pa.Array,
    cache_entries: int = 400_000,
) -> DataFrame:
    """Add ``n_bytes`` in UTF-8 and ``n_tokens`` to each row; both are 0 for a null or empty text.

    The count matches tokenizing the whole text without BOS and EOS tokens, regardless of
    ``top_pretokens``. That argument comes from ``frequent_pretokens``, whose limit bounds the
    broadcast size (4.5 MB by default). Rows are counted independently, so ids may be null or
    duplicated.
    """
    encoder = CachingEncoder(docs.sparkSession, tokenizer_path, cache_entries)

    def encode_and_count(pretokens: pa.Array) -> np.ndarray:
        return (
            pc.binary_length(encoder.encode(pretokens)).to_numpy() // ID_TYPE.itemsize
        )

    table = docs.sparkSession.sparkContext.broadcast(
        _build_hash_table(top_pretokens, encode_and_count(top_pretokens))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        pretokens, bounds = split(texts)
        token_counts = _look_up_token_counts(table.value, pretokens.dictionary)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = encode_and_count(pretokens.dictionary.take(misses))
        return pa.array(
            sum_per_text(token_counts.take(pretokens.indices.to_numpy()), bounds)
        )

    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("bigint"),
            "n_tokens": map_text_batches(count_batch, "bigint", CHUNK_BYTES),
        }
    )


def _most_frequent(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], limit: int
) -> pa.RecordBatch:
    """Sum the counts per pre-token, pruning to the top ``limit`` after each batch."""
    top_pretokens, totals = pa.array([], pa.string()), np.zeros(0)
    for pretokens, counts in partial_counts:
        merged = pa.concat_arrays(
            [top_pretokens, pretokens.cast(pa.string())]
        ).dictionary_encode()
        totals = np.bincount(merged.indices, np.concatenate([totals, counts]))
        candidates = np.flatnonzero(
            pc.binary_length(merged.dictionary).to_numpy() < _KEY_BYTES
        )
        if len(candidates) > limit:
            candidates = candidates[np.argpartition(-totals[candidates], limit)[:limit]]
        top_pretokens, totals = merged.dictionary.take(candidates), totals[
            candidates
        ].astype(float)
    columns = [
        pa.ListArray.from_arrays([0, len(top_pretokens)], values)
        for values in (top_pretokens, totals)
    ]
    return pa.record_batch(columns, ["pretokens", "counts"])


def _keys(pretokens: pa.Array) -> np.ndarray:
    data, bounds = flatten_bytes(pretokens)
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[bounds[:-1]]
    keys *= np.arange(_KEY_BYTES) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _home_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return ((keys @ _HASH_MULTIPLIERS) >> (65 - num_slots.bit_length())).astype(
        np.int64
    )


def _build_hash_table(pretokens: pa.Array, token_counts: np.ndarray) -> HashTable:
    """Return the keys and values of a linear-probing hash table with a load factor of at most 0.5."""
    keys = _keys(pretokens)
    num_slots = 2 << (len(pretokens) - 1).bit_length()
    table_keys = np.zeros((num_slots, 2), np.uint64)
    table_values = np.full(num_slots, -1, np.int8)
    pending = np.flatnonzero(pc.binary_length(pretokens).to_numpy() < _KEY_BYTES)
    slots = _home_slots(keys[pending], num_slots)
    while len(pending):
        _, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[table_values[slots[first_indices]] < 0]
        table_keys[slots[inserted]] = keys[pending[inserted]]
        table_values[slots[inserted]] = token_counts[pending[inserted]]
        pending = np.delete(pending, inserted)
        slots = (np.delete(slots, inserted) + 1) % num_slots
    return table_keys, table_values


def _look_up_token_counts(table: HashTable, pretokens: pa.Array) -> np.ndarray:
    """Return the token count of each pre-token, or -1 if it is not in the table."""
    table_keys, table_values = table
    keys = _keys(pretokens)
    token_counts = np.full(len(pretokens), -1)
    pending = np.arange(len(keys))
    slots = _home_slots(keys, len(table_keys))
    while len(pending):
        found = (table_keys[slots] == keys[pending]).all(axis=1)
        token_counts[pending[found]] = table_values[slots[found]]
        keep_probing = ~found & (table_values[slots] >= 0)
        pending = pending[keep_probing]
        slots = (slots[keep_probing] + 1) % len(table_keys)
    return token_counts
