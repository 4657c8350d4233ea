"""Detect benchmark contamination in documents using approximate string matching.

Uses the filter from Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
e-Matches over a Given Length" (2006). An edit destroys at most q of a window's q-grams, so a window
of w characters that occurs with at most k edits shares at least w + 1 - (k + 1)q of them with the
document, on k + 1 adjacent diagonals. Shared q-grams are counted in bands of diagonals that overlap
by k, and only regions that reach this threshold are verified by banded alignment. The filter has no
false negatives.

The benchmark index is broadcast, so documents are searched without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, sort_array

from lakeworks.llm.corpus import text_or_empty
from lakeworks.llm.texts import (
    NormalizedTexts,
    normalize_texts,
    iter_normalized_chunks,
    hash_ngrams,
    text_indices,
    map_text_batches,
    concat_ranges,
)
from lakeworks.workspace import iteration_store, make_unique_name

_LEAK_FIELDS = {
    "item_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "edits": "bigint",
    "coverage": "double",
}
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _LEAK_FIELDS.items())}>>"
_WORD_CATEGORIES = "LMN"
_BAND_STEP = 16
_MAX_SLOT_BITS = 23
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Leak criteria: a ``window`` of an item occurs in a document within edit distance ``edits``.

    Lengths are in characters after normalizing case, punctuation and whitespace. Windows start
    every ``stride`` characters, with the last aligned to the end of the item. An item shorter than
    ``window`` is a single window with a proportional edit budget. Items shorter than the q-gram
    length ``gram`` are ignored.
    """

    window: int = 64
    stride: int = 8
    edits: int = 5
    gram: int = 9

    def __post_init__(self) -> None:
        if self.window < (self.edits + 1) * self.gram:
            raise ValueError("So many edits could destroy every q-gram of a window")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each window length, capped to leave one q-gram intact."""
        return np.minimum(lengths * self.edits // self.window, lengths // self.gram - 1)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2_000_000,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column ``name`` with one struct per benchmark item found in the text.

    Each struct has the ``item_id``, the ``start`` and exclusive ``end`` of the span covering its
    matches (in code points), the minimum ``edits`` of any match, and ``coverage``, the fraction of
    the item's windows that matched. Rows are searched independently, so ids may be null or
    duplicated. Null or empty texts and items never match, and duplicate items count once.

    The benchmark is broadcast in blocks of at most ``block_chars`` characters, or a single item if
    it is longer. Each additional block requires another pass over the documents.
    """
    spark = docs.sparkSession
    checkpoint = iteration_store(spark, "leaks")
    result = docs.withColumn(name, array().cast(_LEAKS_TYPE))
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        previous = checkpoint(result) if block_index else result
        result = previous.withColumn(
            name, concat(name, _build_leaks_column(spark, items, rule))
        )
    return result.withColumn(name, sort_array(name))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a match, leaving the other rows unchanged."""
    name = make_unique_name("leaks")
    return (
        with_leaks(docs, benchmark, rule, name=name)
        .filter(F.size(name) == 0)
        .drop(name)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select(col("item_id").cast("bigint"), text_or_empty()).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    if block:
        yield block


def _build_leaks_column(
    spark: SparkSession, items: list[tuple[int, str]], rule: MatchRule
) -> Column:
    bc_index = spark.sparkContext.broadcast(vars(_Index.of(items, rule)))
    return map_text_batches(
        lambda texts: _find_leaks(_Index(**bc_index.value), rule, texts), _LEAKS_TYPE
    )


@dataclass
class _Index:
    """Inverted q-gram index over the concatenated benchmark items, with their windows."""

    item_ids: pa.Array
    codes: np.ndarray
    # Q-grams are sorted by hash; those with hash prefix ``s`` start at ``slot_bounds[s]``.
    slot_shift: int
    slot_bounds: np.ndarray
    slot_is_used: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    # For each position, the minimum number of shared q-grams for a window covering it to match.
    least_shared: np.ndarray
    item_windows: np.ndarray
    window_items: np.ndarray
    window_starts: np.ndarray
    window_ends: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], rule: MatchRule) -> "_Index":
        item_ids, texts = zip(*items)
        normalized = normalize_texts(list(texts), _WORD_CATEGORIES)
        # Exclude the padding spaces that normalization adds around each item.
        item_starts = normalized.bounds[:-1] + 1
        item_ends = normalized.bounds[1:] - 1
        widths = np.minimum(item_ends - item_starts, rule.window)
        counts = np.where(
            widths < rule.gram, 0, 1 - (item_starts + widths - item_ends) // rule.stride
        )
        window_items = np.repeat(np.arange(len(items)), counts)
        starts = (
            item_starts[window_items]
            + concat_ranges(np.zeros_like(counts), counts) * rule.stride
        )
        starts = np.minimum(starts, (item_ends - widths)[window_items])

        hashes, _ = hash_ngrams(normalized, rule.gram)
        item_idx = text_indices(normalized.bounds)
        positions = np.arange(len(hashes))
        positions = positions[
            (positions >= item_starts[item_idx])
            & (positions + rule.gram <= item_ends[item_idx])
        ]
        positions = positions[np.argsort(hashes[positions])]
        slot_bits = min(len(positions).bit_length() + 4, _MAX_SLOT_BITS)
        slot_sizes = np.bincount(
            hashes[positions] >> (32 - slot_bits), minlength=1 << slot_bits
        )
        min_shared = widths + 1 - (rule.edit_budget(widths) + 1) * rule.gram
        return cls(
            item_ids=pa.array(item_ids, pa.int64()),
            codes=normalized.codes,
            slot_shift=32 - slot_bits,
            slot_bounds=np.append(0, np.cumsum(slot_sizes)).astype(np.int32),
            slot_is_used=slot_sizes > 0,
            hashes=hashes[positions],
            positions=positions.astype(np.int32),
            least_shared=min_shared[item_idx].astype(np.int32),
            item_windows=counts,
            window_items=window_items,
            window_starts=starts,
            window_ends=starts + widths[window_items],
        )


def _find_leaks(index: _Index, rule: MatchRule, texts: pa.Array) -> pa.Array:
    """Return the list of leaks for each text."""
    # Overlap chunks so the longest match fits between the first and last character of some chunk.
    overlap = rule.window + rule.edits + 1
    matches = np.zeros((5, 0), np.int64)
    for chunk in iter_normalized_chunks(texts.to_pylist(), _WORD_CATEGORIES, overlap):
        for batch_matches in _QGramSearch(index, rule, chunk).matches():
            matches, _ = _merge_matches(np.hstack([matches, batch_matches]))

    matches[1] = index.window_items[matches[1]]
    (text_idx, item_idx, first, last, edits), match_counts = _merge_matches(matches)
    fields = [
        index.item_ids.take(item_idx),
        first,
        last + 1,
        edits,
        match_counts / index.item_windows[item_idx],
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _LEAK_FIELDS)
    )


class _QGramSearch:
    """Searches one chunk of normalized texts against a benchmark index.

    A q-gram at text position ``t`` and index position ``p`` is a hit on diagonal ``t - p``. Each
    text's diagonals are shifted into a disjoint range, so no band spans multiple texts.
    """

    def __init__(self, index: _Index, rule: MatchRule, chunk: NormalizedTexts) -> None:
        self.index = index
        self.rule = rule
        self.folded = chunk
        self.bands_per_text = (len(index.codes) + len(chunk.codes)) // _BAND_STEP + 2
        self.bands_per_text += rule.edits // _BAND_STEP

    def matches(self) -> Iterator[np.ndarray]:
        """Yield batches of matches as (text, window, first text offset, last offset, edits)."""
        for text_positions, item_positions in self._hits():
            bands, windows = self._promising_regions(text_positions, item_positions)
            for start in range(0, len(bands), _ALIGNMENTS_PER_BATCH):
                batch = slice(start, start + _ALIGNMENTS_PER_BATCH)
                matches = self._align(bands[batch], windows[batch])
                matches[2:4] = self.folded.original_offsets(matches[0], matches[2:4])
                yield matches

    def _shift(self, text_idx: np.ndarray) -> np.ndarray:
        return (
            text_idx * self.bands_per_text * _BAND_STEP
            + len(self.index.codes)
            + self.rule.edits
        )

    def _hits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shifted text positions and the item positions of shared q-grams.

        Repetitive text can produce many hits, so they are batched. Batches overlap by the maximum
        match length.
        """
        index = self.index
        hashes, is_complete = hash_ngrams(self.folded, self.rule.gram)
        positions = np.flatnonzero(
            index.slot_is_used.take(hashes >> index.slot_shift) & is_complete
        )
        hashes = hashes[positions]
        slots = (hashes >> index.slot_shift).astype(np.int64)
        slot_starts = index.slot_bounds[slots]
        counts = index.slot_bounds[slots + 1] - slot_starts
        positions += self._shift(
            text_indices(np.searchsorted(positions, self.folded.bounds))
        )

        cumulative_counts, start = np.cumsum(counts), 0
        while start < len(positions):
            stop = np.searchsorted(
                cumulative_counts, cumulative_counts[start] + _HITS_PER_BATCH
            )
            overlap_end = positions[stop - 1] + self.rule.window + self.rule.edits
            batch = slice(start, np.searchsorted(positions, overlap_end))
            entries = concat_ranges(slot_starts[batch], counts[batch])
            gram_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            hit_idx = np.flatnonzero(index.hashes[entries] == hashes[gram_idx])
            yield positions[gram_idx[hit_idx]], index.positions[entries[hit_idx]]
            start = stop

    def _promising_regions(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return candidate (band, window) pairs whose hits meet the q-gram lemma threshold."""
        index = self.index
        key_stride = len(self.index.codes) + self.rule.window
        diagonals = text_positions - item_positions
        bands = diagonals // _BAND_STEP
        band_offsets = diagonals - bands * _BAND_STEP
        hit_keys = bands * key_stride + item_positions
        overlaps = range(0, self.rule.edits, _BAND_STEP)
        earlier_band_keys = [
            hit_keys[band_offsets + overlap < self.rule.edits] - lag * key_stride
            for lag, overlap in enumerate(overlaps, 1)
        ]
        hits = np.sort(np.concatenate([hit_keys, *earlier_band_keys]))

        # Hits are sorted by band and position, so a run fits a window if its first and last hit do.
        run_ends = (
            np.arange(len(hits))
            + index.least_shared[hits - hits // key_stride * key_stride]
            - 1
        )
        spans = hits.take(run_ends, mode="clip") - hits + self.rule.gram
        dense_runs = np.flatnonzero(
            (spans <= self.rule.window) & (run_ends < len(hits))
        )
        bands, starts = np.divmod(hits[dense_runs], key_stride)
        first_windows = np.searchsorted(index.window_ends, starts + spans[dense_runs])
        counts = np.maximum(
            np.searchsorted(index.window_starts, starts, side="right") - first_windows,
            0,
        )
        regions = np.unique(
            np.repeat(bands, counts) * key_stride + concat_ranges(first_windows, counts)
        )
        return np.divmod(regions, key_stride)

    def _align(self, bands: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return (text, window, first position, last position, edits) for each matching region."""
        index, bounds = self.index, self.folded.bounds
        starts = index.window_starts[windows]
        lengths = index.window_ends[windows] - starts
        text_idx = bands // self.bands_per_text
        region_starts = bands * _BAND_STEP - self._shift(text_idx) + starts

        band_width = _BAND_STEP + self.rule.edits
        patterns = index.codes.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        positions = region_starts + np.arange(len(patterns) + band_width - 1)[:, None]
        in_text = (positions > bounds[text_idx]) & (
            positions < bounds[text_idx + 1] - 1
        )
        regions = self.folded.codes.take(positions, mode="clip") * in_text
        edits, match_starts, match_ends = banded_alignments(
            patterns, lengths, regions, band_width
        )

        first = np.maximum(region_starts + match_starts, bounds[text_idx] + 1)
        last = np.minimum(region_starts + match_ends, bounds[text_idx + 1] - 1) - 1
        within_budget = edits <= self.rule.edit_budget(lengths)
        return np.stack([text_idx, windows, first, last, edits])[:, within_budget]


def banded_alignments(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray, band_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each pattern to its region within the first ``band_width`` diagonals.

    Patterns and regions are stored one per array column. Returns the minimum edit distance and the
    start and end offsets of that alignment in the region. Each dynamic programming cell encodes its
    edit count times ``band_width`` plus the diagonal on which its alignment started.
    """
    diagonals = np.arange(band_width, dtype=np.int32)[:, None]
    edit_cost = np.int32(band_width)
    gap_costs = diagonals * band_width
    cells = np.broadcast_to(diagonals, (band_width, len(lengths)))
    final_cells = np.zeros_like(cells)
    for row, characters in enumerate(patterns):
        prev_cells = cells
        cells = cells + edit_cost * (regions[row : row + band_width] != characters)
        np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
        cells = np.minimum.accumulate(cells - gap_costs) + gap_costs
        np.copyto(final_cells, cells, where=lengths == row + 1)
    edits, starts = np.divmod(final_cells.min(axis=0), band_width)
    return edits, starts, final_cells.argmin(axis=0) + lengths


def _merge_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group matches by their first two fields and return the merged matches and group sizes."""
    text_idx, target_idx, first, last, edits = matches[:, np.lexsort(matches[1::-1])]
    group_starts = np.flatnonzero(
        np.diff(text_idx, prepend=-1) | np.diff(target_idx, prepend=-1)
    )
    group_min = np.minimum.reduceat
    group_max = np.maximum.reduceat
    merged = [
        text_idx[group_starts],
        target_idx[group_starts],
        group_min(first, group_starts),
        group_max(last, group_starts),
        group_min(edits, group_starts),
    ]
    return np.stack(merged), np.diff(group_starts, append=len(text_idx))
