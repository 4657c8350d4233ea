"""Vectorized text utilities that process a batch of texts as one flat array.

Throughout, ``bounds`` is an offsets array with one more element than there are texts: text ``i``
spans the elements from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lakeworks.llm.corpus import text_or_empty

# Sized so that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_STRETCH_CHARS = 2 * CHUNK_BYTES
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split an array into slices of whole texts, each exceeding ``chunk_bytes`` by at most one text."""
    _, bounds = flatten_bytes(texts)
    starts = np.flatnonzero(np.diff(bounds[:-1] // chunk_bytes, prepend=-1)).tolist()
    return [slice(*span) for span in pairwise([*starts, len(texts)])]


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of the ``text`` column as an Arrow UDF, with nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield function(texts[chunk])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text_or_empty())


def build_byte_class_table(bytes_by_class: dict[int, bytes], default: int) -> bytes:
    """Build a lookup table for ``classify_bytes`` from the bytes that belong to each class."""
    class_by_byte = {
        byte: class_id
        for class_id, members in bytes_by_class.items()
        for byte in members
    }
    return bytes(class_by_byte.get(byte, default) for byte in range(256))


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return the class of each byte."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each text's elements."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


class NormalizedTexts(NamedTuple):
    """Texts normalized to lowercase words, with a single space before, between and after them."""

    codes: np.ndarray
    bounds: np.ndarray
    # Offsets of each code point, and of each text, in the padded input before normalization.
    origins: np.ndarray
    text_origins: np.ndarray

    def original_offsets(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map normalized positions to code point offsets in their original text."""
        return self.origins[position] - self.text_origins[text] - 1


def normalize_texts(texts: list[str], categories: str) -> NormalizedTexts:
    """Normalize one or more texts; words consist of the major Unicode ``categories``, such as ``LN``."""
    return next(
        iter_normalized_chunks(
            texts, categories, 1, sum(len(text) + 2 for text in texts)
        )
    )


def iter_normalized_chunks(
    texts: list[str], categories: str, overlap: int, chunk_chars: int | None = None
) -> Iterator[NormalizedTexts]:
    """Yield the result of ``normalize_texts`` in chunks, to bound array sizes for long texts.

    Each chunk repeats the last ``overlap`` code points (at least one) of the previous chunk, then
    normalizes ``chunk_chars`` more characters. It has bounds for all texts; those outside it are empty.
    """
    padded = "".join(f" {text} " for text in texts)
    chunk_chars = chunk_chars or _STRETCH_CHARS
    starts = np.cumsum([0, *(len(text) + 2 for text in texts)])
    codes = np.zeros(0, np.uint32)
    origins = np.zeros(0, np.int64)
    for offset in range(0, len(padded), chunk_chars):
        chunk_codes = _word_codes(padded[offset : offset + chunk_chars], categories)
        in_word = chunk_codes != _SPACE
        keep_mask = in_word | np.append((codes[-1:] != _SPACE).any(), in_word[:-1])
        keep_mask[
            starts[(starts >= offset) & (starts < offset + len(chunk_codes))] - offset
        ] = True
        positions = np.flatnonzero(keep_mask)
        codes = np.append(codes[-overlap:], chunk_codes.take(positions))
        origins = np.append(origins[-overlap:], positions + offset)
        yield NormalizedTexts(codes, np.searchsorted(origins, starts), origins, starts)


def _word_codes(text: str, categories: str) -> np.ndarray:
    """Return the lowercase code point of each character, mapping non-word characters to a space."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(max(127, codes.max()) + 1, _SPACE, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in categories:
            table[code] = ord(chr(code).lower()[0])
    return table.take(codes)


def hash_ngrams(
    normalized: NormalizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the character n-gram at each position, and a mask of those within one text.

    The hashes are 32-bit, and only their high bits are well mixed.
    """
    hashes = normalized.codes * _GOLDEN_RATIO
    is_valid = np.ones(len(hashes), bool)
    for step in range(1, length):
        hashes[:-step] += normalized.codes[step:]
        hashes *= _GOLDEN_RATIO
        is_valid[normalized.bounds[normalized.bounds >= step] - step] = False
    return hashes, is_valid
