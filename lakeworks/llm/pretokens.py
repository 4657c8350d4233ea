"""Encode texts one pre-token at a time, so that a recurring word is encoded only once.

A BPE tokenizer first splits a text into pre-tokens, roughly words, and never merges across them.
``split`` splits only at guaranteed pre-token boundaries. Ambiguous spans, such as contractions,
uncommon whitespace and special tokens, are left intact for the tokenizer to handle.
"""

import os
import string
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeworks.llm.texts import build_byte_class_table, classify_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")
# Larger chunks have a lower share of distinct pre-tokens to encode.
CHUNK_BYTES = 1 << 22

_UNSURE, _SPACE, _BREAK, _WIDE, _LETTER, _DIGIT, _MARK = range(7)
_BYTE_CLASSES = build_byte_class_table(
    {
        _SPACE: b" ",
        _BREAK: b"\t\n\r",
        # UTF-8 lead bytes, excluding those that can start a whitespace character.
        _WIDE: bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
        _LETTER: string.ascii_letters.encode(),
        _DIGIT: string.digits.encode(),
        _MARK: b'!"#$%&()*+,-.:;=?@',
    },
    default=_UNSURE,
)
_PROBE_TEXT = "It's 1984,  isn't it?\n\nÉté (x2): done.\tNew york-based \n"
_MAX_CACHED_LENGTH = 48
_PRETOKENS_PER_CALL = 512


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts and each text's offsets into them."""
    data, bounds = flatten_bytes(texts)
    byte_class = classify_bytes(data, _BYTE_CLASSES)
    next_class = np.append(byte_class, np.uint8(_UNSURE))
    next_class[bounds] = _UNSURE
    next_class = next_class[1:]

    before_word = next_class >= _WIDE
    is_run_end = (
        (next_class != byte_class) & (next_class != _UNSURE) & (next_class != _WIDE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = before_word & ((byte_class == _SPACE) | (byte_class == _BREAK))
    is_boundary[1:] |= (before_word & (byte_class == _BREAK)) | (
        is_run_end & (byte_class >= _LETTER)
    )
    is_boundary[bounds] = True

    offsets = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pretokens.dictionary_encode(), np.searchsorted(offsets, bounds)


class CachingEncoder:
    """Wraps a ``tokenizers`` file and caches its results in each Python worker across tasks.

    Each worker caches at most ``max_cache_entries`` short pre-tokens. On overflow it evicts the
    most recently added, which tend to be rare. Tokenizers that merge across words are rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_cache_entries: int = 600_000
    ) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        pretoken_ids = _encode_each(
            tokenizer, split(pa.array([_PROBE_TEXT]))[0].to_pylist()
        )
        if b"".join(pretoken_ids) != np.array(expected_ids, ID_TYPE).tobytes():
            raise ValueError(
                f"{path} does not encode words independently of their neighbours"
            )
        self._cache_entries = max_cache_entries
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        # A worker deserializes a broadcast value once, so changes to its copy persist across tasks.
        self._worker = spark.sparkContext.broadcast({})

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``pretokens``, as ``ID_TYPE`` bytes."""
        worker_state = self._worker.value
        if not worker_state:
            worker_state.update(
                tokenizer=Tokenizer.from_str(self._definition.value), cache={}
            )
        cache = worker_state["cache"]
        words = pretokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        newly_encoded = _encode_each(
            worker_state["tokenizer"], [words[i] for i in cache_misses]
        )
        for i, ids in zip(cache_misses, newly_encoded):
            encoded[i] = ids
            if len(words[i]) <= _MAX_CACHED_LENGTH:
                cache[words[i]] = ids
        if len(cache) > self._cache_entries:
            worker_state["cache"] = dict(
                islice(cache.items(), self._cache_entries * 3 // 4)
            )
        return pa.array(encoded, pa.large_binary())


def _encode_each(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encoded = []
    for batch_start in range(0, len(words), _PRETOKENS_PER_CALL):
        batch = words[batch_start : batch_start + _PRETOKENS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            * ID_TYPE.itemsize
        )
        encoded += [ids[start:end] for start, end in pairwise(bounds.tolist())]
    return encoded
