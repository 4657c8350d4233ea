"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining chunk. A subset-sum search over the remaining
lengths then fills it as tightly as possible. Chunks of equal length are interchangeable, so the
search needs only the length histogram, whose row count is at most the sequence length, and each
packing pattern is repeated until one of its lengths runs out. The plan is therefore global, but
its size does not depend on the corpus size. Chunks are assigned to sequences by joining to it.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeworks.llm.corpus import text_or_empty
from lakeworks.llm.pretokens import (
    CHUNK_BYTES,
    ID_TYPE,
    CachingEncoder,
    split,
    resolve_tokenizer_path,
)
from lakeworks.llm.texts import chunk_slices, flatten_bytes, concat_ranges
from lakeworks.operators.numbering import add_row_number
from lakeworks.workspace import as_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


class Placement(NamedTuple):
    """Assigns a rank range of equal-length chunks to sequences, ``copies`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    max_padding: float = 0.01,
    condense: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return ``tokenize_and_split`` chunks with ``sequence_id`` and ``offset``, contiguous from 0.

    Only documents longer than ``capacity`` are split, unless the share of excess sequences would
    exceed ``max_padding``. In that case the maximum chunk length is halved until it no longer does.
    ``condense`` transforms each chunk's ``ids`` before they are stored, e.g. for a manifest.

    Chunks of equal length are ordered by a hash of ``doc_id`` and ``start``, so the result does
    not depend on the partitioning.
    """

    def materialize_chunks(max_length: int) -> tuple[DataFrame, dict[int, int]]:
        chunks = tokenize_and_split(docs, tokenizer_path, eos_id, max_length)
        chunks = as_table(chunks.withColumn("ids", condense(col("ids"))), "pieces")
        return chunks, dict(chunks.groupBy("length").count().collect())

    chunks, histogram = materialize_chunks(max_length := capacity)
    while (
        _excess_sequence_ratio(_split_length_histogram(histogram, max_length), capacity)
        > max_padding
    ):
        max_length //= 2
    if max_length < capacity:
        chunks, histogram = materialize_chunks(max_length)
    return _assign_to_sequences(chunks, histogram, capacity)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack with the production settings, replacing each chunk's token ids with their checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    packed = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, condense=crc32
    )
    return packed.withColumnRenamed("ids", "ids_crc32")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it if it exceeds ``max_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian 32-bit integers) and
    ``doc_tokens`` for each chunk. A null or empty text produces only ``eos_id``. Every row is
    tokenized, including duplicates and rows with a null id.
    """
    encoder = CachingEncoder(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pretokens, bounds = split(batch["text"])
        data, offsets = flatten_bytes(
            encoder.encode(pretokens.dictionary).take(pretokens.indices)
        )
        id_bounds = offsets[bounds] // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), id_bounds[1:], eos_id)
        doc_lengths = np.diff(id_bounds) + 1

        chunk_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
        chunks = [chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])]
        return pa.record_batch(
            [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                chunks,
                doc_lengths[doc_indices],
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens"],
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], CHUNK_BYTES):
                yield tokenize_batch(batch[row_slice])

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        call_function("rpad", ids, padded_bytes.cast("int"), padding).alias("ids"),
    )


def find_best_fill(capacity: int, length_counts: Iterable[tuple[int, int]]) -> Counter:
    """Return the chunk counts by length whose total is closest to ``capacity`` without exceeding it.

    ``length_counts`` lists (length, count) pairs in order of preference. ``reachable`` is a bitset
    in which bit ``n`` is set if a subset of the chunks so far sums to ``n``. Equal-length chunks
    are added in groups of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            pattern[length] += group_size
            total -= length * group_size
    return pattern


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns and the number of sequences using each, until all chunks are assigned.

    Each pattern reduces the count of one of its lengths by more than half and to below
    ``capacity``, so there are at most about ``capacity * log2(capacity)`` patterns.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    counts = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        max_length = lengths[-1]
        slack = capacity - max_length
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        pattern = find_best_fill(
            slack, ((n, counts[n] - (n == max_length)) for n in candidates)
        )
        pattern[max_length] += 1
        repeats = min(counts[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            counts[length] -= copies * repeats
            if not counts[length]:
                lengths.remove(length)
        yield pattern, repeats


def _split_length_histogram(histogram: Mapping[int, int], max_length: int) -> Counter:
    split_counts = Counter()
    for length, count in histogram.items():
        full_chunks, remainder = divmod(length - 1, max_length)
        split_counts[max_length] += full_chunks * count
        split_counts[remainder + 1] += count
    return +split_counts


def _excess_sequence_ratio(histogram: Mapping[int, int], capacity: int) -> float:
    """Return the fraction of planned sequences above the lower bound set by the token count."""
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    planned_sequences = sum(
        repeats for _, repeats in plan_sequences(histogram, capacity)
    )
    return (planned_sequences - min_sequences) / max(planned_sequences, 1)


def _assign_to_sequences(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    placements = np.array(list(_iter_placements(histogram, capacity)), np.int64)
    plan = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), Placement._fields
    )

    hashed = chunks.select(
        struct("*").alias("piece"), "length", xxhash64("doc_id", "start").alias("lot")
    )
    ranked = add_row_number(hashed, ["length", "lot"], "rank", start=0)
    return (
        ranked.join(broadcast(chunks.sparkSession.createDataFrame(plan)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Map the packing plan to rank ranges of the chunks sorted by length."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            yield Placement(
                length, first_rank, next_rank[length], copies, sequence_id, offset
            )
            offset += length * copies
        sequence_id += repeats
