"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, then
some segment differs in at most one bit. Masking that bit makes the segments equal. Every
fingerprint is therefore indexed under 64 signatures, one per wildcard position. The index is
self-joined on signature, and each candidate pair is verified by its Hamming distance.

Fingerprints are deduplicated before indexing, and skewed signatures are split across many tasks.
The join is a sort-merge that verifies pairs during the merge step, so each task emits only enough
edges to connect its components rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lakeworks.llm.corpus import select_unique_documents, text_hash
from lakeworks.llm.texts import map_text_batches
from lakeworks.operators.components import connected_components
from lakeworks.operators.joins import LookupTable
from lakeworks.workspace import as_table

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 1 << 18
_INITIAL_COMPARISONS = 8


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = len(words) - width + 1
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    ``kept``. Null and empty texts form one group. A null id is kept only if its group has no
    non-null id, ``text_hash`` breaks ties between equal ids, and rows with the same id and text
    get the same result.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            compute_fingerprint(t, shingle_words)
            for t in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprint_col = map_text_batches(fingerprint_batch, "bigint").alias("fingerprint")
    fingerprints_df = as_table(
        docs.select("doc_id", text_hash(), fingerprint_col), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = as_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )

    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    groups_df = distinct_df.join(components_df, "fingerprint", "left")
    groups_df = groups_df.withColumn("component", coalesce("component", "fingerprint"))
    groups_df = as_table(groups_df, "groups")
    canonical_df = as_table(
        groups_df.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    members_df = (
        LookupTable(canonical_df, ["component"])
        .join(groups_df)
        .select("fingerprint", "leader")
    )
    return (
        LookupTable(as_table(members_df, "members"), ["fingerprint"])
        .join(fingerprints_df)
        .select(
            "doc_id",
            lower(lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")).alias(
                "fingerprint"
            ),
            col("leader.doc_id").alias("component_id"),
            (sort_key == col("leader")).alias("kept"),
            "text_hash",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns."""
    return select_unique_documents(
        docs, near_duplicate_groups(docs, shingle_words, max_distance).filter("kept")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, slice_rows: int = 1 << 15
) -> DataFrame:
    """Return edges that span the near-duplicate components of the distinct ``fingerprint`` values.

    The fingerprints of a skewed signature are hash-partitioned into slices of about ``slice_rows``
    rows, and each pair of slices gets its own bucket.
    """
    segments = _bit_segments(max_distance)
    signature = explode(
        concat(*(_segment_signatures(col("fingerprint"), bits) for bits in segments))
    )
    index_df = fingerprints_df.select("fingerprint", signature.alias("signature"))
    skewed_df = as_table(
        _find_skewed_signatures(fingerprints_df, segments, slice_rows), "crowded"
    )

    num_slices = coalesce("slices", lit(1))
    own_slice = pmod(xxhash64("fingerprint"), num_slices)
    other_slice = col("other")
    bucket = xxhash64(
        "signature", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    buckets_df = (
        LookupTable(skewed_df, ["signature"])
        .join(index_df)
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .filter((own_slice != other_slice) | (num_slices == 1))
        .select(bucket.alias("bucket"), "fingerprint")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                _spanning_edges(buckets, fingerprints, max_distance), ["left", "right"]
            )

    partitioned_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(verify_candidates, "left bigint, right bigint")


def _bit_segments(max_distance: int) -> list[range]:
    count = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(_FINGERPRINT_BITS * n // count for n in range(count + 1))
    ]


def _bit_mask(bits: range | set[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _segment_signatures(value: Column, segment: range) -> Column:
    """Return one signature per bit of a segment: a hash of its position and the remaining bits."""
    masks = {bit: _bit_mask(set(segment) - {bit}) for bit in segment}
    return array(
        *(xxhash64(lit(bit), value.bitwiseAND(mask)) for bit, mask in masks.items())
    )


def _find_skewed_signatures(
    fingerprints_df: DataFrame, segments: list[range], slice_rows: int
) -> DataFrame:
    """Return the skewed signatures and the number of ``slices`` each one needs.

    A signature covers only two values of a segment, so counting segment values is sufficient.
    """
    segment_values = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    signatures = array(*(_segment_signatures(col("value"), bits) for bits in segments))
    return (
        fingerprints_df.select(posexplode(segment_values).alias("segment", "value"))
        .groupBy("segment", "value")
        .count()
        .filter(col("count") > slice_rows // 2)
        .select(explode(signatures[col("segment")]).alias("signature"), "count")
        .groupBy("signature")
        .agg(ceil(F.sum("count") / slice_rows).alias("slices"))
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows that are sorted by bucket, so that no bucket is split across batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_BATCH:
            complete, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete
    yield buffer


def _spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Link each fingerprint to the smallest one reachable through near-duplicate pairs within buckets.

    A near-duplicate pair also matches on at least one of ``max_distance + 1`` interleaved bit masks.
    Comparing only those pairs avoids most of the work in the dense buckets of a large corpus. A
    large cluster of near duplicates is mostly merged by its first few comparisons, and pairs that
    are already in the same component are skipped in later passes.
    """
    shares_bucket = (buckets == np.roll(buckets, 1)) | (buckets == np.roll(buckets, -1))
    buckets = buckets[shares_bucket]
    fingerprints = fingerprints[shares_bucket]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    masks = [
        _bit_mask(range(offset, _FINGERPRINT_BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    for max_comparisons, mask in product([_INITIAL_COMPARISONS, None], masks):
        keys = buckets ^ (fingerprints & mask)
        for pairs in islice(
            _pairs_across_groups(keys, roots[node_ids]), max_comparisons
        ):
            distances = np.bitwise_count(
                (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
            )
            roots = _union_components(
                roots, node_ids[pairs[:, distances <= max_distance]]
            )
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def _pairs_across_groups(keys: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all row pairs with equal keys and different groups, in rounds of one candidate per row."""
    order = np.lexsort([groups, keys])
    keys, groups = keys[order], groups[order]
    run_ids = np.cumsum((keys != np.roll(keys, 1)) | (groups != np.roll(groups, 1)))
    key_ends = np.searchsorted(keys, keys, side="right")
    pairs = np.stack(
        [np.arange(len(keys)), np.searchsorted(run_ids, run_ids, side="right")]
    )
    while (pairs := pairs.compress(pairs[1] < key_ends[pairs[0]], axis=1)).size:
        yield order[pairs]
        pairs[1] += 1


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the nodes in each column of ``pairs``; return the smallest node in each node's component."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return roots
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
