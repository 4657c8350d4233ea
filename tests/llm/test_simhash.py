"""Test SimHash fingerprints, near-duplicate edges and groups against brute-force references."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from lakeworks.llm import queries, simhash
from lakeworks.llm.corpus import read_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import assert_rows, collect_rows, table


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = partition(fingerprints, find_near_pairs(fingerprints, 4))
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (n for n, fp in docs_with_id if fp in groups[fingerprint]), default=None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(0, 99), (3, 99), (4, 999), (4, 16), (7, 64)]
)
def test_edges_yield_same_components_as_all_near_pairs(
    spark, no_broadcasts, distance, slice_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    hub, *chains = (rng.getrandbits(64) for _ in range(60))
    for step in range(400):
        chains.append(
            flip_random_bits(
                chains[step], rng.choice([distance, distance, distance + 1])
            )
        )
    dense_cluster = [flip_random_bits(hub, rng.randint(1, 4)) for _ in range(200)]
    fingerprints = {value - 2**63 for value in [*chains, *dense_cluster]}
    fingerprints_df = table(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, slice_rows)
    )
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << i | 1 << j for i in range(63) for j in range(63)}
    edges = collect_rows(
        simhash.find_near_duplicate_edges(
            table(spark, "fingerprint bigint", [*zip(fingerprints)]), 4
        )
    )
    assert partition(fingerprints, edges)[1] == fingerprints and len(edges) <= 4 * len(
        fingerprints
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, no_broadcasts):
    original = generate_text(1, 2_000)
    duplicates = [
        (20, original),
        (21, f"{original} more"),
        (22, original.upper()),
        (None, original),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *duplicates]))
    groups_df = simhash.near_duplicate_groups(docs_df)
    assert_rows(
        groups_df.drop("kept", "text_hash"),
        brute_force_duplicate_groups([*EDGE_CASE_ROWS, *duplicates]),
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row in [*EDGE_CASE_ROWS, duplicates[0]] if row[0] not in (2, 3)}
    assert_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_query_matches_brute_force(spark, data):
    rows = collect_rows(read_documents(spark, data["sf0.001"]), "doc_id", "text")
    expected = [(*row, row[0] == row[2]) for row in brute_force_duplicate_groups(rows)]
    assert_rows(queries.near_duplicates(spark, data["sf0.001"]), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert_rows(simhash.near_duplicate_groups(documents(spark, [])), [])
