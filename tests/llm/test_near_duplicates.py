"""Test SimHash grouping against bit-by-bit reference fingerprints and all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chalkline.llm import near_duplicates, queries
from chalkline.llm.frames import read_corpus_table
from tests.llm.corpus import assert_rows_preserved, by_id, make_documents, random_text


def simhash(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def expected_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return components(fingerprints, edges)


def clustered_fingerprints(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-(2**63), 2**63, 4)
    noise = np.packbits(rng.random((n, 64)) < 0.04).view(np.int64)
    return np.unique(rng.choice(centres, n) ^ noise)


def brute_force_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return set(zip(*np.nonzero(np.triu(distances <= max_distance, 1)), strict=True))


def test_sample_groups_match_brute_force(spark, small_data):
    texts = by_id(read_corpus_table(spark, small_data, "documents"), "text")
    fingerprints = {i: simhash(text) for i, text in texts.items()}
    expected = {
        i: (f"{fingerprints[i]:016x}", min_id)
        for i, min_id in expected_groups(fingerprints).items()
    }
    grouped_df = queries.simhash_groups(spark, small_data)
    assert by_id(grouped_df, "fingerprint", "component_id") == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_count_filter_retains_all_pairs_within_hamming_distance(distance):
    fingerprints = clustered_fingerprints(600, distance)
    zeros = np.zeros(len(fingerprints), np.int64)
    batches = near_duplicates.find_near_pairs(fingerprints, zeros, zeros, distance)
    assert {
        pair for batch in batches for pair in zip(*batch)
    } == brute_force_near_pairs(fingerprints, distance)


def test_splitting_oversized_shards_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(500, 9)
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints.tolist()], "fingerprint bigint"
    ).coalesce(2)
    edges = near_duplicates.find_spanning_edges(
        df, max_distance=3, shard_size=25
    ).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_near_pairs(fingerprints, 3)
    ]
    assert components(fingerprints, edges) == components(fingerprints, expected)


def test_large_duplicate_group_is_joined_without_broadcast(sprawling):
    rng = Random(3)
    original = random_text(rng, 400)
    texts = [original] * 30 + [f"{original} {random_text(rng, 4)}" for _ in range(30)]
    texts += [random_text(rng, 50) for _ in range(30)]
    grouped_df = near_duplicates.group_near_duplicates(make_documents(sprawling, texts))
    assert by_id(grouped_df, "component_id") == expected_groups(
        dict(enumerate(map(simhash, texts)))
    )


def test_groups_edge_case_rows(odd_docs):
    grouped_df = near_duplicates.group_near_duplicates(odd_docs)
    assert_rows_preserved(grouped_df, odd_docs)
    fingerprints = {i: simhash(text) for i, text in by_id(odd_docs, "text").items()}
    assert {
        i: fp % 2**64 for i, fp in by_id(grouped_df, "fingerprint").items()
    } == fingerprints
    expected_components = dict(enumerate([0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 8, 8])) | {
        None: None
    }
    assert by_id(grouped_df, "component_id") == expected_components


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs, no_docs):
    actual = Counter(near_duplicates.drop_near_duplicates(odd_docs).collect())
    expected_df = odd_docs.where(
        "doc_id IN (0, 3, 4, 5, 6, 7, 8) OR doc_id IS NULL"
    ).distinct()
    assert actual == Counter(expected_df.collect())
    assert near_duplicates.drop_near_duplicates(no_docs).collect() == []
