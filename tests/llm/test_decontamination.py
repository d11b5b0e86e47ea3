"""Tests for benchmark decontamination against a brute-force sliding-window comparison."""

from __future__ import annotations

from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm.benchmark_index import (
    BenchmarkIndex,
    MatchConfig,
    ShardedWeights,
    ShingleWeights,
    find_best_passages,
    shingle_keys,
)
from chalkline.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    index_benchmark,
)
from chalkline.llm.hamming import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    assert_rows_preserved,
    by_id,
    make_documents,
    edge_case_rows,
    random_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def matches(
    items: list[str], texts: list[str], config: MatchConfig = MatchConfig()
) -> list[list]:
    keys = shingle_keys(pa.array(items), config.shingle_words)
    weights = ShardedWeights(
        1, [ShingleWeights(*np.unique(keys, return_counts=True))].__getitem__
    )
    index = BenchmarkIndex(
        pa.array(range(len(items))), pa.array(items), config, weights
    )
    return find_best_passages(pa.array(texts), [index], weights).to_pylist()


def best_similarities(items: list[str], text: str, shingle_size: int) -> list[float]:
    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(zip(*(tokens[i:] for i in range(shingle_size)), strict=False))

    shingles_by_item = [count_shingles(item.split()) for item in items]
    doc_freq = Counter(shingle for counts in shingles_by_item for shingle in counts)

    def sum_weights(counts: Counter) -> float:
        return sum(
            n * round(1024 / (1 + log(doc_freq[s] or 1))) for s, n in counts.items()
        )

    tokens, similarities = text.split(), []
    for item, item_shingles in zip(items, shingles_by_item, strict=True):
        size = len(item.split())
        windows = [
            count_shingles(tokens[start : start + size])
            for start in range(max(len(tokens) - size, 0) + 1)
        ]
        similarities.append(
            max(
                2
                * sum_weights(item_shingles & w)
                / (sum_weights(item_shingles) + sum_weights(w))
                for w in windows
            )
        )
    return similarities


@pytest.mark.parametrize("size", [1, 6, 255, 300])
def test_window_fingerprints_equal_bitwise_majority_of_features(size):
    features = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        bits[start : start + size].sum(axis=0) > size / 2 for start in range(701 - size)
    ]
    (actual,) = window_fingerprints(features, [size])
    assert actual.tolist() == np.packbits(expected).view(np.uint64).tolist()


@pytest.mark.parametrize("n_features", [0, 1, 40, 700])
def test_fingerprints_for_adjacent_window_sizes_match_per_size_results(n_features):
    features = np.random.default_rng(1).integers(0, 2**64, n_features, np.uint64)
    features[100:300], features[400:600] = 0, 2**64 - 1
    sizes = [*range(140, 0, -1), 7]
    expected = [
        next(window_fingerprints(features, [size, 999])).tolist() for size in sizes
    ]
    assert [
        fingerprints.tolist() for fingerprints in window_fingerprints(features, sizes)
    ] == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 4000) ^ noise
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).near(queries)
        for pair in zip(*batch)
    }
    expected = set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )
    assert actual == expected and len(actual) > 1000


def test_similarities_match_brute_force_when_every_window_is_a_candidate():
    rng = Random(5)
    items = [" ".join(rng.choices("abc", k=rng.randint(3, 14))) for _ in range(6)]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(15, 60))) for _ in range(25)]
    results = matches(
        items, texts, MatchConfig(shingle_words=2, threshold=0.3, radius=64)
    )
    for text, doc_matches in zip(texts, results, strict=True):
        expected = {
            i: s for i, s in enumerate(best_similarities(items, text, 2)) if s >= 0.3
        }
        assert {m["item_id"]: m["similarity"] for m in doc_matches} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_exact_mode_matches_brute_force_regardless_of_radius(threshold):
    rng = Random(8)
    items = [" ".join(rng.choices("abc", k=rng.randint(2, 14))) for _ in range(12)]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(60)]
    config = MatchConfig(shingle_words=2, threshold=threshold, radius=0, exact=True)
    results = matches(items, texts, config)
    for text, doc_matches in zip(texts, results, strict=True):
        expected = {
            i: s
            for i, s in enumerate(best_similarities(items, text, 2))
            if s >= threshold
        }
        assert {m["item_id"]: m["similarity"] for m in doc_matches} == expected


def apply_random_edits(tokens: list[str], rng: Random, n_edits: int) -> list[str]:
    """Return the tokens after ``n_edits`` random substitutions, deletions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        replacement = rng.choice([["typo"], [], [tokens[pos], "typo"]])
        tokens = [*tokens[:pos], *replacement, *tokens[pos + 1 :]]
    return tokens


@pytest.mark.parametrize(
    ("n_edits", "share"), [(1, 1), (2, 1), (0, 0.85), (0, 0.74), (1, 0.9)]
)
def test_fingerprint_search_has_90_percent_recall_on_edited_and_truncated_copies(
    n_edits, share
):
    rng, texts = Random(10), []
    items = [random_text(rng, rng.randint(15, 90)) for _ in range(400)]
    for tokens in map(str.split, items):
        length = round(share * len(tokens))
        start = rng.randint(0, len(tokens) - length)
        texts.append(
            " ".join(apply_random_edits(tokens[start : start + length], rng, n_edits))
        )
    texts += [f"{random_text(rng, 30)} {text} {random_text(rng, 30)}" for text in texts]
    n_approx_matches, n_exact_matches = (
        sum(map(len, matches(items, texts, MatchConfig(exact=exact))))
        for exact in (False, True)
    )
    assert n_approx_matches >= 0.9 * n_exact_matches and n_exact_matches > 200


def test_short_items_match_only_in_full_within_one_document(spark):
    items = [
        "Who painted the Guernica?",
        "Seven times eight",
        "Capital: Peru",
        "Xylem",
        "?",
    ]
    texts = [
        *items,
        "so, WHO painted\nthe guernica! Xylem",
        "who painted the",
        "guernica",
    ]
    texts += ["times eight seven", "who painted that guernica"]
    benchmark_df = spark.createDataFrame(
        [*enumerate(items)], BENCHMARK_SCHEMA
    ).coalesce(1)
    matches_by_id = by_id(
        find_benchmark_items(make_documents(spark, texts), benchmark_df), "matches"
    )
    expected = {i: [(i, 0, 4 - i, 1.0)] for i in range(4)} | {
        5: [(0, 1, 4, 1.0), (3, 5, 1, 1.0)]
    }
    assert {
        i: doc_matches for i, doc_matches in matches_by_id.items() if doc_matches
    } == expected


def test_finds_all_truncated_copies_above_similarity_threshold():
    rng = Random(9)
    items = [random_text(rng, 50) for _ in range(100)]
    standalone = [" ".join(item.split()[:36]) for item in items]
    embedded = [
        " ".join([random_text(rng, 30), *item.split()[8:], random_text(rng, 30)])
        for item in items
    ]
    for texts in (standalone, embedded):
        matched_ids = [
            [m["item_id"] for m in doc_matches] for doc_matches in matches(items, texts)
        ]
        assert matched_ids == [[i] for i in range(len(items))]


def test_finds_copies_of_any_length_at_any_offset():
    rng = Random(6)
    items = [random_text(rng, n) for n in [*range(5, 70), 400]]
    offsets = [rng.choice([0, 1, 50, 16_380]) for _ in items]
    texts = [
        f"{random_text(rng, n)} “{item.upper().replace(' ', ',\n')}” {random_text(rng, n % 7)}"
        for item, n in zip(items, offsets, strict=True)
    ]
    expected = [
        [
            {
                "item_id": i,
                "first_word": n,
                "n_words": len(item.split()),
                "similarity": 1.0,
            }
        ]
        for i, (item, n) in enumerate(zip(items, offsets, strict=True))
    ]
    assert matches(items, texts) == expected


def test_finds_edited_copies_but_not_shuffled_or_split_copies():
    rng = Random(7)
    items = [random_text(rng, rng.randint(35, 60)) for _ in range(100)]
    edited = [
        " ".join([*item.split()[:20], "typo", *item.split()[21:]]) for item in items
    ]
    results = matches(
        items,
        [f"{random_text(rng, 30)} {text} {random_text(rng, 30)}" for text in edited],
    )
    assert sum(map(bool, results)) >= 97
    shuffled = [" ".join(rng.sample(item.split(), len(item.split()))) for item in items]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    assert not any(matches(items, shuffled + halves))


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(index_items=2)], ids=["one", "several"]
)
def test_handles_edge_case_rows_with_single_or_sharded_index(spark, odd_docs, matching):
    texts = {row[0]: row[1] for row in edge_case_rows()}
    suffix = " ".join(texts[6].split()[-20:])
    items = [(1, suffix), (1, suffix), (None, texts[7]), (5, texts[None])]
    items += [(2, None), (3, ""), (4, "42")]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    matches_df = find_benchmark_items(odd_docs, benchmark_df, matching)
    assert_rows_preserved(matches_df, odd_docs)
    contaminated = {
        doc_id: item_ids
        for doc_id, item_ids in by_id(matches_df, "matches.item_id").items()
        if item_ids
    }
    assert contaminated == {3: [4], 6: [1], 7: [None], None: [5]}
    clean_df = drop_contaminated(odd_docs, benchmark_df, matching)
    assert sorted(clean_df.collect()) == sorted(
        odd_docs.where("doc_id NOT IN (3, 6, 7)").collect()
    )


def test_shared_shingle_weights_are_independent_of_sharding(spark, capsys):
    shared_prefix = [f"stock{k}" for k in range(9)]
    items = [
        " ".join(shared_prefix + [f"own{i}x{k}" for k in range(16)]) for i in range(5)
    ]
    texts = [item.replace("stock4", "typo") for item in items]
    # The last passage ends with a shingle that appears only in items from other index shards.
    long_tokens = [f"long{k}" for k in range(60)]
    items.append(" ".join(long_tokens))
    texts.append(" ".join(long_tokens[:55] + shared_prefix[:5]))
    expected = {
        i: [best_similarities(items, text, 5)[i]] for i, text in enumerate(texts)
    }
    docs_df = make_documents(spark, texts)
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (0, items[0])], BENCHMARK_SCHEMA
    ).coalesce(2)
    for config, n_shards in (
        (MatchConfig(), (1, 1)),
        (MatchConfig(index_words=2), (6, 3)),
    ):
        index = index_benchmark(benchmark_df, config)
        assert (index.n_shards[5], index.weights.n_shards) == n_shards
        matches_df = find_benchmark_items(docs_df, index)
        assert by_id(matches_df, "matches.similarity") == expected
        matches_df.explain()
        plan = capsys.readouterr().out
        assert (
            plan.count("Scan") == plan.count("ArrowEvalPython") == 1
            and "Exchange" not in plan
        )


def test_handles_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    assert_rows_preserved(
        drop_contaminated(odd_docs, spark.createDataFrame([], BENCHMARK_SCHEMA)),
        odd_docs,
    )
    benchmark_df = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert drop_contaminated(no_docs, benchmark_df).collect() == []
