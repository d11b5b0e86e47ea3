"""Test nearest-neighbour search against brute-force scoring of every query-vector pair."""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import neighbours
from chalkline.llm.kmeans_tree import ROOT, best_bin_first
from chalkline.llm.neighbours import IndexConfig

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
EXHAUSTIVE_CALIBRATION = neighbours.Calibration(10**9, 1.0)


def make_embeddings(spark, vectors: np.ndarray):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(table)


def search(
    index, queries, k: int, calibration=None
) -> dict[int, list[tuple[int, float]]]:
    results = {}
    for row in sorted(
        neighbours.nearest_neighbours(index, queries, k, calibration).collect()
    ):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def brute_force(vectors: np.ndarray, query_id: int, k: int) -> list[tuple[int, float]]:
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    ranked = sorted((-score, i) for i, score in enumerate(scores) if i != query_id)
    return [(i, -score) for score, i in ranked[:k]]


def leaf_sizes(index) -> Counter:
    return Counter(index.rows.select("cell", "leaf").collect())


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    rng = np.random.default_rng(0)
    vectors = np.repeat(np.eye(12), 40, axis=0) + rng.normal(0, 0.02, (480, 12))
    cells = {ROOT: IndexConfig(branching=3, leaf_size=40).cell(vectors, len(vectors))}
    tree = cells[ROOT].tree
    assert any(not isinstance(child, int) for child in tree.children)
    for query, query_leaf in zip(
        vectors[::40], tree.leaves_of(vectors[::40]), strict=True
    ):
        visit_order = [leaf for _, leaf, _ in best_bin_first(query, cells.get)]
        assert visit_order[0] == query_leaf and sorted(visit_order) == list(
            range(tree.n_leaves)
        )


def test_calibrated_search_meets_target_recall_without_visiting_every_leaf(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(30, size=3000)] + rng.normal(0, 0.6, (3000, 16))
    vectors = (vectors * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    df = make_embeddings(spark, vectors)
    index = neighbours.build_index(
        df, IndexConfig(sample_size=1500, leaf_size=20, block_rows=500)
    )
    queries = df.where("vec_id % 10 = 0")
    calibration = neighbours.calibrate(index, queries, k=10, sample_size=100)
    assert (
        index.rows.count() == 3000
        and calibration.leaf_visits < len(leaf_sizes(index)) / 3
    )

    results = search(index, queries, 10, calibration)
    hits = [
        len(set(results[q]) & set(brute_force(vectors, q, 10)))
        for q in range(0, 3000, 10)
    ]
    assert calibration.recall >= 0.95 and np.mean(hits) / 10 >= 0.93


def test_index_scales_beyond_sample_size_with_sublinear_query_cost(spark):
    def measure_mean_comparisons(n_rows: int) -> float:
        rng = np.random.default_rng(5)
        vectors = rng.normal(size=(n_rows // 1000, 12))
        for stddev in (0.4, 0.1, 0.02):
            vectors = vectors.repeat(10, axis=0) + rng.normal(
                0, stddev, (10 * len(vectors), 12)
            )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = make_embeddings(spark, vectors.astype(np.float32))
        index = neighbours.build_index(
            df, IndexConfig(sample_size=300, leaf_size=16, block_rows=400)
        )
        sizes = leaf_sizes(index)
        block_sizes = Counter(cell for cell, _ in sizes.elements())
        assert (
            sizes.total() == n_rows
            and max(sizes.values()) <= 16
            and max(block_sizes.values()) <= 400
        )
        leaf_visits = neighbours.calibrate(index, df, k=5).leaf_visits
        traversals = [
            islice(best_bin_first(query, index.cells.get), leaf_visits)
            for query in vectors[::97]
        ]
        return np.mean(
            [sum(size for *_, size in traversal) for traversal in traversals]
        )

    assert measure_mean_comparisons(30_000) < 3 * measure_mean_comparisons(3000) < 1000


def test_later_rounds_stay_exact_and_emit_few_candidates_across_many_blocks(
    spark, monkeypatch
):
    vectors = np.random.default_rng(6).normal(size=(3000, 24)).astype(np.float32)
    df = make_embeddings(spark, vectors)
    original_top_k = neighbours._best
    candidate_counts = []
    index = neighbours.build_index(df, IndexConfig(leaf_size=20, block_rows=60))

    def top_k_spy(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_top_k(candidates_df, k)

    monkeypatch.setattr(neighbours, "_best", top_k_spy)
    results = search(index, df.where("vec_id < 40"), 5, EXHAUSTIVE_CALIBRATION)
    assert results == {
        query_id: brute_force(vectors, query_id, 5) for query_id in range(40)
    }
    n_blocks = len({cell for cell, _ in leaf_sizes(index)})
    assert (
        n_blocks >= 50
        and sum(candidate_counts)
        < 40 * 5 * 4 * len(candidate_counts)
        < 40 * 5 * n_blocks / 2
    )


def test_duplicates_exceeding_block_size_break_ties_by_id(sprawling):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings(sprawling, vectors)
    index = neighbours.build_index(df, IndexConfig(leaf_size=20, block_rows=16))
    assert max(leaf_sizes(index).values()) >= 100
    results = search(index, df.where("vec_id < 60"), 7, EXHAUSTIVE_CALIBRATION)
    assert results == {
        query_id: brute_force(vectors, query_id, 7) for query_id in range(60)
    }


def test_candidates_exclude_duplicates_that_cannot_reach_top_k(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    index = neighbours.build_index(
        make_embeddings(spark, vectors), IndexConfig(leaf_size=20, block_rows=50)
    )
    expected = [i for i in range(900) if i % 3 or i < 15]
    assert sorted(row.vec_id for row in index.contenders(k=4).collect()) == expected
    assert index.rows.count() == 900


def test_nearly_identical_vectors_are_split_and_all_searched(sprawling):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=8) + rng.normal(0, 1e-6, (200, 8))).astype(np.float32)
    df = make_embeddings(sprawling, vectors)
    index = neighbours.build_index(df, IndexConfig(sample_size=60, block_rows=16))
    assert max(leaf_sizes(index).values()) <= 16
    results = search(index, df.where("vec_id < 20"), 7, EXHAUSTIVE_CALIBRATION)
    assert results == {
        query_id: brute_force(vectors, query_id, 7) for query_id in range(20)
    }


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.5]),
        (1, [-1.0, 0.5]),
        (2, [3.0]),
        (3, [0.0, -1.0]),
    ]
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [9.0, 9.0])]
    rows = spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(1)
    rows = rows.selectExpr("*", "'mine' AS vector", "'mine' AS leaf", "'mine' AS score")
    index = neighbours.build_index(rows, IndexConfig(leaf_size=1))
    results = search(index, rows, 20)
    assert results.keys() == {0, 1, 2, 3} and all(
        len(matches) == 3 for matches in results.values()
    )
    assert results[0] == [(2, 3.0), (1, 0.0), (3, -2.0)]
    assert search(index, rows.limit(0), 20) == {}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_results_without_candidates(spark, rows):
    rows = spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(1)
    assert search(neighbours.build_index(rows), rows, 20) == {}
