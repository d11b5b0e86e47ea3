"""Test approximate cosine search against the exact similarity matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from chalkline.operators.similarity import top_cosine_matches


def search(spark, queries: np.ndarray, targets: np.ndarray, **options) -> pa.Table:
    dimensions = np.arange(-2, queries.shape[1] - 2, dtype=np.int32)
    vectors = pa.table(
        {
            "id": range(len(queries)),
            "dimensions": [dimensions] * len(queries),
            "query": list(queries),
            "target": list(targets),
        }
    )
    return top_cosine_matches(spark.createDataFrame(vectors), 3, **options).toArrow()


def test_approximates_exact_top_matches_despite_duplicate_vectors(cramped):
    queries, targets = np.random.default_rng(2).standard_normal((2, 450, 8))
    queries[:150], targets[:150] = queries[0], targets[0]
    matches = search(cramped, queries, targets, block_rows=16)

    unit_vectors = [
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (queries, targets)
    ]
    exact_cosines = unit_vectors[0] @ unit_vectors[1].T
    np.fill_diagonal(exact_cosines, 0)
    ids, match_ids, match_cosines = (
        matches[name].to_numpy() for name in ("id", "match_id", "cosine")
    )
    assert len(set(zip(ids, match_ids, strict=True))) == 3 * len(queries) == len(ids)
    assert match_cosines == pytest.approx(exact_cosines[ids, match_ids])
    assert (
        np.abs(match_cosines).sum()
        >= 0.93 * np.sort(np.abs(exact_cosines))[:, -3:].sum()
    )


def test_two_rows_can_only_match_each_other(spark):
    matches = search(spark, np.array([[1.0, 0], [0, 2]]), np.array([[3.0, 4], [-5, 0]]))
    rows = (
        matches.sort_by("id")
        .select(["id", "match_id", "cosine", "match_rank"])
        .to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == [(0, 1, -1, 1), (1, 0, 0.8, 1)]
