"""Test ranked search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log
from random import Random

import numpy as np
import pandas as pd
import pytest

from chalkline.llm import queries
from chalkline.llm.ball_tree import BallTree, SparseVectors
from chalkline.llm.lexical_search import ForestConfig, rank_documents
from tests.llm.corpus import SYLLABLES, make_documents, edge_case_rows, random_text

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    term_freqs = [(row[0], Counter(terms(row[1]))) for row in docs if terms(row[1])]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    norms = [50 + 50 * counts.total() * n_docs // n_terms for _, counts in term_freqs]
    rankings = Counter()
    for item_id in {row[0] for row in items}:
        query_terms = {
            term for row in items if row[0] == item_id for term in terms(row[1])
        }
        idf = {
            t: floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms
        }
        doc_scores = [
            (
                doc_id,
                sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + 20 * norm))
                    for t, w in idf.items()
                ),
            )
            for (doc_id, tf), norm in zip(term_freqs, norms, strict=True)
        ]
        doc_scores.sort(key=lambda pair: (-pair[1], pair[0] is not None, pair[0] or 0))
        rankings.update(
            (item_id, rank, *pair)
            for rank, pair in enumerate(doc_scores[:k], 1)
            if pair[1] > 0
        )
    return rankings


def to_sparse(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


def assert_exact(
    vectors: np.ndarray, query_vectors: np.ndarray, k: int, leaf_size: int
) -> np.ndarray:
    """Check the top k against brute-force inner products and return the number of vectors scored per query."""
    result = BallTree(to_sparse(vectors), leaf_size).search(to_sparse(query_vectors), k)
    for products, rows, scores in zip(
        query_vectors @ vectors.T, result.rows, result.scores, strict=True
    ):
        top_k = [
            (row, products[row]) for row in np.argsort(-products, kind="stable")[:k]
        ]
        assert [*zip(rows[scores > 0], scores[scores > 0])] == [
            p for p in top_k if p[1] > 0
        ]
    return result.n_scored


@pytest.mark.parametrize("largest", [2, 10**6], ids=["ties", "distinct"])
@pytest.mark.parametrize("leaf_size", [1, 7, 500])
def test_ball_tree_returns_exact_top_k_inner_products(largest, leaf_size):
    rng = np.random.default_rng(leaf_size)
    vectors = rng.integers(1, largest + 1, (300, 20)) * (rng.random((300, 20)) < 0.2)
    vectors[::3], vectors[:, -2:] = vectors[0], 0
    query_vectors = rng.integers(1, 9, (40, 20)) * (rng.random((40, 20)) < 0.15)
    assert_exact(vectors, query_vectors, 12, leaf_size)


def test_bounds_hold_for_score_differences_below_double_precision():
    rng = np.random.default_rng(1)
    vectors = 10**12 + rng.integers(0, 3, (200, 6))
    assert_exact(vectors, rng.integers(10**5, 10**6, (20, 6)), 5, leaf_size=2)


def test_radius_bounds_prune_topics_containing_all_query_terms():
    rng = np.random.default_rng(2)
    topics = 1 + 900 * (rng.random((40, 60)) < 0.15)
    vectors = topics[rng.integers(40, size=4000)] + rng.integers(0, 40, (4000, 60))
    assert assert_exact(vectors, topics // 900, 10, leaf_size=16).mean() < 400


def test_score_thresholds_improve_pruning_without_dropping_qualifying_rows():
    rng = np.random.default_rng(4)
    vectors = rng.integers(1, 50, (2000, 30)) * (rng.random((2000, 30)) < 0.1)
    query_vectors = rng.integers(1, 9, (25, 30)) * (rng.random((25, 30)) < 0.2)
    products = query_vectors @ vectors.T
    tree = BallTree(to_sparse(vectors), leaf_size=8)
    thresholds = np.maximum(np.sort(products)[:, -3], 1)
    pruned = tree.search(to_sparse(query_vectors), 50, thresholds)
    baseline = tree.search(to_sparse(query_vectors), 50)
    for all_scores, threshold, rows, scores in zip(
        products, thresholds, pruned.rows, pruned.scores, strict=True
    ):
        assert sorted(rows[scores > 0]) == [*np.flatnonzero(all_scores >= threshold)]
    assert 2 * pruned.n_scored.sum() < baseline.n_scored.sum()


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(docs=25, terms=400, leaf_docs=2)]
)
def test_rankings_match_brute_force_regardless_of_forest_config(sprawling, forest):
    rng, languages = Random(3), list(SYLLABLES)
    texts = [
        random_text(rng, rng.randint(1, 90), languages[i % 3]).title()
        for i in range(150)
    ]
    texts += [texts[0]] * 75
    items = [
        (i, random_text(rng, rng.randint(1, 12), languages[i % 3])) for i in range(300)
    ]
    queries_df = sprawling.createDataFrame(items, ITEM_SCHEMA).coalesce(2)
    ranked_df = rank_documents(
        make_documents(sprawling, texts), queries_df, k=7, forest=forest
    )
    assert Counter(ranked_df.collect()) == brute_force([*enumerate(texts)], items, 7)


def test_smaller_and_null_ids_from_later_rounds_win_ties(spark):
    docs = [(i, "ka ki" if i % 4 else "ka ku") for i in range(-20, 100)]
    docs += [
        (None, "ka ki"),
        (None, "ka ki"),
        (-19, "ka ki"),
        (500, "ki ki"),
        (501, "mo"),
    ]
    items = [(1, "ki"), (None, "ka ku"), (2, "mo")]
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(2)
    queries_df = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    ranked_df = rank_documents(
        docs_df, queries_df, k=6, forest=ForestConfig(docs=16, leaf_docs=2, growth=2)
    )
    assert Counter(ranked_df.collect()) == brute_force(docs, items, 6)


def test_edge_case_documents_and_queries_match_brute_force(spark, odd_docs):
    items = [
        (1, "ka KA ki"),
        (1, "ka KA ki"),
        (1, "lö"),
        (None, "42 🙂"),
        (2, None),
        (3, ""),
    ]
    items += [
        (4, "unheard"),
        (5, edge_case_rows()[6][1]),
        (6, "日本語\x00" + "X" * 5000),
    ]
    queries_df = (
        spark.createDataFrame(items, ITEM_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "1 AS term")
    )
    assert Counter(rank_documents(odd_docs, queries_df).collect()) == brute_force(
        edge_case_rows(), items, 50
    )


def test_empty_documents_or_queries_return_no_results(odd_docs, no_docs):
    for docs_df, queries_df in ((odd_docs, no_docs), (no_docs, odd_docs)):
        assert (
            rank_documents(
                docs_df, queries_df.selectExpr("doc_id AS item_id", "text")
            ).collect()
            == []
        )


def test_sample_benchmark_rankings_match_brute_force(spark, medium_data):
    docs, items = (
        pd.read_parquet(f"{medium_data}/{name}.parquet").values.tolist()
        for name in ("documents", "benchmark")
    )
    ranked_df = queries.ranked_documents(spark, medium_data)
    assert ranked_df.schema.simpleString().endswith(
        "rank:int,doc_id:bigint,score:bigint>"
    )
    assert Counter(ranked_df.collect()) == brute_force(docs, items, 50)
