"""Tests comparing quality rule counts and robust estimates with brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chalkline.llm import queries, robust_scatter
from chalkline.llm.quality_rules import apply_quality_rules, drop_outliers, text_counts
from chalkline.llm.robust_scatter import Estimate, McdConfig
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_rows_preserved,
    by_id,
    make_documents,
    edge_case_rows,
    random_text,
)

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def covariance_of(estimate: Estimate) -> np.ndarray:
    return np.linalg.inv(estimate.whitening.T @ estimate.whitening)


def test_text_counts_match_reference():
    rng = Random(0)
    parts = ["a", "a ", "a ", "A ", "é🙂 ", "\n", "\r\n", " \n", "\x0b", "\xa0", "<#> "]
    parts += ["a b a b a "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)]
    actual = text_counts(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in actual] == [
        *map(plain_counts, texts)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_shard_estimate_finds_minimum_covariance_determinant(seed):
    rng = np.random.default_rng(seed)
    vectors = np.r_[
        rng.normal(size=(12, 2)) @ [[1, 0.8], [0, 0.3]], rng.normal(6, 3, (4, 2))
    ]
    min_log_det = min(
        np.linalg.slogdet(
            np.cov(vectors[list(subset)].T, bias=True) + 1e-4 * np.eye(2)
        )[1]
        for subset in combinations(range(16), 12)
    )
    assert McdConfig(noise=(0.01, 0.01)).of_shard(vectors).log_det == pytest.approx(
        min_log_det
    )


def test_sharded_group_estimate_matches_full_sort_reference(sprawling):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    # The outliers look typical in each individual dimension and are numerous enough to mask each other.
    outliers = rng.normal([2, -2], 0.1, (600, 2))
    vectors = np.r_[rng.multivariate_normal([0, 0], true_covariance, 2400), outliers]
    points = pa.table(
        {"group": [7] * 4000, "vector": [*vectors, *[outliers[0]] * 1000]}
    )
    config = McdConfig(noise=(0.01, 0.01), shard_rows=150)
    (row,) = robust_scatter.fit_groups(
        sprawling.createDataFrame(points), config
    ).collect()
    estimate = Estimate.of_row(row.estimate.asDict())

    def squared_mahalanobis(subset: np.ndarray) -> np.ndarray:
        deviations = vectors - subset.mean(axis=0)
        return (deviations @ np.linalg.inv(np.cov(subset.T)) * deviations).sum(axis=1)

    subset = vectors[:2400]
    for _ in range(30):
        subset = vectors[np.argsort(squared_mahalanobis(subset))[:2250]]
    scaled_distances = (
        squared_mahalanobis(subset)
        / np.sort(squared_mahalanobis(subset))[2249]
        * -2
        * np.log(0.25)
    )
    inliers = vectors[scaled_distances <= -2 * np.log(0.025)]
    assert estimate.centre == pytest.approx(inliers.mean(axis=0), abs=0.01)
    assert covariance_of(estimate) == pytest.approx(np.cov(inliers.T), rel=0.03)
    assert (
        estimate.squared_distances(outliers).min()
        > 40
        > squared_mahalanobis(vectors)[2400:].max()
    )


def test_detects_outliers_per_language_and_source(spark):
    rng = Random(2)

    def make_prose() -> str:
        return random_text(rng, rng.randint(60, 400))

    def make_table() -> str:
        return " | ".join(make_prose().split())

    def make_long_words() -> str:
        return re.sub(r" (\S+) (\S+) ", r"\1\2 ", make_prose())

    groups = [
        ("ka", "web", make_prose),
        ("ka", "sheets", make_table),
        (None, "web", make_long_words),
    ]
    inliers = [
        (factory(), lang, source) for lang, source, factory in groups for _ in range(60)
    ]
    inliers += [(make_prose(), "ka", f"site{i}") for i in range(200)]
    inliers += [(make_table(), "rare", "web")]
    outliers = [
        (make_table(), "ka", "web"),
        (make_long_words(), "ka", "web"),
        (make_long_words(), "ka", "tiny"),
    ]
    outliers += [(make_prose(), "ka", "sheets"), (make_prose(), None, "web")]
    outliers += [outliers[0]] * 100
    rows = [(i, *row, 0) for i, row in enumerate(inliers + outliers)]
    filtered_df = drop_outliers(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    assert sorted(filtered_df.collect()) == rows[: len(inliers)]


def test_fixed_rule_thresholds_are_inclusive(spark):
    def make_unique_words(n_words: int) -> str:
        return " ".join(f"w{i}" for i in range(n_words))

    repeated = "a b c d e a b c d e "
    texts = [
        make_unique_words(9),
        make_unique_words(10),
        repeated + make_unique_words(39),
        repeated + make_unique_words(40),
    ]
    actual = by_id(
        apply_quality_rules(make_documents(spark, texts)), "base_failed", "kept"
    )
    assert actual == {
        0: (True, False),
        1: (False, True),
        2: (True, False),
        3: (False, True),
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = apply_quality_rules(odd_docs)
    assert_rows_preserved(result_df, odd_docs)
    assert by_id(result_df, *BASE_COLUMNS) == {
        row[0]: plain_counts(row[1]) for row in edge_case_rows()
    }
    assert {i for i, is_kept in by_id(result_df, "kept").items() if not is_kept} == set(
        range(6)
    )
    assert apply_quality_rules(no_docs).collect() == []


def test_separates_low_and_high_quality_sample_documents(spark, medium_data):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{medium_data}/{n}.parquet") for n in ("documents", "labels")
    )
    result_pdf = (
        queries.quality_outliers(spark, medium_data)
        .toArrow()
        .to_pandas()
        .merge(docs_pdf)
    )
    assert [*map(tuple, result_pdf[list(BASE_COLUMNS)].values)] == [
        *map(plain_counts, result_pdf.text)
    ]
    assert (
        len(result_pdf) == len(docs_pdf)
        and not (result_pdf.kept & result_pdf.base_failed).any()
    )
    retention_rates = (
        result_pdf[~result_pdf.base_failed]
        .merge(labels_pdf)
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99
