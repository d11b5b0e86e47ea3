"""Tests for the factorization machine formula and toxicity classification of held-out texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import factorization, toxicity, words
from chalkline.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from tests.llm.corpus import assert_rows_preserved, by_id, make_documents, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
SMALL_TERM_SPACE = toxicity.TermHasher(bits=14)

# Fictional insults and group names invented for these tests.
INSULTS = ["grubwit", "snorf", "dullgob"]
GROUPS = ["zorbians", "quibs", "vexers"]


def text_with_words(rng: Random, *extra_words: str) -> str:
    tokens = random_text(rng, rng.randint(10, 40)).split() + list(extra_words)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_fast_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 4))
    fm = FactorizationMachine(np.array([0.3]), weights, factors)
    columns = np.array([0, 3, 4, 8, 5])
    values = rng.random(5)
    pairs = combinations(zip(columns[:4], values[:4], strict=True), 2)
    interaction_sum = sum(fm.interaction(i, j) * x * y for (i, x), (j, y) in pairs)
    linear_terms = fm.weights[columns] * values
    expected = 0.3 + np.array(
        [linear_terms[:4].sum() + interaction_sum, 0, linear_terms[4]]
    )
    actual = fm.probabilities(SparseRows(columns, values, np.array([0, 4, 4, 5])))
    assert actual == pytest.approx(1 / (1 + np.exp(-expected)))


def test_learns_interactions_that_are_not_linearly_separable():
    """Each insult is toxic only when paired with one group, so no single word predicts the label."""
    rng = Random(1)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(7000)]
    features = SMALL_TERM_SPACE.of(
        pa.array([text_with_words(rng, INSULTS[i], GROUPS[j]) for i, j in pairs])
    )
    labels = np.array([i == j for i, j in pairs])
    train_idx, test_idx = np.split(np.arange(7000), [6000])

    def evaluate_accuracy(config: TrainingConfig) -> float:
        fm = factorization.fit(
            features.take(train_idx),
            labels[train_idx],
            1 << SMALL_TERM_SPACE.bits,
            config,
        )
        return np.mean(
            (fm.probabilities(features.take(test_idx)) >= 0.5) == labels[test_idx]
        )

    assert evaluate_accuracy(TrainingConfig(n_factors=0)) < 0.72
    assert evaluate_accuracy(TrainingConfig()) > 0.97


def test_detects_held_out_toxicity_with_capped_training_sample(spark):
    rng = Random(2)
    is_toxic = [rng.random() < 0.15 for _ in range(900)]
    docs_df = make_documents(
        spark, [text_with_words(rng, *rng.sample(INSULTS, 2 * t)) for t in is_toxic]
    )
    labels_df = spark.createDataFrame(
        [(i, int(t)) for i, t in enumerate(is_toxic[:700])], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(
        docs_df, labels_df, max_examples=600, max_terms=15_000, terms=SMALL_TERM_SPACE
    )
    predicted = by_id(toxicity.score_toxicity(docs_df, model), "predicted")
    assert [predicted[i] for i in range(700, 900)] == is_toxic[700:]


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, odd_docs, no_docs):
    labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (5, 0),
        (6, 0),
        (7, 0),
        (7, 0),
        (8, 1),
        (99, 1),
        (3, 7),
    ]
    model = toxicity.fit_toxicity(
        odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA), terms=SMALL_TERM_SPACE
    )
    scored_df = toxicity.score_toxicity(odd_docs, model)
    assert_rows_preserved(scored_df, odd_docs)
    scores = by_id(scored_df, "score", "predicted")
    assert all(
        0 <= score <= 1 and label == (score >= 0.5) for score, label in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] and scores[8] == scores[11]
    non_toxic_rows = [row for row in odd_docs.collect() if not scores[row.doc_id][1]]
    assert toxicity.drop_toxic(odd_docs, model).collect() == non_toxic_rows
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_empty_labels_flag_no_documents_as_toxic(spark, odd_docs, no_docs):
    for docs_df in (odd_docs, no_docs):
        model = toxicity.fit_toxicity(
            docs_df, spark.createDataFrame([], LABEL_SCHEMA), terms=SMALL_TERM_SPACE
        )
        assert_rows_preserved(toxicity.drop_toxic(odd_docs, model), odd_docs)


def reference_log_odds(fm: FactorizationMachine, features: dict[int, float]) -> float:
    interaction_sum = sum(
        fm.interaction(i, j) * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    return (
        fm.bias[0]
        + sum(fm.weights[i] * x for i, x in features.items())
        + interaction_sum
    )


def test_scores_match_reference_implementation(spark):
    def hash_term(term: str, is_stem: bool) -> int:
        (hashed,) = words.split_alphanumeric(pa.array([term])).hashes()
        return int(~hashed if is_stem else hashed) >> 56

    def extract_features(text: str) -> dict[int, float]:
        tokens = re.findall("[a-z0-9]+", text.lower())
        counts = Counter(hash_term(token, False) for token in tokens)
        counts.update(
            hash_term(token[:n], True)
            for token in tokens
            for n in (5, 7)
            if len(token) > n
        )
        return {i: (n / (len(tokens) + 20)) ** 0.25 for i, n in counts.items()}

    normal = np.random.default_rng(4).normal
    fm = FactorizationMachine(
        normal(size=1), normal(size=256), normal(0, 0.2, (256, 3))
    )
    texts = [
        "",
        "Zorbians, ZORBIANS & quibs!",
        *(random_text(Random(n), n) for n in (1, 7, 60)),
    ]
    model = toxicity.ToxicityModel(toxicity.TermHasher(bits=8), fm)
    expected = [
        1 / (1 + np.exp(-reference_log_odds(fm, extract_features(text))))
        for text in texts
    ]
    actual = by_id(
        toxicity.score_toxicity(make_documents(spark, texts), model), "score"
    )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-5)


def test_gradients_match_finite_differences(monkeypatch):
    samples = [{0: 0.5, 1: 1.0, 2: 0.8}, {1: 0.3, 2: 0.9}]
    labels = np.array([1.0, 0.0])
    columns, values = zip(
        *(entry for row in samples for entry in row.items()), strict=True
    )
    features = SparseRows(np.array(columns), np.array(values), np.array([0, 3, 5]))
    gradients = []
    monkeypatch.setattr(
        factorization._AdaGrad,
        "step",
        lambda _, __, gradient: gradients.append(gradient),
    )
    initial_fm = factorization.fit(
        features, labels, 3, TrainingConfig(epochs=1, min_steps=1, factor_decay=0)
    )
    parameters = [
        initial_fm.bias,
        initial_fm.weights.astype(float),
        initial_fm.factors.astype(float),
    ]

    def compute_loss() -> float:
        log_odds = np.array(
            [
                reference_log_odds(FactorizationMachine(*parameters), row)
                for row in samples
            ]
        )
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds)

    for values, gradient in zip(parameters, gradients, strict=True):
        for idx in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], rel=1e-3, abs=1e-7
            )
            values[idx] -= 1e-7


def test_score_at_threshold_is_predicted_toxic(spark):
    zero_fm = FactorizationMachine(np.zeros(1), np.zeros(4), np.zeros((4, 1)))
    model = toxicity.ToxicityModel(toxicity.TermHasher(bits=2), zero_fm)
    scored_df = toxicity.score_toxicity(make_documents(spark, ["ka ki"]), model)
    assert by_id(scored_df, "score", "predicted") == {0: (0.5, 1)}
