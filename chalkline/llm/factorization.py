"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from chalkline.llm import arrays


@dataclass(frozen=True)
class SparseRows:
    """Rows in CSR format: ``offsets`` delimits each row's distinct ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = arrays.concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.columns[entries],
            self.values[entries],
            arrays.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for mini-batch AdaGrad training."""

    n_factors: int = 8
    epochs: int = 4
    min_steps: int = 200
    batch_rows: int = 32
    weight_rate: float = 1.0
    factor_rate: float = 0.03
    factor_decay: float = 1e-3
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Log odds: ``bias + sum(weights[i] x[i]) + sum(factors[i] @ factors[j] x[i] x[j], i < j)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(self._forward(rows)[0])

    def interaction(self, feature_a: int, feature_b: int) -> float:
        """Return the pairwise interaction coefficient of two features, in log odds."""
        return float(self.factors[feature_a] @ self.factors[feature_b])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute log odds, per-entry factor terms and their row sums in O(nnz) time."""
        terms = self.factors.take(rows.columns, 0) * rows.values[:, None]
        sums = arrays.segment_sums(terms, rows.offsets)
        unary = (
            self.weights[rows.columns] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        pairwise = np.einsum("ij,ij->i", sums, sums) / 2
        return (
            self.bias + arrays.segment_sums(unary, rows.offsets, np.float64) + pairwise,
            terms,
            sums,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model by minimising logistic loss. With no training rows, it always predicts 1/3.

    Text data has far more features than rows, so plain gradient descent would overfit on rare
    features. Learning rates are therefore scaled per feature: by association with the label for
    its linear weight, and by frequency for its factors.
    """
    rng = np.random.default_rng(config.seed)
    n_positive, n_total = np.zeros((2, n_features), np.float32)
    for label, start, end in zip(labels, rows.offsets, rows.offsets[1:], strict=False):
        n_positive[rows.columns[start:end]] += label
        n_total[rows.columns[start:end]] += 1
    shrinkage = (n_total / (n_total + 20))[:, None]
    model = FactorizationMachine(
        bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)]),
        weights=np.zeros(n_features, np.float32),
        factors=0.02
        * shrinkage
        * rng.standard_normal((n_features, config.n_factors), "f"),
    )
    bias_optimizer = _AdaGrad(model.bias, np.full(1, config.weight_rate))
    weight_optimizer = _AdaGrad(
        model.weights, config.weight_rate * _feature_evidence(n_positive, n_total)
    )
    factor_optimizer = _AdaGrad(model.factors, config.factor_rate * shrinkage)

    for indices in _iter_minibatches(len(rows), config, rng):
        batch = rows.take(indices)
        log_odds, terms, sums = model._forward(batch)
        errors = (sigmoid(log_odds) - labels[indices]).astype(np.float32)
        row_ids = arrays.segment_ids(batch.offsets)
        weight_grads = errors[row_ids] * batch.values
        factor_grads = weight_grads[:, None] * (sums.take(row_ids, 0) - terms)
        factor_grads += config.factor_decay * terms

        order = arrays.argsort_hashes(batch.columns.astype(np.uint64) << np.uint64(32))
        runs = arrays.run_offsets(batch.columns[order])
        columns = batch.columns[order[runs[:-1]]]
        bias_optimizer.step(np.zeros(1, int), errors.sum(keepdims=True))
        weight_optimizer.step(columns, arrays.segment_sums(weight_grads[order], runs))
        factor_optimizer.step(
            columns, arrays.segment_sums(factor_grads.take(order, 0), runs)
        )
    return model


def _iter_minibatches(
    n_rows: int, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield row indices for each mini-batch. Small datasets get extra epochs to aid convergence."""
    n_batches = ceil(n_rows / config.batch_rows)
    for _ in range(n_batches and max(config.epochs, config.min_steps // n_batches)):
        yield from np.array_split(rng.permutation(n_rows), n_batches)


def _feature_evidence(n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    """Score each feature by its effect size, weighted by the probability that the effect is real.

    Effect size measures how far the feature's positive rate is from the base rate. The probability
    comes from the likelihood ratio of the two rates, with a prior of one informative feature in
    3,000. Both terms grow steeply, so a few predictive features receive nearly all the weight.
    """
    base_rate = (n_positive.sum() + 1) / (n_total.sum() + 2)
    rate = (n_positive + base_rate) / (n_total + 1)
    log_ratio = n_positive * np.log(rate / base_rate) + (n_total - n_positive) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    effect_size = np.abs(rate - base_rate) / np.sqrt(base_rate * (1 - base_rate))
    return np.minimum(effect_size, 3) ** 3 * sigmoid(log_ratio - np.log(3000))


class _AdaGrad:
    """An AdaGrad optimizer that updates ``parameters`` in place with per-row learning rates."""

    def __init__(self, parameters: np.ndarray, learning_rates: np.ndarray) -> None:
        self._parameters = parameters
        self._rates = learning_rates
        self._squares = np.full_like(parameters, 0.01)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        self._squares[rows] = sum_squares = self._squares.take(rows, 0) + gradients**2
        self._parameters[rows] -= self._rates[rows] * gradients / np.sqrt(sum_squares)
