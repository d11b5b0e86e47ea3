"""Per-group minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the fixed-size subset of a group's vectors whose
covariance has the smallest determinant. A *concentration step* (C-step) refits on the vectors
closest to the current estimate, which lowers the determinant. Each group is hash-partitioned into
bounded shards that try several initial estimates; the best result is then refined with C-steps over
the whole group until it converges.

A C-step needs no global sort. Each shard sums its vectors' moments by *ring*, a distance bucket
about 0.5% wide, and the partial sums are merged. Vectors in the cutoff ring are weighted
fractionally to fill the remaining support.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from chalkline.functions.sql import array, agg_columns
from chalkline.llm import arrays, frames
from chalkline.operators.rows import union_by_name
from chalkline.session import shuffle_partitions

# Approximate size of one estimate, measured in narrow rows.
ESTIMATE_WEIGHT = 32

_ESTIMATE_TYPE = "struct<log_det double, centre array<double>, whitening array<double>>"
_RINGS_SCHEMA = "group bigint, ring int, moments array<double>"
_RINGS_PER_DOUBLING = 64
_REWEIGHTING_QUANTILE = 0.975


class Estimate(NamedTuple):
    """A location and scatter estimate. Lower triangular ``whitening`` yields identity covariance."""

    log_det: float
    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of_row(cls, row: dict) -> Estimate:
        """Deserialize an estimate from the output of ``as_row``."""
        whitening = np.reshape(row["whitening"], (len(row["centre"]), -1))
        return cls(row["log_det"], np.array(row["centre"]), whitening)

    def as_row(self) -> dict:
        """Serialize to a dict with flattened arrays."""
        return self._asdict() | {"whitening": self.whitening.ravel()}

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each vector."""
        return (((vectors - self.centre) @ self.whitening.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class McdConfig:
    """Parameters and fitting routines for MCD estimation.

    ``support`` is the fraction of a group that must be inliers. ``noise`` holds a standard deviation
    per dimension, whose square is added to the covariance diagonal (Boudt et al., 2020) to keep it
    invertible even when most vectors are identical. A group stops iterating once a step lowers the
    log determinant by less than ``tolerance``, or after ``max_steps``.
    """

    noise: tuple[float, ...]
    support: float = 0.75
    tolerance: float = 1e-3
    max_steps: int = 30
    shard_rows: int = 4096

    def rings(
        self, vectors: np.ndarray, estimate: Estimate
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty ring ids in ascending order and their sums of 1, x and x x'."""
        log_sq_distances = np.log2(estimate.squared_distances(vectors) + 1e-3)
        ring_ids = np.floor(_RINGS_PER_DOUBLING * log_sq_distances).astype(np.int32)
        order = np.argsort(ring_ids, kind="stable")
        offsets = arrays.run_offsets(ring_ids[order])
        augmented = np.c_[np.ones(len(ring_ids)), vectors[order]]
        i, j = np.triu_indices(len(self.noise) + 1)
        return ring_ids[order[offsets[:-1]]], arrays.segment_sums(
            augmented[:, i] * augmented[:, j], offsets
        )

    def concentrated(self, moments: np.ndarray) -> Estimate:
        """Fit an estimate to the closest ``support`` fraction of vectors, given per-ring moments."""
        sizes = moments[:, 0]
        remaining = np.ceil(self.support * sizes.sum()) - (np.cumsum(sizes) - sizes)
        return self._fitted(np.clip(remaining / sizes, 0, 1) @ moments)

    def reweighted(self, ring_ids: np.ndarray, moments: np.ndarray) -> Estimate:
        """Refit on all inliers to improve statistical efficiency.

        Trimming underestimates the covariance, so distances are rescaled to match a normal sample
        at the cutoff.
        """
        upper_bounds = 2 ** ((ring_ids + 1) / _RINGS_PER_DOUBLING)
        sizes = moments[:, 0]
        cutoff = upper_bounds[
            np.searchsorted(np.cumsum(sizes), self.support * sizes.sum())
        ]
        scale = max(cutoff / chi_squared_quantile(self.support, len(self.noise)), 1)
        threshold = max(
            scale * chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self.noise)), cutoff
        )
        return self._fitted(moments[upper_bounds <= threshold].sum(axis=0))

    def of_shard(self, vectors: np.ndarray) -> Estimate:
        """Run C-steps on one shard from three deterministic initial estimates and return the best."""
        median = np.median(vectors, axis=0)
        scale = 1.4826 * np.median(np.abs(vectors - median), axis=0) + self.noise
        soft_clipped = np.tanh((vectors - median) / scale) * scale
        centred = vectors - vectors.mean(axis=0)
        initial_estimates = [
            self._estimate(median, np.diag(scale**2)),
            self._estimate(median, soft_clipped.T @ soft_clipped / len(vectors)),
            self._estimate(vectors.mean(axis=0), centred.T @ centred / len(vectors)),
        ]
        return min(
            (self._settled(vectors, initial) for initial in initial_estimates),
            key=lambda e: e.log_det,
        )

    def _settled(self, vectors: np.ndarray, estimate: Estimate) -> Estimate:
        prev_log_det = np.inf
        for _ in range(self.max_steps):
            estimate = self.concentrated(self.rings(vectors, estimate)[1])
            if prev_log_det - estimate.log_det < self.tolerance:
                break
            prev_log_det = estimate.log_det
        return estimate

    def _fitted(self, moments: np.ndarray) -> Estimate:
        means = np.zeros((len(self.noise) + 1,) * 2)
        upper = np.triu_indices_from(means)
        means[upper] = means.T[upper] = moments / moments[0]
        centre = means[0, 1:]
        return self._estimate(centre, means[1:, 1:] - np.outer(centre, centre))

    def _estimate(self, centre: np.ndarray, covariance: np.ndarray) -> Estimate:
        factor = np.linalg.cholesky(covariance + np.diag(np.square(self.noise)))
        return Estimate(
            2 * np.log(np.diag(factor)).sum(), centre, np.linalg.inv(factor)
        )


def chi_squared_quantile(quantile: float, dof: int) -> float:
    """Return a chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(quantile) ** 3


def fit_groups(points: DataFrame, mcd: McdConfig, min_vectors: int = 1) -> DataFrame:
    """Fit and materialize an ``estimate`` per bigint ``group`` with ``min_vectors`` or more vectors.

    The ``vector`` values are deduplicated first, so that duplicates cannot dominate an estimate, and
    all distinct vectors are used. A task holds about ``shard_rows`` of them in memory at a time.
    """
    shards = frames.materialize(
        _build_shards(points, mcd.shard_rows, min_vectors), "scatter-shards"
    )
    shards = shards.repartition(
        shuffle_partitions(points.sparkSession), "group", "shard"
    )

    def fit_shard(vectors: pa.Scalar) -> dict:
        return mcd.of_shard(_to_matrix(vectors, mcd)).as_row()

    candidates = shards.select(
        "group", _apply_per_value(fit_shard, _ESTIMATE_TYPE, "vectors").alias("raw")
    )
    active = candidates.groupBy("group").agg(
        *agg_columns(raw="min(raw)", before="double('infinity')")
    )
    active = frames.materialize(active, "scatter-starts")
    finished = []
    for step in count(1):
        updated = frames.materialize(
            _run_concentration_step(shards, active, mcd), "scatter-step"
        )
        should_stop = expr(
            f"before - raw.log_det < {mcd.tolerance} OR {step >= mcd.max_steps}"
        )
        finished.append(updated.where(should_stop).select("group", "estimate"))
        active = updated.where(~should_stop).selectExpr(
            "group", "raw", "raw.log_det AS before"
        )
        if active.isEmpty():
            return union_by_name(finished)


def squared_distance(
    n_dims: int, vector_col: str = "vector", estimate_col: str = "estimate"
) -> Column:
    """Return the squared Mahalanobis distance of a vector from a ``fit_groups`` estimate."""
    deviations = [
        f"({vector_col}[{i}] - {estimate_col}.centre[{i}])" for i in range(n_dims)
    ]
    whitened = (
        " + ".join(
            f"{estimate_col}.whitening[{i * n_dims + j}] * {deviations[j]}"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def _build_shards(points: DataFrame, shard_rows: int, min_vectors: int) -> DataFrame:
    """Return one row per ``group`` and ``shard``, with its distinct ``vectors`` in a flat array."""
    deduped = frames.materialize(
        points.select("group", "vector").distinct(), "scatter-points"
    )
    sizes = deduped.groupBy("group").count().where(col("count") >= min_vectors)
    with_sizes = frames.look_up(
        deduped, frames.materialize(sizes, "sizes"), ["group"], spread_by="vector"
    )
    shard = expr(f"pmod(xxhash64(vector), ceil(count / {shard_rows})) AS shard")
    vectors = "flatten(sort_array(collect_list(vector)))"
    return with_sizes.groupBy("group", shard).agg(*agg_columns(vectors=vectors))


def _run_concentration_step(
    shards: DataFrame, active: DataFrame, mcd: McdConfig
) -> DataFrame:
    """Run one C-step, returning each active group's new ``raw`` and reweighted ``estimate``."""

    def sum_ring_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, vectors, raw in zip(
                batch["group"], batch["vectors"], batch["raw"]
            ):
                ring_ids, moments = mcd.rings(
                    _to_matrix(vectors, mcd), Estimate.of_row(raw.as_py())
                )
                offsets = moments.shape[1] * np.arange(len(ring_ids) + 1)
                moments = arrays.list_array(moments.ravel(), offsets)
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group, len(ring_ids)),
                        "ring": ring_ids,
                        "moments": moments,
                    }
                )

    def fit_estimates(group_rings: pa.Scalar) -> dict:
        ring_ids, moments = group_rings.values.flatten()
        ring_ids, moments = ring_ids.to_numpy(), moments.flatten().to_numpy().reshape(
            len(ring_ids), -1
        )
        estimates = {
            "raw": mcd.concentrated(moments),
            "estimate": mcd.reweighted(ring_ids, moments),
        }
        return {name: estimate.as_row() for name, estimate in estimates.items()}

    active_shards = frames.look_up(
        shards, active, ["group"], spread_by="shard", row_weight=ESTIMATE_WEIGHT
    )
    n_moments = (len(mcd.noise) + 1) * (len(mcd.noise) + 2) // 2
    ring_moments = (
        active_shards.mapInArrow(sum_ring_moments, _RINGS_SCHEMA)
        .groupBy("group", "ring")
        .agg(
            *agg_columns(moments=array(f"sum(moments[{i}])" for i in range(n_moments)))
        )
        .groupBy("group")
        .agg(*agg_columns(rings="sort_array(collect_list(struct(ring, moments)))"))
    )
    fitted = _apply_per_value(
        fit_estimates, f"raw {_ESTIMATE_TYPE}, estimate {_ESTIMATE_TYPE}", "rings"
    ).alias("fitted")
    updated = ring_moments.select("group", fitted).select("group", "fitted.*")
    return updated.join(active.select("group", "before"), "group")


def _to_matrix(vectors: pa.Scalar, mcd: McdConfig) -> np.ndarray:
    return vectors.values.to_numpy().astype(float).reshape(-1, len(mcd.noise))


def _apply_per_value(
    func: Callable[[pa.Scalar], dict], return_type: str, column: str
) -> Column:
    def map_values(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values])

    return arrow_udf(map_values, return_type)(column)
