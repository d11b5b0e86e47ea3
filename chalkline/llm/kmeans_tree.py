"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009).

A tree of any size is made of *cells*: bounded-size subtrees attached to the leaves of other cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
from xxhash import xxh3_64_intdigest

ROOT = 0

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree node. Each child is either another node or a leaf ID.

    Leaves are numbered from left to right. ``slack[i]`` is the expected margin by which the best
    leaf under child ``i`` outscores that child's centroid, for a unit-norm query.
    """

    centroids: np.ndarray
    children: tuple[KMeansTree | int, ...]
    slack: np.ndarray
    n_leaves: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        labels = _nearest_centroids(vectors, self.centroids)
        for branch in np.unique(labels):
            child = self.children[branch]
            mask = labels == branch
            leaves[mask] = (
                child if isinstance(child, int) else child.leaves_of(vectors[mask])
            )
        return leaves


@dataclass(frozen=True)
class Cell:
    """A subtree and the number of distinct training vectors in each of its leaves.

    The leaves of a *block* are leaves of the full tree. In other cells, they point to child cells.
    """

    tree: KMeansTree
    leaf_sizes: list[int]
    is_block: bool


def child_cell_id(cell_id: int, leaf_id: int) -> int:
    """Return the ID of the child cell attached to the given leaf of a cell."""
    return xxh3_64_intdigest(f"{cell_id}/{leaf_id}".encode()) >> 1


def best_bin_first(
    query: np.ndarray, load_cell: Callable[[int], Cell]
) -> Iterator[tuple[int, int, int]]:
    """Yield (block ID, leaf ID, size) for every leaf, highest estimated inner product first.

    Unexplored branches are kept in a priority queue, and the highest-scoring one is expanded next.
    Cells are loaded lazily.
    """
    query_norm = np.linalg.norm(query)
    tiebreaker = count()
    queue = [(0.0, next(tiebreaker), ROOT, load_cell(ROOT), load_cell(ROOT).tree)]
    while queue:
        _, _, cell_id, cell, node = heapq.heappop(queue)
        if isinstance(node, int):
            if cell.is_block:
                yield cell_id, node, cell.leaf_sizes[node]
                continue
            cell = load_cell(cell_id := child_cell_id(cell_id, node))
            node = cell.tree
        scores = node.centroids @ query + query_norm * node.slack
        for score, child in zip(scores.tolist(), node.children, strict=True):
            heapq.heappush(queue, (-score, next(tiebreaker), cell_id, cell, child))


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, leaves_per_vector: float = 0.0
) -> KMeansTree:
    """Recursively split a non-empty ``sample`` until clusters fit ``leaf_size`` or cannot be split.

    If child cells will be attached, each sampled vector represents ``leaves_per_vector`` of their
    leaves.
    """
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_node(
        vectors: np.ndarray, levels_left: int
    ) -> tuple[KMeansTree, np.ndarray]:
        """Return a node for the vectors and the points representing its bottom-level leaves."""
        n_branches = min(branching, ceil(len(vectors) / leaf_size))
        centroids, labels = _k_means(vectors, n_branches, rng)
        children = []
        slack = []
        leaf_points = []
        n_leaves = 0
        for branch, centroid in enumerate(centroids):
            cluster = vectors[labels == branch]
            if leaf_size < len(cluster) < len(vectors) and levels_left:
                child, points = build_node(cluster, levels_left - 1)
            else:
                child = next(leaf_ids)
                points = cluster if leaves_per_vector else centroid[None]
            children.append(child)
            leaf_points.append(points)
            n_leaves += 1 if isinstance(child, int) else child.n_leaves
            # Expected maximum of ``est_leaves`` normal deviations along one direction.
            est_leaves = max(len(points) * (leaves_per_vector or 1), 1)
            slack.append(
                np.sqrt(np.mean((points - centroid) ** 2) * 2 * np.log(est_leaves))
            )
        node = KMeansTree(centroids, tuple(children), np.array(slack), n_leaves)
        return node, vectors if leaves_per_vector else np.concatenate(leaf_points)

    return build_node(sample, levels_left=24)[0]


def _k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means with k-means++ seeding. Return up to ``k`` centroids and each vector's label."""
    centroids, weights = [], np.ones(len(vectors))
    while len(centroids) < k and weights.any():
        centroids.append(vectors[rng.choice(len(vectors), p=weights / weights.sum())])
        distances = ((vectors - centroids[-1]) ** 2).sum(axis=1)
        weights = np.minimum(weights, distances) if len(centroids) > 1 else distances
    centroids = np.array(centroids)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        membership = (np.unique(labels)[:, None] == labels).astype(float)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    non_empty, labels = np.unique(
        _nearest_centroids(vectors, centroids), return_inverse=True
    )
    return centroids[non_empty], labels


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Work relative to one centroid to preserve precision for nearly identical vectors.
    offsets = centroids - centroids[0]
    return np.argmax(
        vectors @ offsets.T - (offsets * (centroids[0] + offsets / 2)).sum(1), axis=1
    )
