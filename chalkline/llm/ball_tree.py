"""Exact maximum inner product search over sparse integer vectors (Ram and Gray, 2012).

Each ball tree node stores the centroid ``c`` of its vectors and an enclosing radius ``r``, so
``q . c + |q| r`` is an upper bound on their scores for a query ``q``. Columns that are zero in all
of a node's vectors contribute nothing, so ``|q|`` is computed over its nonzero columns only. Bounds
are rounded up and used only to prune subtrees; scores are computed in 64-bit integers.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

from chalkline.llm import arrays

# The relative error of summing fewer than 2**31 non-negative doubles is well below this tolerance.
_ROUNDING_TOLERANCE = 2.0**-20
_POWER_ITERATIONS = 3
_NO_CHILD = -1


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in COO format: positive integer ``values[i]`` is at ``(rows[i], columns[i])``."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> SparseVectors:
        """Filter vectors by a boolean mask, renumbering rows and preserving entry order."""
        entries = np.flatnonzero(mask[self.rows])
        rows = (np.cumsum(mask) - 1)[self.rows[entries]]
        return SparseVectors(
            int(mask.sum()), rows, self.columns[entries], self.values[entries]
        )


@dataclass(frozen=True)
class TopKResult:
    """The top-k ``rows`` and ``scores`` for each query. A score of 0 marks an empty slot.

    ``n_scored`` is the number of indexed vectors scored for each query.
    """

    rows: np.ndarray
    scores: np.ndarray
    n_scored: np.ndarray


class BallTree:
    """A binary ball tree over at least one vector. Sibling nodes have consecutive ids."""

    def __init__(self, vectors: SparseVectors, leaf_size: int) -> None:
        self._leaf_size = leaf_size
        self._width = int(vectors.columns.max(initial=0)) + 1
        order = np.argsort(
            vectors.columns.astype(np.min_scalar_type(self._width)), kind="stable"
        )
        by_column = (
            array[order] for array in (vectors.rows, vectors.columns, vectors.values)
        )
        queue = deque(
            [(np.arange(vectors.n_rows), SparseVectors(vectors.n_rows, *by_column))]
        )
        children = []
        radii = []
        members = []
        cells = []
        postings = []
        while queue:
            node, (rows, subset) = len(children), queue.popleft()
            ball = _Ball(subset)
            is_leaf = subset.n_rows <= leaf_size
            children.append(_NO_CHILD if is_leaf else node + len(queue) + 1)
            radii.append(ball.radius)
            members.append(np.resize(rows[:leaf_size], leaf_size))
            cells.append(
                (node * self._width + ball.columns, ball.centroid, ball.sizes * is_leaf)
            )
            if is_leaf:
                postings.append((subset.rows, subset.values))
            else:
                is_left = ball.one_side()
                queue.extend(
                    (rows[mask], subset.where(mask)) for mask in (is_left, ~is_left)
                )
        self._children, self._radii, self._members = map(
            np.array, (children, radii, members)
        )
        # A cell is a (node, column) pair. Leaf cells have a posting list of their vector entries.
        self._cells, self._centroids, sizes = map(
            np.concatenate, zip(*cells, strict=True)
        )
        self._postings = arrays.lengths_to_offsets(sizes)
        self._slots, self._values = map(np.concatenate, zip(*postings, strict=True))

    def search(
        self, queries: SparseVectors, k: int, floors: np.ndarray | int = 1
    ) -> TopKResult:
        """Return each query's top ``k`` rows scoring at least ``floors``, which must be positive.

        Ties go to the lowest row index. The entries of ``queries`` must be sorted by row. The
        search is best-first: each query expands the node with the highest upper bound, and stops
        once that bound is below its minimum score or its ``k``-th score. All queries advance in
        lockstep so that the NumPy operations are vectorized.
        """
        floors = np.broadcast_to(floors, queries.n_rows)
        offsets = np.searchsorted(queries.rows, np.arange(queries.n_rows + 1))
        best_rows, best_scores = np.zeros((2, queries.n_rows, k), np.int64)
        n_scored = np.zeros(queries.n_rows, np.int64)
        frontier = np.zeros((queries.n_rows, len(self._children)))
        frontier[:, 0], active = np.inf, np.arange(queries.n_rows)
        while len(active):
            node = frontier.argmax(axis=1)[active]
            # A node whose bound equals the k-th score may still contain a tie with a lower index.
            can_improve = frontier[active, node] >= np.maximum(
                best_scores[active, -1], floors[active]
            )
            active = active[can_improve]
            node = node[can_improve]
            frontier[active, node] = 0
            is_leaf = self._children[node] == _NO_CHILD

            query = active[~is_leaf].repeat(2)
            child = (self._children[node[~is_leaf], None] + np.arange(2)).ravel()
            overlap = self._meet(queries, offsets, query, child)
            frontier[query, child] = self._bounds(child, *overlap)

            query, leaf = active[is_leaf], node[is_leaf]
            scores = self._scores(leaf, *self._meet(queries, offsets, query, leaf))
            n_scored[query] += np.count_nonzero(scores, axis=1)
            scores[scores < floors[query, None]] = 0
            needs_merge = scores.max(axis=1) >= np.maximum(best_scores[query, -1], 1)
            query = query[needs_merge]
            rows = np.hstack([best_rows[query], self._members[leaf[needs_merge]]])
            scores = np.hstack([best_scores[query], scores[needs_merge]])
            order = np.lexsort((rows, -scores))[:, :k]
            best_rows[query] = np.take_along_axis(rows, order, axis=1)
            best_scores[query] = np.take_along_axis(scores, order, axis=1)
        return TopKResult(best_rows, best_scores, n_scored)

    def _meet(
        self,
        queries: SparseVectors,
        offsets: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each (query, node) pair's columns; return pair indices, weights and cells."""
        lengths = offsets[query + 1] - offsets[query]
        entries = arrays.concat_ranges(offsets[query], lengths)
        pair = np.arange(len(query)).repeat(lengths)
        columns = queries.columns[entries]
        cell_keys = node[pair] * self._width + columns
        cell = np.searchsorted(self._cells, cell_keys)
        matched = np.flatnonzero((cell < len(self._cells)) & (columns < self._width))
        matched = matched[self._cells[cell[matched]] == cell_keys[matched]]
        return pair[matched], queries.values[entries[matched]], cell[matched]

    def _bounds(
        self, node: np.ndarray, pair: np.ndarray, weight: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        centroid_score = np.bincount(pair, weight * self._centroids[cell], len(node))
        norm = np.sqrt(np.bincount(pair, weight.astype(float) ** 2, len(node)))
        return np.ceil(
            (centroid_score + norm * self._radii[node]) * (1 + _ROUNDING_TOLERANCE)
        )

    def _scores(
        self, leaf: np.ndarray, pair: np.ndarray, weight: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        sizes = self._postings[cell + 1] - self._postings[cell]
        entries = arrays.concat_ranges(self._postings[cell], sizes)
        scores = np.zeros(len(leaf) * self._leaf_size, np.int64)
        flat_indices = (pair * self._leaf_size).repeat(sizes) + self._slots[entries]
        np.add.at(scores, flat_indices, weight.repeat(sizes) * self._values[entries])
        return scores.reshape(-1, self._leaf_size)


class _Ball:
    """The centroid and radius of a set of vectors. Entries must be sorted by column."""

    def __init__(self, vectors: SparseVectors) -> None:
        self._n_rows = vectors.n_rows
        self._rows = vectors.rows
        self._values = vectors.values.astype(float)
        self._runs = arrays.run_offsets(vectors.columns)
        self.columns, self.sizes = vectors.columns[self._runs[:-1]], np.diff(self._runs)
        self.centroid = arrays.segment_sums(self._values, self._runs) / self._n_rows
        squared_norms = np.bincount(self._rows, self._values**2, self._n_rows)
        squared_norms = squared_norms + self.centroid @ self.centroid
        # The subtraction risks catastrophic cancellation, so the tolerance scales with the operand.
        self._gaps = squared_norms * (1 + _ROUNDING_TOLERANCE) - 2 * self._products(
            self.centroid
        )
        self.radius = np.sqrt(self._gaps.max())

    def one_side(self) -> np.ndarray:
        """Return a split mask along the principal component, with at least a quarter per side."""
        projection = np.arange(self._n_rows) == self._gaps.argmax()
        for _ in range(_POWER_ITERATIONS):
            projection = (projection - projection.mean()) / (
                np.ptp(projection * 1.0) or 1
            )
            projection = self._products(
                arrays.segment_sums(self._values * projection[self._rows], self._runs)
            )
        min_size = max(self._n_rows // 4, 1)
        n_left = np.clip(
            np.sum(projection < projection.mean()), min_size, self._n_rows - min_size
        )
        return np.argsort(np.argsort(projection)) < n_left

    def _products(self, direction: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * direction.repeat(self.sizes), self._n_rows
        )
