"""NumPy kernels that run inside Spark tasks on chunks of data that are already bounded in size."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module's code with the task closure, so executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_BITS = 48
_EDGE_BATCHES_PER_CHUNK = 200
_VECTORS_PER_CHUNK = 1024


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each chunk of edges into stars centred on each local component's lowest node."""
    for chunk in batched(batches, _EDGE_BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            root_pairs = root[left], root[right]
            np.minimum.at(root, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while (root[root] != root).any():
                root = root[root]
        is_child = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root][is_child]}
        )


def direction_codes(
    batches: Iterator[pa.RecordBatch], orderings: range
) -> Iterator[pa.RecordBatch]:
    """Compute a random-hyperplane hash code per ordering for every query and target vector.

    Each bit records which side of a hyperplane the vector lies on. The bits are XORed with the
    first hyperplane's bit, so a vector and its negation have the same code.
    """
    bit_values = 1 << np.arange(CODE_BITS, dtype=np.int64)
    for vectors in _iter_chunks(batches):
        dimensions = _distinct_dimensions(vectors)
        planes = np.stack(
            [_hyperplane_weights(dimension, orderings) for dimension in dimensions]
        )
        for column in ("query", "target"):
            sign_bits = _to_dense_matrix(vectors, column, dimensions) @ planes > 0
            sign_bits = sign_bits.reshape(len(vectors) * len(orderings), CODE_BITS + 1)
            yield pa.record_batch(
                {
                    "id": np.repeat(vectors["id"].to_numpy(), len(orderings)),
                    "is_target": np.full(len(sign_bits), column == "target"),
                    "ordering": np.tile(
                        np.array(orderings, dtype=np.int32), len(vectors)
                    ),
                    "code": (sign_bits[:, 1:] ^ sign_bits[:, :1]) @ bit_values,
                }
            )


def top_matches_in_tile(tile: pa.Table, keep: int) -> pa.Table:
    """Return each query's top ``keep`` matches among the targets in the same tile."""
    is_target = tile["is_target"].to_numpy()
    queries = tile.filter(~is_target).rename_columns({"vector": "query"})
    return _top_matches(
        queries, tile.filter(is_target).rename_columns({"vector": "target"}), keep
    )


def best_for_queries(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, keep: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches for a small set of queries within each chunk of streamed targets."""
    for matches in map(
        partial(_top_matches, queries, keep=keep), _iter_chunks(batches)
    ):
        yield from matches.to_batches()


def _top_matches(queries: pa.Table, targets: pa.Table, keep: int) -> pa.Table:
    dimensions = np.union1d(
        _distinct_dimensions(queries), _distinct_dimensions(targets)
    )
    cosines = (
        _to_dense_matrix(queries, "query", dimensions)
        @ _to_dense_matrix(targets, "target", dimensions).T
    )
    query_ids = queries["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    scores = np.where(query_ids[:, None] == target_ids, -1, np.abs(cosines))
    keep = min(keep, len(target_ids))
    rows = np.repeat(np.arange(len(query_ids)), keep)
    columns = np.argpartition(-scores, keep - 1, axis=1)[:, :keep].ravel()
    matches = pa.table(
        {
            "id": query_ids[rows],
            "match_id": target_ids[columns],
            "cosine": cosines[rows, columns],
        }
    )
    return matches.filter(scores[rows, columns] >= 0)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CHUNK):
            yield pa.Table.from_batches([batch.slice(start, _VECTORS_PER_CHUNK)])


def _entries(vectors: pa.Table, column: str) -> np.ndarray:
    return vectors[column].combine_chunks().flatten().to_numpy()


def _distinct_dimensions(vectors: pa.Table) -> np.ndarray:
    return np.unique(_entries(vectors, "dimensions"))


def _to_dense_matrix(
    vectors: pa.Table, column: str, dimensions: np.ndarray
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with L2-normalised rows and a column per dimension."""
    lengths = vectors["dimensions"].combine_chunks().value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.searchsorted(dimensions, _entries(vectors, "dimensions"))
    matrix = np.zeros((len(vectors), len(dimensions)))
    matrix[rows, columns] = _entries(vectors, column)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hyperplane_weights(dimension: int, orderings: range) -> np.ndarray:
    """Generate the random hyperplane weights for one dimension.

    Seeding by dimension lets every task derive the same hyperplanes independently.
    """
    rng = np.random.default_rng([orderings.start, int(dimension) + 2**31])
    return rng.standard_normal(len(orderings) * (CODE_BITS + 1))
