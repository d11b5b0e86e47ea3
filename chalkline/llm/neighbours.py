"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is built level by level until no leaf is oversized, regardless of the number of vectors. At
each level, tasks fit a cell (a subtree) to every oversized leaf, write it to shared storage, and
assign the leaf's vectors to the new cell's leaves. Queries visit leaves in best-bin-first order,
loading cells on demand. The number of leaf visits is calibrated: a sample of queries is also
answered by brute force, and the number is increased until the search reaches the target recall.

Each search task then memory-maps one block (a terminal cell) of vectors at a time and streams the
queries routed to it. A query searches its blocks in exponentially growing waves, and a block emits
only candidates that can enter the top k from earlier waves, so the candidate count is logarithmic
in the number of blocks visited. Duplicate vectors that would lose every tie-break are pruned to
avoid work that is quadratic in the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline

from chalkline.functions.sql import agg_columns
from chalkline.llm import arrays, frames, tasks
from chalkline.llm.kmeans_tree import (
    ROOT,
    Cell,
    best_bin_first,
    child_cell_id,
    build_tree,
)
from chalkline.llm.shelf import SharedObjectStore
from chalkline.operators.rows import union_by_name, top_per_key
from chalkline.session import max_group_rows, shuffle_partitions

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, leaf int, score double"
_FITTED_CELLS_SCHEMA = "cell bigint, is_block boolean, children array<bigint>"
_ROUTE_TYPE = "array<struct<cell bigint, wave int, leaves array<int>>>"
# Cumulative number of blocks a query has visited after each wave.
_WAVE_ENDS = 4 ** np.arange(16)
_QUERY_BATCH_SIZE = 256
_MAX_SAMPLE_ELEMENTS = 1 << 22
# Approximate minimum number of sampled vectors used to fit a leaf that will have a child cell.
_MIN_SAMPLED_LEAF = 16


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building the tree. All sizes count distinct vectors.

    A leaf with at most ``block_rows`` vectors gets a block, which is fitted to all of them and has
    at most ``leaf_size`` vectors per leaf. A larger leaf gets a cell fitted to a hash-based sample
    of about ``sample_size`` vectors, or fewer if the sample would exceed 32 MB.
    """

    sample_size: int = 100_000
    branching: int = 16
    leaf_size: int = 64
    block_rows: int = 8192

    def cell(self, sample: np.ndarray, n_vectors: int) -> Cell:
        """Fit a cell for ``n_vectors`` vectors from a non-empty sample of them."""
        if is_block := n_vectors <= self.block_rows:
            tree = build_tree(sample, self.branching, self.leaf_size)
        else:
            fraction = len(sample) / n_vectors
            leaf_size = max(
                fraction * self.block_rows / 2, min(_MIN_SAMPLED_LEAF, len(sample) / 2)
            )
            tree = build_tree(
                sample, self.branching, ceil(leaf_size), 1 / fraction / self.leaf_size
            )
        sizes = np.bincount(tree.leaves_of(sample), minlength=tree.n_leaves)
        return Cell(tree, sizes.tolist(), is_block or tree.n_leaves == 1)


@dataclass(frozen=True)
class VectorIndex:
    """The tree's ``cells`` and materialized ``rows`` with each valid ``vec_id`` and its ``vector``.

    Each row also holds its block id (``cell``), its ``leaf`` within that block, and an
    ``is_crowded`` flag that is set when duplicate vectors push the block over its row limit.
    """

    cells: SharedObjectStore
    width: int
    rows: DataFrame

    def contenders(self, k: int) -> DataFrame:
        """Return candidate rows, pruning duplicates that cannot be in any query's top ``k``.

        Identical vectors tie and ties go to the smaller id, so only the first ``k + 1`` are needed,
        allowing for the query's own id. The rest are dropped from ``is_crowded`` blocks.
        """
        oversized_rows = self.rows.where("is_crowded")
        candidates = top_per_key(
            oversized_rows, ["cell", "vector"], ["vec_id"], k + 1, "place"
        ).drop("place")
        return self.rows.where("NOT is_crowded").union(candidates)


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the recall measured against brute force."""

    leaf_visits: int
    recall: float


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search.

    Drops rows with a null id or an ``embedding`` that is null, empty, all zeros or has a null or
    non-finite component. Deduplicates by id, keeping the vector that sorts first.
    """
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    vectors = embeddings.selectExpr("BIGINT(vec_id) AS vec_id", "embedding AS vector")
    vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    embeddings: DataFrame, growth: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Index all rows from ``select_valid_vectors``. Shorter vectors are treated as zero-padded."""
    spark = embeddings.sparkSession
    vectors = select_valid_vectors(embeddings).selectExpr(
        "*", "xxhash64(vector) AS digest"
    )
    vectors = frames.materialize(vectors, "vectors")
    dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    cell_store = SharedObjectStore(frames.new_shared_uri(spark, "tree-cells"))
    indexed_dfs = []
    rows = vectors.selectExpr("*", f"{ROOT}L AS cell")
    cells = spark.range(ROOT, ROOT + 1).toDF("cell")
    while not cells.isEmpty():
        sizes = rows.groupBy("cell").agg(
            *agg_columns(n="count(DISTINCT digest)", n_rows="count(*)")
        )
        sizes = frames.materialize(sizes, "cell-sizes")
        rows_with_sizes = frames.look_up(rows, sizes, ["cell"], spread_by="vec_id")
        fitted_cells = frames.materialize(
            _fit_cells(rows_with_sizes, cells, cell_store, dim, growth), "grown-cells"
        )
        assigned = frames.materialize(
            _assign_leaves(rows_with_sizes, cell_store, dim), "vector-index"
        )
        is_oversized = f"n_rows > {growth.block_rows} AS is_crowded"
        terminal_rows = assigned.where("child IS NULL")
        indexed_dfs.append(
            terminal_rows.selectExpr("vec_id", "vector", "cell", "leaf", is_oversized)
        )
        rows = assigned.where("child IS NOT NULL").selectExpr(
            *vectors.columns, "child AS cell"
        )
        cells = fitted_cells.where("NOT is_block").selectExpr(
            "explode(children) AS cell"
        )
    return VectorIndex(cell_store, dim, union_by_name(indexed_dfs))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    sample_size: int = 256,
) -> Calibration:
    """Increase leaf visits until sampled queries exceed ``target_recall`` by one standard error."""
    sample = frames.hash_sample(
        select_valid_vectors(queries), "vec_id", sample_size
    ).toArrow()
    ids = sample["vec_id"].to_numpy()
    cells = index.cells
    vectors = _to_matrix(sample["vector"].combine_chunks(), index.width)
    exact_search = partial(_search_brute_force, ids=ids, vectors=vectors, k=k)
    ground_truth = frames.materialize(
        _best(index.rows.mapInArrow(exact_search, _MATCHES_SCHEMA), k),
        "true-neighbours",
    )

    def count_required_visits(limit: int, neighbours: pa.Table) -> pa.Table:
        """Count the visits needed per true neighbour, which is found iff its leaf is visited."""
        target_leaves = [
            *zip(
                neighbours["cell"].to_pylist(),
                neighbours["leaf"].to_pylist(),
                strict=True,
            )
        ]
        route = best_bin_first(
            vectors[ids == neighbours["query_id"][0].as_py()][0], cells.get
        )
        leaf_ranks = {
            visit[:2]: rank for rank, visit in enumerate(islice(route, limit), start=1)
        }
        return pa.table(
            {"turns": [[leaf_ranks.get(leaf, limit + 1) for leaf in target_leaves]]}
        )

    leaf_visits, by_query = 1, ground_truth.groupBy("query_id")
    for limit in (1024 << 3 * attempt for attempt in count()):
        required_visits = by_query.applyInArrow(
            lambda group: count_required_visits(limit, group), "turns array<bigint>"
        )
        if not (
            required_visits := [
                np.array(row.turns) for row in required_visits.collect()
            ]
        ):
            return Calibration(1, 1.0)
        while leaf_visits <= limit:
            recalls = np.array(
                [np.mean(visits <= leaf_visits) for visits in required_visits]
            )
            if recalls.mean() - recalls.std() / np.sqrt(len(recalls)) >= min(
                target_recall, 1
            ):
                return Calibration(leaf_visits, float(recalls.mean()))
            leaf_visits = ceil(1.1 * leaf_visits)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    calibration: Calibration | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each row of ``select_valid_vectors(queries)``.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the inner product in
    double precision). Ties go to the smaller id. A query never matches its own id, and matches all
    other vectors if there are ``k`` or fewer. Either input may be empty. Other columns are ignored.
    """
    leaf_visits = (calibration or calibrate(index, queries, k)).leaf_visits
    cells = index.cells
    dim = index.width
    n_partitions = shuffle_partitions(queries.sparkSession)

    def assign_root_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.get(ROOT).tree.leaves_of(_to_matrix(vectors, dim)))

    def compute_routes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
                query_matrix = _to_matrix(vectors.slice(start, _QUERY_BATCH_SIZE), dim)
                yield _route_queries(
                    cells, query_matrix, leaf_visits, min_vectors=k + 1
                )

    # Queries with the same root leaf load the same cells, so co-locate them in a partition.
    query_df = select_valid_vectors(queries).withColumn(
        "start", arrow_udf(assign_root_leaves, "int")("vector")
    )
    query_df = query_df.repartitionByRange(
        n_partitions, "start", "vec_id"
    ).sortWithinPartitions("start")
    route = inline(arrow_udf(compute_routes, _ROUTE_TYPE)("vector"))
    visits = query_df.select(col("vec_id").alias("query_id"), "vector", route)
    matches = _search_in_waves(
        index, frames.materialize(visits, "visits", partition_by="wave"), k
    )
    return matches.select("query_id", "rank", "vec_id", "score")


class _Block:
    """A batch of indexed vectors, sorted by leaf."""

    def __init__(self, rows: pa.RecordBatch, dim: int) -> None:
        rows = rows.sort_by("leaf")
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], dim)
        self._longest = np.linalg.norm(self.vectors, axis=1).max()

    def visited_scores(self, vectors: np.ndarray, leaves: pa.Array) -> np.ndarray:
        """Compute each query's inner products in the leaves it visits, with ``-inf`` elsewhere."""
        scores = np.full((len(vectors), len(self.ids)), -np.inf)
        query_idx = arrays.segment_ids(arrays.list_offsets(leaves))
        leaf_ids = leaves.flatten().to_numpy()
        for leaf in np.unique(leaf_ids):
            query_rows = query_idx[leaf_ids == leaf]
            leaf_slice = slice(*self.leaves.searchsorted([leaf, leaf + 1]))
            scores[query_rows, leaf_slice] = (
                vectors[query_rows] @ self.vectors[leaf_slice].T
            )
        return scores

    def best(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        scores: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` matches, pruning scores clearly below its ``floors`` bound.

        Matrix multiplication can round identical rows differently, so candidates above or within
        tolerance of the cutoff are rescored deterministically to ensure that duplicates tie.
        """
        scores[ids[:, None] == self.ids] = -np.inf
        kth = -min(k, len(self.ids))
        tolerances = 1e-9 * self._longest * np.linalg.norm(vectors, axis=1)
        cutoffs = (
            np.maximum(np.partition(scores, kth, axis=1)[:, kth], floors) - tolerances
        )
        top_indices, top_scores = [], []
        for vector, row, cutoff in zip(vectors, scores, cutoffs, strict=True):
            candidates = np.flatnonzero((row >= cutoff) & (row > -np.inf))
            products = (self.vectors[candidates] * vector).sum(axis=1)
            top = np.lexsort((self.ids[candidates], -products))[:k]
            top_indices.append(candidates[top])
            top_scores.append(products[top])
        indices = np.concatenate(top_indices)
        return pa.record_batch(
            {
                "query_id": np.repeat(ids, [*map(len, top_indices)]),
                "vec_id": self.ids[indices],
                "cell": self.cells[indices],
                "leaf": self.leaves[indices],
                "score": np.concatenate(top_scores),
            }
        )


def _fit_cells(
    rows_with_sizes: DataFrame,
    cells: DataFrame,
    cell_store: SharedObjectStore,
    dim: int,
    growth: IndexConfig,
) -> DataFrame:
    """Fit and store each of the ``cells``, including those with no assigned vectors."""

    def fit_cell(group: pa.Table) -> pa.Table:
        cell_id = group["cell"][0].as_py()
        group = group.drop_null().sort_by("digest")
        sample = (
            _to_matrix(group["vector"].combine_chunks(), dim)
            if group
            else np.zeros((1, dim))
        )
        cell = growth.cell(sample, group["n"][0].as_py() if group else 0)
        cell_store.put(cell_id, cell)
        children = [child_cell_id(cell_id, leaf) for leaf in range(cell.tree.n_leaves)]
        return pa.table(
            {"cell": [cell_id], "is_block": [cell.is_block], "children": [children]}
        )

    sample_size = min(growth.sample_size, ceil(_MAX_SAMPLE_ELEMENTS / dim))
    is_sampled = (
        f"n <= {growth.block_rows} OR pmod(xxhash64(digest, cell), n) < {sample_size}"
    )
    sample = rows_with_sizes.where(is_sampled).select("cell", "digest", "vector", "n")
    sample = top_per_key(sample, ["cell", "digest"], ["digest"], 1, "place").drop(
        "place"
    )
    return (
        union_by_name([sample, cells])
        .groupBy("cell")
        .applyInArrow(fit_cell, _FITTED_CELLS_SCHEMA)
    )


def _assign_leaves(
    rows_with_sizes: DataFrame, cell_store: SharedObjectStore, dim: int
) -> DataFrame:
    """Add each vector's ``leaf`` in its cell and that leaf's ``child`` cell (null for blocks)."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = arrays.run_offsets(batch["cell"].to_numpy())
            for group in (
                batch[start:stop]
                for start, stop in zip(offsets, offsets[1:], strict=False)
            ):
                cell = cell_store.get(cell_id := group["cell"][0].as_py())
                leaves = cell.tree.leaves_of(_to_matrix(group["vector"], dim))
                children = [
                    child_cell_id(cell_id, leaf) for leaf in range(cell.tree.n_leaves)
                ]
                child = pa.array(
                    np.array(children)[leaves], mask=np.full(len(group), cell.is_block)
                )
                yield group.append_column("leaf", leaves).append_column("child", child)

    salt = expr(
        f"pmod(xxhash64(vec_id), ceil(n_rows / {max_group_rows(rows_with_sizes.sparkSession)}))"
    )
    schema = rows_with_sizes.selectExpr(
        "*", "INT(NULL) AS leaf", "BIGINT(NULL) AS child"
    ).schema
    return (
        rows_with_sizes.repartition("cell", salt)
        .sortWithinPartitions("cell")
        .mapInArrow(assign_partition, schema)
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Pad or truncate vectors to ``dim`` doubles. Truncated values would only multiply zeros."""
    offsets = arrays.list_offsets(vectors)
    rows = arrays.segment_ids(offsets)
    columns = np.arange(offsets[-1]) - offsets[rows]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _route_queries(
    cells: SharedObjectStore, queries: np.ndarray, leaf_visits: int, min_vectors: int
) -> pa.Array:
    """Return the blocks to search for each query, each with its wave and the leaves to visit.

    A route covers the first ``leaf_visits`` leaves, or more if needed to reach ``min_vectors``.
    """
    visits = []
    for query_idx, vector in enumerate(queries):
        n_vectors, block_ranks = 0, {}
        for n_visits, (block, leaf, size) in enumerate(
            best_bin_first(vector, cells.get), start=1
        ):
            visits.append(
                (
                    query_idx,
                    block,
                    block_ranks.setdefault(block, len(block_ranks)),
                    leaf,
                )
            )
            n_vectors += size
            if n_visits >= leaf_visits and n_vectors >= min_vectors:
                break
    query_idx, block, block_rank, leaf = np.array(visits).T
    order = np.lexsort((block, query_idx))
    offsets = arrays.run_offsets(query_idx[order], block[order])
    first_visits = order[offsets[:-1]]
    leaves = arrays.list_array(leaf[order].astype(np.int32), offsets)
    waves = _WAVE_ENDS.searchsorted(block_rank[first_visits], "right").astype(np.int32)
    routes = tasks.to_struct_array(cell=block[first_visits], wave=waves, leaves=leaves)
    return arrays.list_array(
        routes, np.searchsorted(query_idx[first_visits], np.arange(len(queries) + 1))
    )


def _search_brute_force(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = _Block(batch, vectors.shape[1])
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            yield block.best(
                ids[chunk], vectors[chunk], vectors[chunk] @ block.vectors.T, k
            )


def _search_in_waves(index: VectorIndex, visits: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` in materialized ``visits``, pruning by its ``k``-th score so far."""
    spark, dim = visits.sparkSession, index.width
    blocks = SharedObjectStore(frames.new_shared_uri(spark, "vector-blocks"))

    def store_block(group: pa.Table) -> pa.Table:
        blocks.put(
            group["cell"][0].as_py(), _Block(pa.concat_batches(group.to_batches()), dim)
        )
        return group.select(["cell"])[:1]

    stored_blocks = (
        index.contenders(k).groupBy("cell").applyInArrow(store_block, "cell bigint")
    )
    stored_blocks, (last_wave,) = (
        frames.materialize(stored_blocks, "filled-blocks"),
        visits.agg(F.max("wave")).first(),
    )
    visits = frames.look_up(
        visits, stored_blocks, ["cell"], spread_by="query_id", how="left_semi"
    )
    top_k = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, rank int").limit(0)
    for wave in range((last_wave or 0) + 1):
        floors = top_k.where(f"rank = {k}").selectExpr("query_id", "score AS floor")
        wave_visits = visits.where(f"wave = {wave}").join(floors, "query_id", "left")
        # Range partitioning spreads the queries for a hot block across tasks to limit skew.
        wave_visits = wave_visits.repartitionByRange(
            shuffle_partitions(spark), "cell", "query_id"
        )
        search = partial(_search_blocks, blocks=blocks, k=k)
        matches = wave_visits.sortWithinPartitions("cell").mapInArrow(
            search, _MATCHES_SCHEMA
        )
        top_k = frames.materialize(
            _best(top_k.drop("rank").union(matches), k), "neighbours"
        )
    return top_k


def _search_blocks(
    batches: Iterator[pa.RecordBatch], blocks: SharedObjectStore, k: int
) -> Iterator[pa.RecordBatch]:
    """Run queries against their blocks in small batches. Expects input sorted by block."""
    for batch in batches:
        for start, stop in pairwise(arrays.run_offsets(batch["cell"].to_numpy())):
            block = blocks.get(batch["cell"][start].as_py())
            for offset in range(start, stop, _QUERY_BATCH_SIZE):
                queries = batch[offset : min(offset + _QUERY_BATCH_SIZE, stop)]
                vectors = _to_matrix(queries["vector"], block.vectors.shape[1])
                scores = block.visited_scores(vectors, queries["leaves"])
                floors = queries["floor"].fill_null(-np.inf).to_numpy()
                yield block.best(
                    queries["query_id"].to_numpy(), vectors, scores, k, floors
                )


def _best(found: DataFrame, k: int) -> DataFrame:
    return top_per_key(found, ["query_id"], ["score DESC", "vec_id"], k, "rank")
