"""Connected components, signed reachability and breadth-first search over edge lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.operators import kernels
from chalkline.operators.joins import join_hot_salted, join_tiled
from chalkline.operators.rows import union_by_name
from chalkline.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its component's lowest ID.

    In each iteration, every task collapses its local edges into stars, each node is contracted into
    the centre of one of its stars, and only the edges between contracted nodes are kept. Centres
    are chosen by hash, so the graph shrinks geometrically regardless of its shape (Bögeholz et al.,
    "In-database Connected Component Analysis", 2020). The final labels are then propagated back
    through the contractions.
    """
    contractions = []
    while True:
        oriented_edges = edges.where("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
        stars = oriented_edges.distinct().mapInArrow(
            kernels.collapse_edges, "node bigint, parent bigint"
        )
        stars = materialize(stars)
        contracted = materialize(_contract_stars(stars, seed=len(contractions)))
        contractions.append(contracted.drop("joins_stars"))
        if contracted.where("joins_stars").isEmpty():
            return reduce(_propagate_components, reversed(contractions))
        parent_components = contracted.selectExpr("node AS parent", "component AS b")
        edges = join_hot_salted(stars, parent_components, ["parent"], spread_by="node")
        edges = edges.join(contracted.selectExpr("node", "component AS a"), "node")


def signed_reachability(edges: DataFrame, max_hops: int) -> DataFrame:
    """Find all node pairs connected by a directed path of at most ``max_hops`` edges.

    ``edges`` has a ``source``, a ``target`` and a ``sign`` of 1 or -1; a path's sign is the product
    of its edge signs. The result has ``origin``, ``node``, the shortest path length ``hops``, and
    the ``min_sign`` and ``max_sign`` among paths of that length. Paths are aggregated per pair after
    every hop, so the cost scales with the number of pairs rather than the number of paths.
    """
    grouped_edges = edges.where("source != target").groupBy("source", "target")
    edge_signs = materialize(
        grouped_edges.agg(*agg_columns(step_min="min(sign)", step_max="max(sign)"))
    )
    reached = edge_signs.selectExpr(
        *alias_exprs(
            origin="source",
            node="target",
            hops="1",
            min_sign="step_min",
            max_sign="step_max",
        )
    )
    products = "min_sign * step_min, min_sign * step_max, max_sign * step_min, max_sign * step_max"
    for hops in range(2, max_hops + 1):
        frontier = reached.where(f"hops = {hops - 1}").withColumnRenamed(
            "node", "source"
        )
        extended_paths = (
            join_tiled(frontier, edge_signs, ["source"], spread_by=("origin", "target"))
            .where("origin != target")
            .selectExpr(
                "origin",
                *alias_exprs(node="target", hops=str(hops)),
                *alias_exprs(
                    min_sign=f"least({products})", max_sign=f"greatest({products})"
                ),
            )
        )
        shorter_path_filter = f"FILTER (WHERE hops < {hops})"
        reached = (
            reached.unionByName(extended_paths)
            .groupBy("origin", "node")
            .agg(
                *agg_columns(
                    hops="min(hops)",
                    min_sign=f"coalesce(min(min_sign) {shorter_path_filter}, min(min_sign))",
                    max_sign=f"coalesce(max(max_sign) {shorter_path_filter}, max(max_sign))",
                )
            )
        )
        if hops < max_hops:
            reached = materialize(reached)
    return reached


def nearest_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``seed`` and the distance in ``hops``.

    ``seeds`` has ``node`` and ``seed`` columns, and ``edges`` has ``source`` and ``target``. Ties
    are broken by the lowest ``seed`` value. The search is breadth-first, and each iteration drops
    the edges into visited nodes.
    """

    def select_min_seed(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy("node").agg(*agg_columns(seed="min(seed)"))
        )

    frontier, levels = select_min_seed(seeds), []
    while True:
        levels.append(frontier.selectExpr("node", f"{len(levels)} AS hops", "seed"))
        targets = frontier.selectExpr("node AS target")
        edges = join_hot_salted(
            edges, targets, ["target"], spread_by="source", how="left_anti"
        )
        edges = materialize(edges)
        sources = frontier.withColumnRenamed("node", "source")
        candidates = join_hot_salted(edges, sources, ["source"], spread_by="target")
        frontier = select_min_seed(candidates.selectExpr("target AS node", "seed"))
        if frontier.isEmpty():
            return union_by_name(levels)


def _contract_stars(stars: DataFrame, seed: int) -> DataFrame:
    """Map each node to the centre of one of its stars, chosen by hash.

    A centre is its star's lowest node, so a component's lowest node is always preserved.
    """
    members = stars.selectExpr("explode(array(node, parent)) AS node", "parent")
    centre_expr = f"min_by(parent, xxhash64(parent, {seed}))"
    return members.groupBy("node").agg(
        *agg_columns(component=centre_expr, joins_stars="min(parent) < max(parent)")
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel the nodes of an earlier iteration with the final component of their centre."""
    final_labels = later.selectExpr("node AS component", "component AS outcome")
    joined = join_hot_salted(
        earlier, final_labels, ["component"], spread_by="node", how="left"
    )
    return materialize(
        joined.selectExpr("node", "coalesce(outcome, component) AS component")
    )
