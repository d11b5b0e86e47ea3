"""Approximate nearest-neighbour search by absolute cosine similarity.

Vectors are sorted by a random-hyperplane locality-sensitive hash (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002), which puts similar directions near each other. The
sorted targets are split into blocks of equal size and each query is compared only with its own
block, so the cost is linear in the row count and no block is skewed, even when a third of the
vectors are identical. Results are evaluated against an exact search for a sample of queries, and
more orderings are added until the quality threshold is met.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs, is_in
from chalkline.operators import kernels
from chalkline.operators.ordered import sum_before, with_running_aggregates
from chalkline.operators.rows import top_per_key
from chalkline.session import max_group_rows, run_concurrently, shuffle_partitions
from chalkline.sources.workspace import materialize

_MATCH_SCHEMA = "id bigint, match_id bigint, cosine double"
_INITIAL_ORDERINGS = 6
_AUDIT_SAMPLE_SIZE = 256


def top_cosine_matches(
    vectors: DataFrame, keep: int, *, quality: float = 0.95, block_rows: int = 512
) -> DataFrame:
    """Find each row's approximate top ``keep`` matches by absolute cosine similarity.

    ``vectors`` has an ``id`` and two sparse, non-zero vectors: ``query`` and ``target`` hold the
    values at the integer ``dimensions``. Each row's query is compared with other rows' targets. The
    result has ``id``, ``match_id``, their exact ``cosine`` and ``match_rank``. On the audit sample,
    the sum of absolute cosines is at least ``quality`` times that of an exact search.
    """
    if not 0 < quality < 1:
        raise ValueError("quality must lie between 0 and 1")
    vectors = materialize(vectors)
    n_rows = vectors.count()
    search = partial(_search_blocks, vectors, n_rows, keep, block_rows)
    if n_rows <= block_rows:
        return _keep_top_matches(search(range(1)), keep)

    n_orderings = _INITIAL_ORDERINGS
    matches, (sample_ids, baseline_score) = run_concurrently(
        vectors.sparkSession,
        lambda: materialize(_keep_top_matches(search(range(_INITIAL_ORDERINGS)), keep)),
        lambda: _compute_exact_baseline(vectors, keep),
    )
    while (
        _total_abs_cosine(matches.where(is_in("id", sample_ids)))
        < quality * baseline_score
    ):
        new_matches = search(range(n_orderings, 2 * n_orderings))
        matches = materialize(
            _keep_top_matches(matches.drop("match_rank").unionByName(new_matches), keep)
        )
        n_orderings *= 2
    return matches


def _search_blocks(
    vectors: DataFrame, n_rows: int, keep: int, block_rows: int, orderings: range
) -> DataFrame:
    """Find each query's top matches within its block, for each of the given orderings."""
    spark = vectors.sparkSession
    codes = vectors.mapInArrow(
        partial(kernels.direction_codes, orderings=orderings),
        "id bigint, is_target boolean, ordering int, code bigint",
    )
    ranked = with_running_aggregates(
        codes,
        ["ordering"],
        ["code", "id", "is_target"],
        sliced=2 * n_rows > max_group_rows(spark),
        n_targets=sum_before("IF(is_target, 1, 0)"),
        n_queries=sum_before("IF(is_target, 0, 1)"),
    )
    n_blocks = max(1, math.ceil(n_rows / block_rows))
    block_expr = f"least(n_targets * {n_blocks} DIV {max(1, n_rows)}, {n_blocks - 1})"
    ranked = ranked.selectExpr(
        "id", "is_target", "ordering", "n_queries", *alias_exprs(block=block_expr)
    )

    # A tile pairs a block of targets with a bounded batch of the queries assigned to that block.
    tile_key = ["ordering", "block", "share"]
    queries = ranked.where("NOT is_target").selectExpr(
        "* EXCEPT (n_queries)", f"n_queries DIV {8 * block_rows} AS share"
    )
    tiles = queries.select(*tile_key).distinct()
    targets = (
        ranked.where("is_target").drop("n_queries").join(tiles, ["ordering", "block"])
    )
    return (
        queries.unionByName(targets)
        .join(vectors, "id")
        .selectExpr(
            *tile_key,
            "id",
            "is_target",
            "dimensions",
            "IF(is_target, target, query) vector",
        )
        .repartition(shuffle_partitions(spark), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: kernels.top_matches_in_tile(tile, keep), _MATCH_SCHEMA
        )
    )


def _compute_exact_baseline(vectors: DataFrame, keep: int) -> tuple[list[int], float]:
    """Return a fixed-size sample of query IDs and the total absolute cosine of their exact top matches."""
    hashed = vectors.selectExpr("id", "dimensions", "query", "xxhash64(id) AS lot")
    queries = hashed.orderBy("lot").limit(_AUDIT_SAMPLE_SIZE).toArrow()
    matches = vectors.mapInArrow(
        partial(kernels.best_for_queries, queries=queries, keep=keep), _MATCH_SCHEMA
    )
    return queries["id"].to_pylist(), _total_abs_cosine(
        _keep_top_matches(matches, keep)
    )


def _keep_top_matches(matches: DataFrame, keep: int) -> DataFrame:
    distinct_pairs = matches.groupBy("id", "match_id").agg(
        *agg_columns(cosine="max(cosine)")
    )
    return top_per_key(
        distinct_pairs, ["id"], ["abs(cosine) DESC", "match_id"], keep, "match_rank"
    )


def _total_abs_cosine(matches: DataFrame) -> float:
    return matches.selectExpr("coalesce(sum(abs(cosine)), 0D)").first()[0]
