"""Test connected components, signed reachability and nearest-seed search."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from chalkline.operators.graph import (
    connected_components,
    nearest_seeds,
    signed_reachability,
)
from tests.support.brute_force import components
from tests.support.compare import rows_by_key
from tests.support.tables import make_df_with_schema


def test_connected_components_on_long_chains_star_and_random_edges(cramped):
    rng = Random(5)
    chain_edges = [*pairwise(rng.sample(range(400), 400)), *pairwise(range(500, 700))]
    star_edges = [(2**40, leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(110)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (7000, 7000)]
    result_df = connected_components(
        make_df_with_schema(cramped, "a bigint, b bigint", [*edges, (1, None)])
    )
    assert sorted(result_df.collect()) == sorted(components(edges).items())


def test_sign_depends_only_on_shortest_paths(spark):
    diamond_edges = [(1, 2, 1), (1, 3, -1), (2, 4, 1), (3, 4, 1)]
    edges = [*diamond_edges, (2, 3, 1), (4, 5, -1), (5, 1, 1), (5, 6, 1), (6, 6, -1)]
    reachable_df = signed_reachability(
        make_df_with_schema(spark, "source int, target int, sign int", edges),
        max_hops=3,
    )
    actual = rows_by_key(reachable_df.where("origin = 1").drop("origin"), "node")
    assert sorted(actual.values()) == [
        (2, 1, 1, 1),
        (3, 1, -1, -1),
        (4, 2, -1, 1),
        (5, 3, -1, 1),
    ]


def test_nearest_seeds_breaks_ties_by_lowest_seed_and_omits_unseeded_cycles(cramped):
    seeds_df = make_df_with_schema(
        cramped, "node int, seed int", [(1, 9), (1, 7), (2, 8), (10, 1)]
    )
    edges = [(1, 3), (2, 3), (10, 11), (11, 3), (3, 4), (4, 1), (20, 21), (21, 20)]
    result_df = nearest_seeds(
        seeds_df, make_df_with_schema(cramped, "source int, target int", edges)
    )
    expected = [(1, 0, 7), (2, 0, 8), (3, 1, 7), (4, 2, 7), (10, 0, 1), (11, 1, 1)]
    assert sorted(result_df.collect()) == expected
