"""Test running aggregates and quantiles against plain Python, with and without slicing."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from chalkline.functions.sql import agg_columns
from chalkline.operators import ordered
from tests.support.compare import rows_by_key
from tests.support.tables import make_df_with_schema

SCHEMA = "team string, place int, amount bigint"


def sample_rows() -> list[tuple]:
    rng = Random(1)
    group_sizes = {"hot": 150, "single": 1, None: 20, "small": 4}
    rows = [
        (team, place, rng.choice([None, -3, 1, 1, 8]))
        for team, size in group_sizes.items()
        for place in range(size)
    ]
    sparse_rows = [("sparse", place, {0: 5, 149: 6}.get(place)) for place in range(150)]
    rows += [*sparse_rows, ("blank", 0, None)]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(spark, sliced):
    rows = sample_rows()
    result_df = ordered.with_running_aggregates(
        make_df_with_schema(spark, SCHEMA, rows),
        ["team"],
        ["place"],
        sliced=sliced,
        before=ordered.sum_before("amount"),
        after=ordered.sum_after("amount"),
        whole=ordered.group_sum("amount"),
        previous=ordered.previous("amount"),
        following=ordered.following("amount"),
    )
    actual = rows_by_key(result_df, "team", "place")
    assert len(actual) == len(rows)
    for (team, place), row in actual.items():
        team_rows = sorted(
            (p, amount) for t, p, amount in rows if t == team and amount is not None
        )
        earlier = [amount for p, amount in team_rows if p < place]
        later = [amount for p, amount in team_rows if p > place]
        assert (row.before, row.after) == (sum(earlier), sum(later))
        assert row.whole == (
            sum(amount for _, amount in team_rows) if team_rows else None
        )
        assert (row.previous, row.following) == (
            [None, *earlier][-1],
            [*later, None][0],
        )


@pytest.mark.parametrize("sliced", [False, True])
def test_quantiles_are_exact(spark, sliced):
    rows = sample_rows()
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    distribution_df = ordered.distribution(
        make_df_with_schema(spark, SCHEMA, rows), ["team"], "amount", sliced=sliced
    )
    quantiles = {
        f"q{i}": ordered.quantile("amount", p) for i, p in enumerate(probabilities)
    }
    for team, *actual in (
        distribution_df.groupBy("team").agg(*agg_columns(**quantiles)).collect()
    ):
        amounts = [amount for t, _, amount in rows if t == team and amount is not None]
        expected = (
            list(np.quantile(amounts, probabilities))
            if amounts
            else [None] * len(probabilities)
        )
        assert actual == pytest.approx(expected)


def test_large_group_threshold_comes_from_session_config(cramped):
    df = cramped.range(11).selectExpr("id < 6 AS is_low")
    assert ordered.has_large_group(df, ["is_low"])
    assert not ordered.has_large_group(df.where("NOT is_low"), ["is_low"])
