"""Tests comparing approximate market queries with exact counts and brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from chalkline.plans.markets import approx_market_participants
from chalkline.plans.models import discover_related_markets
from tests.support.compare import expected_table, rows_by_key


def test_approx_participant_counts_are_within_tolerance(spark, either_data):
    points_pdf = expected_table(either_data, "valid_points").to_pandas()
    points_pdf["week"] = points_pdf.submitted_at.dt.to_period("W").dt.start_time.dt.date
    expected = {}
    for market_side, group_pdf in points_pdf.groupby(["market_id", "side"]):
        cumulative_ids = set()
        for week, participants in group_pdf.groupby("week").participant_id:
            cumulative_ids |= set(participants)
            expected[*market_side, week] = pytest.approx(
                (participants.nunique(), len(cumulative_ids)), 0.03, 1
            )

    estimates_df = approx_market_participants(spark, either_data)
    actual = rows_by_key(estimates_df, "market_id", "side", "week_start")
    assert {key: row[-2:] for key, row in actual.items()} == expected


def test_related_markets_are_near_optimal_with_exact_cosine_similarity(
    spark, either_data
):
    changes_pdf = expected_table(either_data, "percent_change").to_pandas()
    changes_pdf = changes_pdf[changes_pdf.previous_period == changes_pdf.period_no - 1]
    quantities, prices = (
        changes_pdf.pivot(index="market_id", columns="period_no", values=column).fillna(
            0
        )
        for column in ("quantity_midpoint", "price_midpoint")
    )
    is_eligible = ((quantities != 0).sum(axis=1) >= 12) & (
        (prices != 0).sum(axis=1) >= 12
    )
    quantities, prices = (
        vectors[is_eligible].div(np.linalg.norm(vectors[is_eligible], axis=1), axis=0)
        for vectors in (quantities, prices)
    )
    similarities = (quantities @ prices.T).mask(np.eye(len(prices), dtype=bool), 0)

    actual = rows_by_key(
        discover_related_markets(spark, either_data), "market_id", "match_rank"
    )
    assert actual.keys() == {
        (market, rank) for market in similarities.index for rank in (1, 2, 3)
    }
    for (market, rank), row in actual.items():
        assert row.similarity == pytest.approx(
            similarities.at[market, row.related_market_id]
        )
        assert abs(row.similarity) <= abs(actual[market, max(1, rank - 1)].similarity)
    optimal_total = np.sort(similarities.abs())[:, -3:].sum()
    assert sum(abs(row.similarity) for row in actual.values()) >= 0.95 * optimal_total
