"""Tests for ties, nulls and boundary values in market queries, with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from tests.support.tables import Rows, as_rows
from tests.support.worked_queries import answer, assert_rows

LINK_COLUMNS = "market_id related_market_id link_kind"


@pytest.fixture
def ask(spark, tmp_path):
    return partial(answer, spark, tmp_path)


def make_points(
    side: str, participant: int, quantity_by_price: dict[float, float], **overrides
) -> Rows:
    """Build schedule points for one participant, in market 1 by default."""
    base_row = {
        "market_id": 1,
        "participant_id": participant,
        "side": side,
        **overrides,
    }
    return [
        base_row
        | {"point_id": 100 * participant + i, "price": price, "quantity": quantity}
        for i, (price, quantity) in enumerate(quantity_by_price.items())
    ]


def make_reports(*observations: tuple) -> Rows:
    """Build reports from (market, month, price, quantity) tuples, all with the same timestamp."""
    rows = as_rows("market_id period_no price quantity", *observations)
    return [
        r | {"report_id": i, "reported_at": datetime(2025, 1, 1)}
        for i, r in enumerate(rows)
    ]


def make_events(*events: tuple) -> Rows:
    """Build month 2 shock events from (market, driver, direction) tuples, with IDs starting at 0."""
    rows = as_rows("market_id driver direction", *events)
    return [
        r | {"shock_id": i, "occurred_at": datetime(2022, 2, 9)}
        for i, r in enumerate(rows)
    ]


def test_shocks_shift_one_curve_both_or_neither(ask):
    events = [("income_inferior", 1), ("complement_price", -1), ("input_price", 1)]
    events += [
        ("expected_price", 1),
        ("own_price", -1),
        ("own_price", 0),
        ("Taste", 1),
        (None, 1),
    ]
    shocks = make_events(
        *((1, *event) for event in [*events, ("sellers", 2), ("technology", None)])
    )
    assert_rows(
        ask("classify_shocks", market_shocks=shocks * 2),
        "shock_id curve shift",
        *[(0, "demand", -1), (1, "demand", 1), (2, "supply", -1)],
        *[(3, "demand", 1), (3, "supply", -1), (4, "none", 0)],
        *[(shock_id, "unknown", None) for shock_id in range(5, 10)],
    )


def test_percent_change_skips_withdrawn_months_and_is_null_for_zero_base(ask):
    months = [(1, 4, 0), (2, 9, 9), (2, 6, 0), (3, 5, 5), (3, 0, 5), (5, 4, 30)]
    assert_rows(
        ask(
            "percent_change",
            market_observations=make_reports(*((1, *month) for month in months)),
        ),
        "period_no previous_period price_simple price_midpoint quantity_simple quantity_midpoint",
        (2, 1, 0.5, 0.4, None, None),
        (5, 2, -1 / 3, -0.4, None, 2),
    )


def test_large_quantity_causes_no_precision_loss_at_other_prices(ask):
    schedules = make_points("demand", 1, {1: 5.3, 2: 1e17, 4: 1.5})
    schedules += make_points("supply", 2, {2: 1e300, 3: 0.1}) + make_points(
        "supply", 3, {4: 0.2}
    )
    actual = (
        ask("mixed_grid_schedule", schedule_points=schedules)
        .drop("market_id")
        .collect()
    )
    assert sorted(actual) == [
        (1, 5.3, 0),
        (2, 1e17, 1e300),
        (3, 1.5, 0.1),
        (4, 1.5, 0.1 + 0.2),
    ]


def test_computes_elasticity_per_segment_and_income_bracket(ask):
    buyers = make_points(
        "demand", 1, {200: 2000, 250: 1900}, segment="business", income=0
    )
    buyers += make_points("demand", 2, {200: 800, 250: 600}, segment="leisure")
    buyers += make_points(
        "demand", 3, {210: 0, 220: 0, 230: 24, 240: 23, 260: 23}, income=500
    )
    third_buyer_steps = [(210, None, None), (220, 45, "elastic"), (230, 1, "unit")]
    third_buyer_steps += [(240, 0, "perfectly_inelastic")]
    assert_rows(
        ask("buyer_group_elasticity", schedule_points=buyers),
        "segment income price_low elasticity elasticity_class",
        *[("all", 500, *step) for step in third_buyer_steps],
        ("business", 0, 200, 3 / 13, "inelastic"),
        ("leisure", 0, 200, 9 / 7, "elastic"),
        *[("unknown", 0, *step) for step in third_buyer_steps],
    )


def test_settlement_interpolates_quantities_at_equilibrium_price(ask):
    traders = make_points("demand", 1, {2: 8, 6: 4}, income=42) + make_points(
        "demand", 2, {2: 4}
    )
    traders += make_points("demand", 3, {9: 1}, income=5) + make_points(
        "supply", 4, {2: 8, 6: 16}, income=9
    )
    assert_rows(
        ask("settle_markets", schedule_points=traders),
        "participant_id eq_price quantity amount budget_share",
        *[
            (1, 3, 7, 21, 0.5),
            (2, 3, 3, 9, None),
            (3, 3, 0, 0, 0),
            (4, 3, 10, 30, None),
        ],
    )


def test_computes_imbalance_only_within_inclusive_price_grid_bounds(ask):
    schedules = make_points("demand", 1, {1: 99, 2: 8, 6: 4}) + make_points(
        "supply", 2, {2: 4, 6: 8}
    )
    new_prices = [(i, 1, price) for i, price in enumerate([2, 4, 6, 1.5, 7, None])] + [
        (6, 2, 4)
    ]
    changes = as_rows("change_id market_id new_price", *new_prices)
    assert_rows(
        ask("imbalance_at_new_price", schedule_points=schedules, price_changes=changes),
        "change_id qd qs balance",
        *[(0, 8, 4, "shortage"), (1, 6, 6, "equilibrium"), (2, 4, 8, "surplus")],
        *[(change_id, None, None, "unknown") for change_id in range(3, 7)],
    )


def test_concentration_ignores_zero_volume_and_breaks_ties_by_lowest_id(ask):
    volumes = {5: {1: 3}, 2: {1: 1, 2: 2}, 3: {1: 2}, 4: {1: 1}, 6: {1: 1}, 1: {1: 0}}
    sellers = [
        row
        for seller, schedule in volumes.items()
        for row in make_points("supply", seller, schedule)
    ]
    assert_rows(
        ask(
            "market_concentration",
            schedule_points=sellers + make_points("demand", 7, {1: 0}),
        ),
        "side n_participants top_participant_id top_share top4_share sum_squared_shares",
        ("supply", 5, 2, 0.3, 0.9, 0.24),
    )


def test_segment_pricing_breaks_revenue_ties_by_lowest_price(ask):
    buyers = make_points("demand", 1, {2: 6, 3: 4, 5: 1}, segment="leisure")
    buyers += make_points("demand", 2, {3: 1, 5: 2}) + make_points(
        "demand", 3, {4: 1}, segment="foreign"
    )
    assert_rows(
        ask("segment_pricing", schedule_points=buyers),
        "segment segment_price segment_revenue market_price revenue_at_market_price",
        *[("foreign", 4, 4, 3, 0), ("leisure", 2, 12, 3, 12), ("unknown", 5, 10, 3, 3)],
    )


def test_classifies_buyer_elasticity_between_min_and_max_price(ask):
    schedules = [
        {1: 5, 2: 9, 3: 5},
        {1: 3, 3: 1},
        {1: 4, 3: 0},
        {1: 5, 3: 3},
        {1: 7},
        {1: 0, 3: 0},
    ]
    buyers = [
        row
        for buyer, schedule in enumerate(schedules)
        for row in make_points("demand", buyer, schedule)
    ]
    assert_rows(
        ask("segment_elasticity", schedule_points=buyers),
        "segment n_buyers n_fixed_quantity n_fixed_spending n_elastic median_elasticity",
        ("unknown", 4, 1, 1, 1, 0.75),
    )


def test_horizon_elasticity_requires_exact_end_month(ask):
    reports = make_reports((1, 1, 9, 21), (1, 2, 11, 19), (1, 4, 9, 14), (1, 8, 11, 9))
    changes = as_rows("change_id market_id period_no", (1, 1, 2), (2, 1, None))
    assert_rows(
        ask(
            "elasticity_by_horizon", market_observations=reports, price_changes=changes
        ),
        "horizon_months price_change quantity_change elasticity",
        *[
            (1, 0.2, -0.1, 0.5),
            (3, 0, -0.4, None),
            (6, None, None, None),
            (12, None, None, None),
        ],
    )


def test_spillover_propagates_only_one_hop(ask):
    links = [
        (2, 1, "substitute"),
        (3, 1, "complement"),
        (4, 1, "input"),
        (4, 1, "substitute"),
    ]
    links += [
        (2, 1, "substitute"),
        (5, 2, "substitute"),
        (1, 1, "input"),
        (7, 6, "input"),
    ]
    shocks = make_events((1, "taste", 1), (6, "taste", 1), (6, "sellers", 1))
    assert_rows(
        ask(
            "shock_spillover",
            market_shocks=shocks,
            market_links=as_rows(LINK_COLUMNS, *links),
        ),
        "market_id n_links price_effect quantity_effect",
        *[(2, 1, "up", "up"), (3, 1, "down", "down"), (4, 2, "up", "ambiguous")],
        (7, 1, "ambiguous", "ambiguous"),
    )


def test_traces_causes_only_through_links_with_matching_direction(ask):
    second_month = {1: (6, 4), 2: (6, 4), 3: (4, 4), 4: (4, 4), 5: (5, 6)}
    months = [
        (m, *month)
        for m, current in second_month.items()
        for month in ((1, 5, 5), (2, *current))
    ]
    links = as_rows(
        LINK_COLUMNS, (2, 1, "input"), (3, 2, "complement"), (4, 2, "substitute")
    )
    shocks = make_events((1, "taste", 1), (1, "technology", -1), (1, "input_price", 1))
    tables = {"market_observations": make_reports(*months), "market_shocks": shocks}
    assert_rows(
        ask("trace_move_causes", market_links=links, **tables),
        "market_id diagnosis hops shock_id origin_market_id",
        *[
            (1, "supply_down", 0, 1, 1),
            (2, "supply_down", 1, 1, 1),
            (3, "demand_down", 2, 1, 1),
        ],
        (4, "demand_down", None, None, None),
    )


def test_supply_increase_raises_spending_only_when_demand_is_elastic(ask):
    # Demand is inelastic between prices 1 and 2, unit elastic from 2 to 3, and elastic from 3 to 4.
    demand = {1: 4, 2: 3, 3: 2, 4: 1}
    clearing_prices = {1: 1.5, 2: 2, 3: 4, 4: 9}
    schedules = [
        point
        for market, price in clearing_prices.items()
        for point in make_points("demand", market, demand, market_id=market)
        + make_points(
            "supply",
            9 + market,
            dict.fromkeys(demand, max(5 - price, 0)),
            market_id=market,
        )
    ]
    shocks = make_events(
        *((market, "sellers", 1) for market in clearing_prices), (5, "own_price", 1)
    )
    assert_rows(
        ask("shock_spending_outlook", schedule_points=schedules, market_shocks=shocks),
        "market_id elasticity_class spending_effect",
        *[(1, "inelastic", "down"), (2, "unit", "none"), (3, "elastic", "up")],
        (4, None, "ambiguous"),
    )


def test_related_market_price_change_affects_spending(ask):
    inelastic_points = make_points("demand", 1, {1: 4, 2: 4}) + make_points(
        "supply", 2, {1: 4, 2: 5}
    )
    shocks = make_events(
        (7, "buyers", 1), (8, "buyers", 1), (8, "sellers", 1), (4, "taste", 1)
    )
    links = [
        (1, 7, "input"),
        (2, 7, "substitute"),
        (3, 7, "complement"),
        (4, 7, "complement"),
    ]
    links = as_rows(
        LINK_COLUMNS,
        *links,
        (5, 8, "substitute"),
        (6, 2, "substitute"),
        (7, 7, "complement"),
    )
    tables = {
        "schedule_points": inelastic_points,
        "market_shocks": shocks,
        "market_links": links,
    }
    assert_rows(
        ask("shock_spending_outlook", **tables),
        "market_id spending_effect",
        *[(1, "up"), (2, "up"), (3, "down"), (4, "ambiguous"), (5, "ambiguous")],
        *[(7, "up"), (8, "ambiguous")],
    )
