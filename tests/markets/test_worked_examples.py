"""Textbook exercises with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from chalkline.markets import (
    clearing,
    curves,
    elasticity,
    observations,
    revenue,
    schedules,
    shocks,
)
from tests.support.compare import rows_by_key
from tests.support.tables import as_rows, make_input_df

# Each schedule is a list of prices followed by one (attributes, quantities) pair per participant.
PIZZA = (
    [4, 5, 6, 7, 8, 9],
    ({"side": "demand"}, [135, 104, 81, 68, 53, 39]),
    ({"side": "supply"}, [26, 53, 81, 98, 110, 121]),
)
TICKETS = (
    [4, 8, 12, 16, 20],
    ({"side": "demand"}, [10000, 8000, 6000, 4000, 2000]),
    ({"side": "supply"}, [8000] * 5),
    ({"side": "demand", "segment": "entrant"}, [4000, 3000, 2000, 1000, 0]),
)
FLIGHTS = (
    [150, 200, 250, 300],
    ({"side": "demand", "market_id": 1}, [2100, 2000, 1900, 1800]),
    ({"side": "demand", "market_id": 2}, [1000, 800, 600, 400]),
)
BY_INCOME = (
    [8, 10, 12, 14, 16],
    ({"side": "demand", "income": 20000}, [40, 32, 24, 16, 8]),
    ({"side": "demand", "income": 24000}, [50, 45, 30, 20, 12]),
)


def make_points(spark, prices, *participants):
    rows = [
        {
            "market_id": 1,
            "participant_id": participant_id,
            "price": price,
            "quantity": quantity,
        }
        | attributes
        for participant_id, (attributes, quantities) in enumerate(participants)
        for price, quantity in zip(prices, quantities, strict=True)
    ]
    return make_input_df(
        spark, "schedule_points", [row | {"point_id": i} for i, row in enumerate(rows)]
    )


def make_linear_curves(spark, *values, curve_form="direct"):
    rows = as_rows("market_id side segment intercept slope", *values)
    rows = [
        row | {"curve_id": i, "curve_form": curve_form} for i, row in enumerate(rows)
    ]
    return make_input_df(spark, "linear_curves", rows)


def test_shortage_below_equilibrium_and_surplus_above(spark):
    schedule_df = schedules.aggregate_demand_and_supply(make_points(spark, *PIZZA))
    assert clearing.find_equilibria(schedule_df).collect() == [(1, "exact", 6, 81)]
    by_price = sorted(clearing.classify_imbalance(schedule_df).collect())
    assert [row.price_pressure for row in by_price] == [1, 1, 0, -1, -1, -1]
    assert (by_price[0].balance, by_price[0].gap) == ("shortage", -109)


def test_equilibrium_is_interpolated_at_lowest_crossing(spark):
    demand = {"side": "demand"}, [10, 9, 4, 9, 5]
    supply = {"side": "supply"}, [4, None, 6, 6, 5]
    demand_only = {"side": "demand", "market_id": 2}, [1] * 5
    schedule_df = schedules.aggregate_demand_and_supply(
        make_points(spark, [1, 2, 5, 6, 7], demand, supply, demand_only)
    )
    expected = [(1, "interpolated", 4, 5.5), (2, "none", None, None)]
    assert sorted(clearing.find_equilibria(schedule_df).collect()) == expected


def test_new_buyers_raise_only_price_when_supply_is_fixed(spark):
    tickets_df = make_points(spark, *TICKETS)
    assert clearing.compute_entry_effect(tickets_df, "entrant").collect() == [
        (1, 1, 8, 8000, 12, 8000)
    ]
    verdicts = [
        row.verdict
        for row in sorted(schedules.check_monotonicity(tickets_df).collect())
    ]
    assert verdicts == ["obeys", "vertical", "obeys"]


def test_revenue_rises_with_price_when_demand_is_inelastic(spark):
    flights_df = make_points(spark, *FLIGHTS)
    business, leisure = sorted(
        elasticity.compute_demand_elasticity(flights_df)
        .where("price_low = 200")
        .collect()
    )
    assert business[-2:] == (pytest.approx(3 / 13), "inelastic")
    assert leisure[-2:] == (pytest.approx(9 / 7), "elastic")
    responses = sorted(
        revenue.compute_revenue_response(flights_df).where("price_low = 200").collect()
    )
    assert [row[-2:] for row in responses] == [(75000, "raise"), (-10000, "lower")]


def test_unit_elastic_demand_and_inelastic_supply(spark):
    demand_df = elasticity.compute_demand_elasticity(
        make_points(spark, [4, 6], ({"side": "demand"}, [120, 80]))
    )
    supply_df = elasticity.compute_supply_elasticity(
        make_points(spark, [16, 24], ({"side": "supply"}, [90, 110]))
    )
    assert demand_df.head()[-2:] == (pytest.approx(1), "unit")
    assert supply_df.head()[-2:] == (pytest.approx(1 / 2), "inelastic")


def test_income_elasticity_at_fixed_price(spark):
    by_price = rows_by_key(
        elasticity.compute_income_elasticity(make_points(spark, *BY_INCOME)), "price"
    )
    assert by_price[12][-3:] == (pytest.approx(11 / 9), "normal", False)
    assert by_price[16].elasticity == pytest.approx(11 / 5)


def test_curves_are_aggregated_in_direct_form(spark):
    buyers = (1, "demand", None, 6, -0.5), (1, "demand", None, 7, -1)
    inverse_df = make_linear_curves(spark, *buyers, curve_form="inverse")
    assert sorted(curves.with_direct_and_inverse_forms(inverse_df).collect())[0] == (
        0,
        "sloped",
        12,
        -2,
        6,
        -0.5,
    )
    assert curves.market_curves(inverse_df).collect() == [(1, "demand", 19, -3, 2)]


def test_linear_equilibria(spark):
    curves_df = make_linear_curves(
        spark,
        *[(1, "demand", None, 5, -1), (1, "supply", None, 0, 1)],
        *[(2, "demand", None, 30, -2), (2, "supply", None, 0, 4)],
        *[(3, "demand", None, 9, 0), (3, "supply", None, 4, 0)],
        (4, "demand", None, 9, -1),
    )
    assert sorted(curves.equilibria(curves_df).collect()) == [
        (1, "solved", 2.5, 2.5),
        (2, "solved", 5, 20),
        (3, "parallel", None, None),
        (4, "one_sided", None, None),
    ]


def test_foreign_demand_rises_by_half(spark):
    demand = (1, "demand", "domestic", 80, -8), (1, "demand", None, 64, -4)
    curves_df = make_linear_curves(spark, *demand, (1, "supply", None, 16, 4))
    effect = curves.compute_scaled_residual_effect(curves_df, "domestic", 1.5).head()
    assert effect[1:] == pytest.approx((64, -4, 8, 48, 80 / 9, 16 + 320 / 9))


def test_nonnegative_equilibrium_excludes_priced_out_buyer(spark):
    demand = (1, "demand", None, 12, -1), (1, "demand", None, 3, -1)
    curves_df = make_linear_curves(spark, *demand, (1, "supply", None, 0, 1))
    assert curves.equilibria(curves_df).head().eq_price == 5
    assert curves.find_nonnegative_equilibria(curves_df).collect() == [(1, 6, 6, 1, 1)]


def test_opposing_shocks_have_ambiguous_effect(spark):
    cases = {
        ("taste",): ("up", "up"),
        ("input_price",): ("up", "down"),
        ("taste", "input_price"): ("up", "ambiguous"),
        ("taste", "taste", "technology"): ("ambiguous", "up"),
        ("expected_price",): ("up", "ambiguous"),
        ("income_inferior", "own_price"): ("down", "down"),
        ("own_price",): ("none", "none"),
    }
    events = [
        {"shock_id": 10 * market_id + i, "market_id": market_id, "driver": driver}
        | {"direction": 1, "occurred_at": datetime(2023, 3, 1)}
        for market_id, drivers in enumerate(cases)
        for i, driver in enumerate(drivers)
    ]
    effects = sorted(
        shocks.compute_monthly_effects(
            make_input_df(spark, "market_shocks", events)
        ).collect()
    )
    assert [row[-2:] for row in effects] == list(cases.values())


def test_positive_cross_price_elasticity_indicates_substitutes(spark):
    monthly_values = (
        (1, 1, 1, 9, 80),
        (2, 1, 2, 9, 120),
        (3, 2, 1, 4, 50),
        (4, 2, 2, 6, 40),
    )
    reports = as_rows("report_id market_id period_no price quantity", *monthly_values)
    links = as_rows("market_id related_market_id", (1, 2), (2, 1))
    result_df = observations.compute_cross_price_elasticities(
        make_input_df(spark, "market_observations", reports),
        make_input_df(spark, "market_links", links),
    )
    assert sorted(result_df.collect()) == [
        (1, 2, 2, 1, "substitutes"),
        (2, 1, 2, None, None),
    ]


def test_projected_and_implied_effects_of_price_changes(spark):
    columns = "change_id old_price new_price short_run_elasticity long_run_elasticity"
    rows = as_rows(columns, (1, 1.8, 2.2, 0.2, -0.7), (2, 1.25, 1.5, None, None))
    rows[1]["reported_change"] = -0.043
    oil, fares = sorted(
        elasticity.project_quantity_changes(
            make_input_df(spark, "price_changes", rows)
        ).collect()
    )
    assert oil[1:] == pytest.approx((0.2, -0.04, -0.14, None, None))
    assert fares[-2:] == (pytest.approx(0.2365), "raise")
