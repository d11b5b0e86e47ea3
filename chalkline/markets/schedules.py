"""Schedules: how much buyers and sellers would trade at each price they list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.exact import FixedPointDigits
from chalkline.functions.numeric import near, snap_to_zero
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    is_in,
)
from chalkline.operators import ordered
from chalkline.operators.rows import repartition_by_size, distinct_invalid_rows
from chalkline.sources.workspace import materialize

SIDES = ("demand", "supply")
HAS_SIDE = is_in("side", SIDES)
IS_VALID_POINT = f"{HAS_SIDE} AND price > 0 AND quantity >= 0"

DEMAND_FILTER = "FILTER (WHERE side = 'demand')"
SUPPLY_FILTER = "FILTER (WHERE side = 'supply')"
SIDE_SUMS = {
    "qd": f"sum(quantity) {DEMAND_FILTER}",
    "qs": f"sum(quantity) {SUPPLY_FILTER}",
}

PARTICIPANT_KEY = ("market_id", "participant_id", "side")
# The same key for sorting, which is quicker when the most varied column comes first.
_PARTICIPANT_SCHEDULE_KEY = ("participant_id", "market_id", "side")


def valid_points(points: DataFrame, *columns: str) -> DataFrame:
    """The given columns of every valid point, once however often it was delivered."""
    valid = points.where(IS_VALID_POINT).selectExpr("point_id", *columns)
    return repartition_by_size(valid, ["point_id"]).distinct()


def invalid_points(points: DataFrame) -> DataFrame:
    """Every point that is not valid, once, with its ``reason``."""
    reasons = {
        "unknown_side": f"{HAS_SIDE} IS NOT TRUE",
        "no_price": "price IS NULL",
        "price_not_positive": "price <= 0",
        "no_quantity": "quantity IS NULL",
        "negative_quantity": "quantity < 0",
    }
    return distinct_invalid_rows(points, reasons)


def filter_by_side(points: DataFrame, side: str) -> DataFrame:
    """The points of one side."""
    return points.where(f"side = {literal(side)}")


def sum_quantity_by_key(points: DataFrame, *key: str) -> DataFrame:
    """The total ``quantity`` of the valid points per key."""
    totals = valid_points(points, *key, "quantity").groupBy(*key)
    return totals.agg(*agg_columns(quantity="sum(quantity)"))


def aggregate_demand_and_supply(points: DataFrame) -> DataFrame:
    """Per market and price, total demand ``qd`` and supply ``qs``; null for a side not listed."""
    valid = valid_points(points, "market_id", "price", "side", "quantity")
    return valid.groupBy("market_id", "price").agg(
        *agg_columns(**SIDE_SUMS, n_points="count(*)")
    )


def build_market_schedule(points: DataFrame) -> DataFrame:
    """Each market's total demand and supply by price, with the number of buyers and sellers."""
    head_counts = {
        "n_buyers": f"count(*) {DEMAND_FILTER}",
        "n_sellers": f"count(*) {SUPPLY_FILTER}",
    }
    by_price = sum_quantity_by_key(points, *PARTICIPANT_KEY, "price").groupBy(
        "market_id", "price"
    )
    return by_price.agg(*agg_columns(**SIDE_SUMS, **head_counts))


def pair_adjacent_prices(
    schedule: DataFrame, group: Sequence[str], *, sliced: bool | None = None
) -> DataFrame:
    """One row per two neighbouring prices of a group, with the quantity at each."""
    lower = ordered.previous("struct(price, quantity)")
    steps = ordered.with_running_aggregates(
        schedule, group, ["price"], sliced=sliced, low=lower
    )
    return steps.where("low IS NOT NULL").selectExpr(
        *group,
        *alias_exprs(price_low="low.price", price_high="price"),
        *alias_exprs(quantity_low="low.quantity", quantity_high="quantity"),
    )


def check_monotonicity(points: DataFrame) -> DataFrame:
    """Whether each buyer takes less, and each seller offers more, as the price rises."""
    compared = ordered.with_running_aggregates(
        sum_quantity_by_key(points, *PARTICIPANT_KEY, "price"),
        _PARTICIPANT_SCHEDULE_KEY,
        ["price"],
        sliced=ordered.has_large_group(points, ["market_id", "participant_id"]),
        before=ordered.previous("quantity"),
    )
    is_vertical = near("quantity", "before")
    is_lawful = "IF(side = 'demand', quantity < before, quantity > before)"
    verdicts = {
        "single_price": "n_obeying + n_breaking + n_vertical = 0",
        "breaks": "n_breaking > 0",
        "vertical": "n_obeying = 0",
    }
    counted = compared.groupBy(*PARTICIPANT_KEY).agg(
        *agg_columns(
            n_obeying=f"count_if(NOT {is_vertical} AND {is_lawful})",
            n_breaking=f"count_if(NOT {is_vertical} AND NOT {is_lawful})",
            n_vertical=f"count_if({is_vertical})",
        )
    )
    return counted.selectExpr(
        "*", *alias_exprs(verdict=first_matching_label(verdicts, otherwise="obeys"))
    )


def mixed_grid_schedule(points: DataFrame) -> DataFrame:
    """Market schedules for participants who list different prices.

    Between listed prices a buyer takes the quantity of the next higher one and a seller offers that
    of the next lower one. Looking every participant up at every price would be quadratic. Instead
    each point contributes how much it changes its owner's quantity, and running sums of the changes
    give the totals: upwards for supply, downwards for demand. The sums are taken in whole-number
    digits, so that a huge quantity leaves no trace at the prices where it does not count.
    """
    schedules = materialize(sum_quantity_by_key(points, *PARTICIPANT_KEY, "price"))
    digits = FixedPointDigits(
        schedules.selectExpr("coalesce(max(quantity), 0D)").first()[0]
    )
    own = ordered.with_running_aggregates(
        schedules.selectExpr("*", "IF(side = 'demand', -price, price) AS eagerness"),
        _PARTICIPANT_SCHEDULE_KEY,
        ["eagerness"],
        sliced=ordered.has_large_group(schedules, PARTICIPANT_KEY),
        before=ordered.previous("quantity"),
    )
    steps = list(
        zip(digits.of("quantity"), digits.of("coalesce(before, 0)"), strict=True)
    )
    sides = {
        "qd": (DEMAND_FILTER, ordered.sum_after),
        "qs": (SUPPLY_FILTER, ordered.sum_before),
    }
    changes, running, totals = {}, {}, {}
    for total, (on_side, of_other_prices) in sides.items():
        names = [f"{total}_{place}" for place in range(len(digits))]
        for name, (now, before) in zip(names, steps, strict=True):
            changes[name] = f"coalesce(sum({now} - {before}) {on_side}, 0)"
            running[f"{name}_others"] = of_other_prices(name)
        totals[total] = digits.value([f"{name} + {name}_others" for name in names])
    by_price = own.groupBy("market_id", "price").agg(*agg_columns(**changes))
    return (
        ordered.with_running_aggregates(by_price, ["market_id"], ["price"], **running)
        .selectExpr("market_id", "price", *alias_exprs(**totals))
        .selectExpr(
            "market_id",
            "price",
            *alias_exprs(**{total: snap_to_zero(total) for total in totals}),
        )
    )


def fitted_lines(points: DataFrame) -> DataFrame:
    """The least-squares line of total quantity on price for each market side, and its fit."""
    is_flat = near("max(quantity)", "min(quantity)")
    fits = (
        sum_quantity_by_key(points, "market_id", "side", "price")
        .groupBy("market_id", "side")
        .agg(
            *agg_columns(
                n_prices="count(*)",
                intercept=f"IF({is_flat}, avg(quantity), regr_intercept(quantity, price))",
                slope=f"IF({is_flat}, 0D, regr_slope(quantity, price))",
                r_squared=f"IF({is_flat}, NULL, regr_r2(quantity, price))",
            )
        )
    )
    cleaned = {name: snap_to_zero(name) for name in ("intercept", "slope", "r_squared")}
    return fits.where("n_prices > 1").selectExpr(
        "market_id", "side", "n_prices", *alias_exprs(**cleaned)
    )
