"""Surplus, shortage and equilibrium on market schedules.

A schedule here has a ``price``, total demand ``qd`` and total supply ``qs``. Only the prices that
both sides list form its grid; between them quantities are interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import interpolate, snap_to_zero
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
)
from chalkline.markets.schedules import (
    IS_VALID_POINT,
    PARTICIPANT_KEY,
    SIDE_SUMS,
    valid_points,
)
from chalkline.operators import ordered
from chalkline.operators.joins import join_hot_salted
from chalkline.operators.rows import union_by_name
from chalkline.sources.workspace import materialize

_GAP = snap_to_zero("qs - qd")
_BALANCE = first_matching_label(
    {"surplus": "gap > 0", "shortage": "gap < 0", "equilibrium": "gap = 0"},
    otherwise="unknown",
)
_GRID_POINT = "IF(gap IS NULL, NULL, struct(price, qd, qs, gap))"


def classify_imbalance(schedule: DataFrame) -> DataFrame:
    """Each grid price as a surplus, shortage or equilibrium, and which way that pushes price."""
    grid = _with_gap(schedule, ["market_id"]).where("gap IS NOT NULL")
    return grid.selectExpr(
        "*", *alias_exprs(balance=_BALANCE, price_pressure="-CAST(sign(gap) AS INT)")
    )


def find_equilibria(
    schedule: DataFrame,
    group: Sequence[str] = ("market_id",),
    *,
    sliced: bool | None = None,
) -> DataFrame:
    """For every group, the lowest price at which supply meets demand and the quantity there.

    ``eq_kind`` is ``exact`` on a grid price, ``interpolated`` between two, and else ``none``.
    """
    return _find_crossings(schedule, group, sliced).select(
        *group, "eq_kind", "eq_price", "eq_quantity"
    )


def build_settlement_ledger(points: DataFrame) -> DataFrame:
    """What each buyer pays and each seller receives in every market that clears.

    Everyone's quantity is read off their own points just as the market's is read off its grid, so
    each side adds up to the equilibrium quantity. ``budget_share`` is a buyer's payment over the
    highest income that they stated.
    """
    valid = materialize(
        valid_points(points, *PARTICIPANT_KEY, "income", "price", "quantity")
    )
    schedule = valid.groupBy("market_id", "price").agg(*agg_columns(**SIDE_SUMS))
    cleared = _find_crossings(schedule, ["market_id"], None).where(
        "eq_price IS NOT NULL"
    )
    at_low, at_high = (
        f"sum(IF(price = price_{end}, quantity, 0))" for end in ("low", "high")
    )
    traded = interpolate(at_low, at_high, "max(along)")
    return (
        join_hot_salted(valid, cleared, ["market_id"], spread_by="point_id")
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            *agg_columns(
                eq_price="max(eq_price)", quantity=traded, income="max(income)"
            )
        )
        .selectExpr("*", "eq_price * quantity AS amount")
        .selectExpr(
            "* EXCEPT (income)",
            "IF(side = 'demand' AND income > 0, amount / income, NULL) AS budget_share",
        )
    )


def clearing_report(schedule: DataFrame, invalid: DataFrame) -> DataFrame:
    """Every market's equilibrium and revenue with its counts of valid and invalid points."""
    sliced = ordered.has_large_group(schedule, ["market_id"])
    counts = (
        union_by_name([schedule, invalid.selectExpr("market_id", "reason")])
        .groupBy("market_id")
        .agg(
            *agg_columns(
                n_valid="coalesce(sum(n_points), 0)", n_rejected="count(reason)"
            )
        )
    )
    return counts.join(
        find_equilibria(schedule, sliced=sliced), "market_id", "left"
    ).selectExpr(
        "market_id",
        "coalesce(eq_kind, 'none') AS eq_kind",
        "eq_price",
        "eq_quantity",
        "eq_price * eq_quantity AS revenue",
        "n_valid",
        "n_rejected",
    )


def compute_entry_effect(points: DataFrame, segment: str) -> DataFrame:
    """The equilibrium without and with one segment's buyers, in each market that has any."""
    is_entrant = f"side = 'demand' AND segment <=> {literal(segment)}"
    entered = (
        points.where(f"{IS_VALID_POINT} AND {is_entrant}")
        .groupBy("market_id")
        .agg(*agg_columns(n_entrants="count(DISTINCT participant_id)"))
    )
    old_demand = "sum(quantity) FILTER (WHERE side = 'demand' AND NOT is_entrant)"
    columns = (
        "market_id",
        "price",
        "side",
        "quantity",
        *alias_exprs(is_entrant=is_entrant),
    )
    schedules = (
        valid_points(points, *columns)
        .groupBy("market_id", "price")
        .agg(*agg_columns(**SIDE_SUMS, qd_old=old_demand))
        .selectExpr(
            "market_id",
            "price",
            "qs",
            "stack(2, false, qd_old, true, qd) AS (is_new, qd)",
        )
    )
    compared = (
        find_equilibria(schedules, ["market_id", "is_new"])
        .groupBy("market_id")
        .agg(
            *agg_columns(
                old_price="max(eq_price) FILTER (WHERE NOT is_new)",
                old_quantity="max(eq_quantity) FILTER (WHERE NOT is_new)",
                new_price="max(eq_price) FILTER (WHERE is_new)",
                new_quantity="max(eq_quantity) FILTER (WHERE is_new)",
            )
        )
    )
    return entered.join(compared, "market_id")


def interpolate_imbalance(schedule: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Demand, supply and their balance at each announced price; unknown outside the grid.

    The announcements are sorted in among the grid prices and take their neighbours from there, so
    they are never paired with every price of their market.
    """
    grid = _with_gap(schedule, ["market_id"]).where("gap IS NOT NULL")
    announced = price_changes.selectExpr("change_id", "market_id", "new_price AS price")
    placed = ordered.with_running_aggregates(
        union_by_name([grid, announced]),
        ["market_id"],
        ["price", "change_id"],
        low=ordered.previous(_GRID_POINT),
        high=ordered.following(_GRID_POINT),
    )

    def at_price(column: str) -> str:
        along = "try_divide(price - low.price, high.price - low.price)"
        between = interpolate(f"low.{column}", f"high.{column}", along)
        return f"IF(price = low.price, low.{column}, {between})"

    return (
        placed.where("change_id IS NOT NULL")
        .selectExpr(
            "change_id", "market_id", *alias_exprs(qd=at_price("qd"), qs=at_price("qs"))
        )
        .selectExpr("*", *alias_exprs(gap=_GAP))
        .selectExpr("* EXCEPT (gap)", *alias_exprs(balance=_BALANCE))
    )


def _find_crossings(
    schedule: DataFrame, group: Sequence[str], sliced: bool | None
) -> DataFrame:
    """``equilibria`` with how far ``along`` each lies from ``price_low`` to ``price_high``."""
    steps = ordered.with_running_aggregates(
        _with_gap(schedule, group),
        group,
        ["price"],
        sliced=sliced,
        low=ordered.previous(_GRID_POINT),
    )
    crosses = "FILTER (WHERE gap = 0 OR sign(gap) * sign(low.gap) < 0)"
    along = "try_divide(low.gap, low.gap - gap)"

    def at_crossing(column: str) -> str:
        between = interpolate(f"low.{column}", column, along)
        return f"min_by(IF(gap = 0, {column}, {between}), price) {crosses}"

    is_exact = f"min_by(gap = 0, price) {crosses}"
    return steps.groupBy(*group).agg(
        *agg_columns(
            eq_kind=first_matching_label(
                {"exact": is_exact, "interpolated": f"NOT {is_exact}"}, "none"
            ),
            eq_price=at_crossing("price"),
            eq_quantity=at_crossing("qd"),
            price_low=f"min(IF(gap = 0, price, low.price)) {crosses}",
            price_high=f"min(price) {crosses}",
            along=f"min_by(IF(gap = 0, 0, {along}), price) {crosses}",
        )
    )


def _with_gap(schedule: DataFrame, group: Sequence[str]) -> DataFrame:
    return schedule.selectExpr(*group, "price", "qd", "qs", *alias_exprs(gap=_GAP))
