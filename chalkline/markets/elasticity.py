"""Elasticity calculations for schedules and announced price changes, using the midpoint method."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import (
    is_above,
    is_below,
    midpoint_change,
    near,
    snap_to_zero,
)
from chalkline.functions.sql import first_matching_label, agg_columns, alias_exprs
from chalkline.markets.clearing import find_equilibria
from chalkline.markets.schedules import (
    aggregate_demand_and_supply,
    filter_by_side,
    pair_adjacent_prices,
    sum_quantity_by_key,
    valid_points,
)
from chalkline.operators import ordered
from chalkline.operators.joins import join_salted
from chalkline.sources.workspace import materialize

SEGMENT_KEY = ("market_id", "segment")

_SIZE_CLASSES = {
    "unit": near("elasticity", "1"),
    "elastic": "elasticity > 1",
    "inelastic": "elasticity < 1",
}


def arc_elasticity(dependent: str, independent: str) -> str:
    """Return SQL for the signed arc elasticity from two measures' ``_low``/``_high`` columns."""
    changes = [
        midpoint_change(f"{name}_low", f"{name}_high")
        for name in (dependent, independent)
    ]
    return f"try_divide({changes[0]}, {changes[1]})"


def get_segment_demand(points: DataFrame) -> DataFrame:
    """Return the demand points, filling null segments with ``unknown``."""
    demand = filter_by_side(points, "demand")
    return demand.selectExpr(
        "* EXCEPT (segment)", "coalesce(segment, 'unknown') AS segment"
    )


def get_market_steps(points: DataFrame, side: str) -> DataFrame:
    """Return the steps (adjacent price pairs) of each market's total demand or supply."""
    return pair_adjacent_prices(
        sum_quantity_by_key(filter_by_side(points, side), "market_id", "price"),
        ["market_id"],
    )


def compute_demand_elasticity(points: DataFrame) -> DataFrame:
    """Compute and classify the absolute price elasticity of demand per market and price step."""
    return _with_demand_elasticity(get_market_steps(points, "demand"))


def classify_equilibrium_elasticity(points: DataFrame) -> DataFrame:
    """Return the ``elasticity_class`` of the last demand step starting at or below equilibrium.

    Markets with no equilibrium or only one demand price are omitted. The points are read and
    aggregated once, then reused for both the steps and the equilibrium.
    """
    schedule = materialize(aggregate_demand_and_supply(points))
    market_key = ["market_id"]
    sliced = ordered.has_large_group(schedule, market_key)
    demand = schedule.where("qd IS NOT NULL").selectExpr(
        *market_key, "price", "qd AS quantity"
    )
    steps = _with_demand_elasticity(
        pair_adjacent_prices(demand, market_key, sliced=sliced)
    )
    return (
        join_salted(
            steps,
            find_equilibria(schedule, sliced=sliced),
            market_key,
            spread_by="price_low",
        )
        .where(f"NOT {is_above('price_low', 'eq_price')}")
        .groupBy(*market_key)
        .agg(*agg_columns(elasticity_class="max_by(elasticity_class, price_low)"))
    )


def compute_buyer_group_elasticity(points: DataFrame) -> DataFrame:
    """Compute demand elasticity for each segment and each income bracket of a market.

    Works like ``compute_demand_elasticity``, using each group's own prices. ``group_kind``
    identifies the grouping: segment rows have ``income`` 0, bracket rows have ``segment`` ``all``.
    """
    group_cols = ["market_id", "group_kind", "segment", "income"]
    stack_expr = """stack(2,
        'segment', segment, 0D, 'income', 'all', income
    ) AS (group_kind, segment, income)"""
    schedules = (
        valid_points(
            get_segment_demand(points), *SEGMENT_KEY, "income", "price", "quantity"
        )
        .selectExpr("market_id", "price", "quantity", stack_expr)
        .where("group_kind = 'segment' OR income > 0")
        .groupBy(*group_cols, "price")
        .agg(*agg_columns(quantity="sum(quantity)"))
    )
    return _with_demand_elasticity(pair_adjacent_prices(schedules, group_cols))


def compute_supply_elasticity(points: DataFrame) -> DataFrame:
    """Compute and classify the signed price elasticity of supply per market and price step."""
    elasticity = snap_to_zero(arc_elasticity("quantity", "price"))
    classes = {
        "vertical": "elasticity = 0",
        "backward": "elasticity < 0",
        **_SIZE_CLASSES,
    }
    steps = get_market_steps(points, "supply").selectExpr(
        "*", *alias_exprs(elasticity=elasticity)
    )
    return steps.selectExpr(
        "*", *alias_exprs(elasticity_class=first_matching_label(classes))
    )


def compute_income_elasticity(points: DataFrame) -> DataFrame:
    """Compute the elasticity of per-buyer demand between adjacent incomes, per market and price."""
    bracket_key = ("market_id", "price", "income")
    demand_per_buyer = (
        sum_quantity_by_key(
            filter_by_side(points, "demand").where("income > 0"),
            *bracket_key,
            "participant_id",
        )
        .groupBy(*bracket_key)
        .agg(*agg_columns(demand="avg(quantity)"))
    )
    previous_bracket = ordered.previous("struct(income, demand)")
    good_kinds = {
        "normal": "elasticity > 0",
        "inferior": "elasticity < 0",
        "neutral": "elasticity = 0",
    }
    return (
        ordered.with_running_aggregates(
            demand_per_buyer, ["market_id", "price"], ["income"], low=previous_bracket
        )
        .where("low IS NOT NULL")
        .selectExpr(
            "market_id",
            "price",
            *alias_exprs(income_low="low.income", income_high="income"),
            *alias_exprs(demand_low="low.demand", demand_high="demand"),
        )
        .selectExpr(
            "* EXCEPT (demand_low, demand_high)",
            *alias_exprs(elasticity=snap_to_zero(arc_elasticity("demand", "income"))),
        )
        .selectExpr(
            "*",
            *alias_exprs(
                good_kind=first_matching_label(good_kinds),
                share_falls=is_below("elasticity", "1"),
            ),
        )
    )


def compute_segment_sensitivity(points: DataFrame) -> DataFrame:
    """Summarize price elasticity by segment, measured over each buyer's full price range."""
    buyer_elasticities = (
        sum_quantity_by_key(
            get_segment_demand(points), *SEGMENT_KEY, "participant_id", "price"
        )
        .groupBy(*SEGMENT_KEY, "participant_id")
        .agg(
            *agg_columns(
                price_low="min(price)",
                price_high="max(price)",
                quantity_low="min_by(quantity, price)",
                quantity_high="max_by(quantity, price)",
            )
        )
        .where("price_low < price_high AND quantity_low + quantity_high > 0")
        .selectExpr(
            *SEGMENT_KEY, f"abs({arc_elasticity('quantity', 'price')}) AS elasticity"
        )
    )

    def count_buyers_if(condition: str) -> str:
        return f"sum(IF({condition}, n_rows, 0))"

    return (
        ordered.distribution(buyer_elasticities, SEGMENT_KEY, "elasticity")
        .groupBy(*SEGMENT_KEY)
        .agg(
            *agg_columns(
                n_buyers="sum(n_rows)",
                n_fixed_quantity=count_buyers_if(near("elasticity", "0")),
                n_fixed_spending=count_buyers_if(near("elasticity", "1")),
                n_elastic=count_buyers_if(is_above("elasticity", "1")),
                median_elasticity=ordered.quantile("elasticity", 0.5),
            )
        )
    )


def project_quantity_changes(price_changes: DataFrame) -> DataFrame:
    """Project each price change's effect on quantity and compute its implied elasticity.

    The implied elasticity is derived from the reported quantity change. Analysts enter demand
    elasticities with either sign, so only their absolute value is used.
    """
    both_positive = "old_price > 0 AND new_price > 0"
    change_expr = (
        f"IF({both_positive}, {midpoint_change('old_price', 'new_price')}, NULL)"
    )
    advice_rules = {
        "hold": near("implied_elasticity", "1"),
        "raise": "implied_elasticity < 1",
        "lower": "implied_elasticity > 1",
    }
    return (
        price_changes.selectExpr("*", *alias_exprs(price_change=change_expr))
        .selectExpr(
            "change_id",
            "price_change",
            *alias_exprs(
                short_run_change="0 - abs(short_run_elasticity) * price_change",
                long_run_change="0 - abs(long_run_elasticity) * price_change",
                implied_elasticity="abs(try_divide(reported_change, price_change))",
            ),
        )
        .selectExpr("*", *alias_exprs(advice=first_matching_label(advice_rules)))
    )


def _with_demand_elasticity(steps: DataFrame) -> DataFrame:
    elasticity = snap_to_zero(f"abs({arc_elasticity('quantity', 'price')})")
    classes = {"perfectly_inelastic": "elasticity = 0", **_SIZE_CLASSES}
    with_elasticity = steps.selectExpr("*", *alias_exprs(elasticity=elasticity))
    return with_elasticity.selectExpr(
        "*", *alias_exprs(elasticity_class=first_matching_label(classes))
    )
