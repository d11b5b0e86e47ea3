"""Total revenue along demand schedules and revenue-maximizing prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import TOLERANCE
from chalkline.functions.sql import first_matching_label, agg_columns, alias_exprs
from chalkline.markets.elasticity import (
    SEGMENT_KEY,
    get_market_steps,
    get_segment_demand,
)
from chalkline.markets.schedules import sum_quantity_by_key
from chalkline.operators.joins import join_salted
from chalkline.sources.workspace import materialize

_MAX_REVENUE_FILTER = f"FILTER (WHERE highest - revenue <= {TOLERANCE} * highest)"


def compute_revenue_response(points: DataFrame) -> DataFrame:
    """Compute the revenue change on each market demand step and recommend a price direction."""
    change_expr = "revenue_high - revenue_low"
    within_tolerance = (
        f"abs({change_expr}) <= {TOLERANCE} * greatest(revenue_low, revenue_high)"
    )
    advice_rules = {"raise": "revenue_change > 0", "lower": "revenue_change < 0"}
    return (
        get_market_steps(points, "demand")
        .selectExpr(
            "market_id",
            "price_low",
            "price_high",
            "price_low * quantity_low AS revenue_low",
            "price_high * quantity_high AS revenue_high",
        )
        .selectExpr(
            "*",
            *alias_exprs(revenue_change=f"IF({within_tolerance}, 0D, {change_expr})"),
        )
        .selectExpr(
            "*",
            *alias_exprs(advice=first_matching_label(advice_rules, otherwise="hold")),
        )
    )


def find_optimal_segment_prices(points: DataFrame) -> DataFrame:
    """Compare each segment's revenue-maximizing listed price with the best market-wide price.

    Revenue ties are broken by the lowest price.
    """
    demand = sum_quantity_by_key(get_segment_demand(points), *SEGMENT_KEY, "price")
    segment_revenue = materialize(
        demand.selectExpr(*SEGMENT_KEY, "price", "price * quantity AS revenue")
    )
    market_revenue = segment_revenue.groupBy("market_id", "price").agg(
        *agg_columns(revenue="sum(revenue)")
    )
    market_prices = (
        _with_max_revenue(market_revenue, ["market_id"])
        .groupBy("market_id")
        .agg(*agg_columns(market_price=f"min(price) {_MAX_REVENUE_FILTER}"))
    )
    joined = join_salted(
        _with_max_revenue(segment_revenue, SEGMENT_KEY),
        market_prices,
        ["market_id"],
        spread_by="price",
    )
    return joined.groupBy(*SEGMENT_KEY).agg(
        *agg_columns(
            segment_price=f"min(price) {_MAX_REVENUE_FILTER}",
            segment_revenue=f"min_by(revenue, price) {_MAX_REVENUE_FILTER}",
            market_price="max(market_price)",
            revenue_at_market_price="sum(IF(price = market_price, revenue, 0D))",
        )
    )


def _with_max_revenue(revenues: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    max_revenue = revenues.groupBy(*group_cols).agg(
        *agg_columns(highest="max(revenue)")
    )
    return join_salted(revenues, max_revenue, group_cols, spread_by="price")
