"""Directional effects of news events on total buyer spending in a market.

A demand shift moves price, quantity and therefore spending in the same direction. A supply shift
moves price and quantity in opposite directions, so demand elasticity determines the net effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs, recode
from chalkline.markets import elasticity, links, shocks
from chalkline.markets.observations import MARKET_MONTH_KEY
from chalkline.operators.rows import union_by_name

# Direction of the spending change when supply increases, by demand elasticity class at equilibrium.
SPENDING_RESPONSE = {
    "elastic": 1,
    "unit": None,
    "inelastic": -1,
    "perfectly_inelastic": -1,
}


def predict_spending_effects(
    events: DataFrame, market_links: DataFrame, points: DataFrame
) -> DataFrame:
    """Predict the ``spending_effect`` for each market and month with a curve shift.

    Shifts come from the market's own events and from price moves in related markets. The effect is
    ``up``, ``down``, ``ambiguous``, or ``none`` if only supply shifts and demand is unit elastic.
    If ``elasticity_class`` is null, the effect of a supply shift is ambiguous.
    """
    shift_bounds = {
        f"{agg_fn}_{curve}": f"{agg_fn}({curve}_shift)"
        for curve in ("demand", "supply")
        for agg_fn in ("min", "max")
    }
    shifts = union_by_name(
        [
            shocks.get_dated_shifts(events),
            links.compute_induced_shifts(events, market_links),
        ]
    )
    by_month = shifts.where("coalesce(demand_shift, supply_shift) IS NOT NULL").groupBy(
        *MARKET_MONTH_KEY
    )
    signed_effects = ["min_demand", "max_demand"] + [
        f"{shift} * {recode('elasticity_class', SPENDING_RESPONSE, otherwise=default_sign)}"
        for shift in ("min_supply", "max_supply")
        for default_sign in ("-1", "1")
    ]
    net_effect = shocks.net_effect_sql(
        f"least({', '.join(signed_effects)})", f"greatest({', '.join(signed_effects)})"
    )
    # Aggregating to one row per market and month first avoids join skew from high-volume markets.
    return (
        by_month.agg(*agg_columns(**shift_bounds))
        .join(elasticity.classify_equilibrium_elasticity(points), "market_id", "left")
        .selectExpr(
            *MARKET_MONTH_KEY,
            "elasticity_class",
            *alias_exprs(spending_effect=net_effect),
        )
    )
