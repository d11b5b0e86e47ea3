"""Linear supply and demand curves.

A curve is given in direct form, ``quantity = intercept + slope * price``, or in inverse form, with
price as a function of quantity. Only direct curves can be summed, so every job converts to that
form first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import (
    is_above,
    is_below,
    near,
    safe_divide,
    snap_to_zero,
)
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
)
from chalkline.markets.schedules import HAS_SIDE, DEMAND_FILTER, SUPPLY_FILTER
from chalkline.operators import ordered
from chalkline.operators.joins import join_hot_salted, join_salted
from chalkline.operators.rows import distinct_invalid_rows

MIN_TRADE_QUANTITY = 1e-6

_HAS_FORM = "curve_form IN ('direct', 'inverse')"
_HAS_COEFFICIENTS = "intercept IS NOT NULL AND slope IS NOT NULL"

# Expressions that convert coefficients between direct and inverse form.
_INVERTED_COEFFICIENTS = {
    "intercept": "0 - try_divide(intercept, slope)",
    "slope": "try_divide(1D, slope)",
}


def with_direct_and_inverse_forms(curves: DataFrame) -> DataFrame:
    """Return each curve's shape and its direct and inverse coefficients, where defined."""
    is_valid = f"{_HAS_FORM} AND {_HAS_COEFFICIENTS}"
    shape_conditions = {
        "invalid": f"({is_valid}) IS NOT TRUE",
        "vertical": "slope = 0 AND curve_form = 'direct'",
        "horizontal": "slope = 0",
    }
    coefficients = {
        f"{form}_{name}": f"IF({is_valid}, {value}, NULL)"
        for form in ("direct", "inverse")
        for name, value in _coefficients_in_form(form).items()
    }
    shape = first_matching_label(shape_conditions, otherwise="sloped")
    return curves.selectExpr(
        "curve_id", *alias_exprs(curve_shape=shape, **coefficients)
    )


def get_valid_curves(curves: DataFrame) -> DataFrame:
    """Return the curves that define a quantity at every price, converted to direct form."""
    has_direct_form = "curve_form = 'direct' OR (curve_form = 'inverse' AND slope != 0)"
    valid_curves = curves.where(
        f"{HAS_SIDE} AND {_HAS_COEFFICIENTS} AND ({has_direct_form})"
    )
    return valid_curves.selectExpr(
        "curve_id",
        "market_id",
        "segment",
        "side",
        *alias_exprs(**_coefficients_in_form("direct")),
    )


def unusable_curves(curves: DataFrame) -> DataFrame:
    """Return the curves that fail validation, each with its rejection ``reason``."""
    reasons = {
        "unknown_side": f"{HAS_SIDE} IS NOT TRUE",
        "unknown_form": f"({_HAS_FORM}) IS NOT TRUE",
        "missing_coefficient": f"NOT ({_HAS_COEFFICIENTS})",
        "horizontal": "curve_form = 'inverse' AND slope = 0",
    }
    return distinct_invalid_rows(curves, reasons)


def market_curves(curves: DataFrame) -> DataFrame:
    """Sum participant curves by market and side, without clipping negative quantities."""
    sums = {name: snap_to_zero(f"sum({name})") for name in ("intercept", "slope")}
    grouped = get_valid_curves(curves).groupBy("market_id", "side")
    return grouped.agg(*agg_columns(**sums, n_curves="count(*)"))


def evaluate_curves(curves: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each valid curve's quantity at every positive price listed in its market."""
    prices = points.where("price > 0").selectExpr("market_id", "price").distinct()
    curve_prices = join_hot_salted(
        get_valid_curves(curves),
        prices,
        ["market_id"],
        spread_by="curve_id",
        fans_out=True,
    )
    quantity = snap_to_zero("intercept + slope * price")
    return curve_prices.selectExpr(
        "curve_id", "price", "market_id", "side", *alias_exprs(quantity=quantity)
    )


def equilibria(curves: DataFrame) -> DataFrame:
    """Find where each market's aggregate curves intersect, even at a negative price or quantity."""
    kind_conditions = {
        "one_sided": "demand_slope IS NULL OR supply_slope IS NULL",
        "parallel": near("supply_slope", "demand_slope"),
    }
    price, quantity = _intersection_sql("demand_intercept", "demand_slope")
    return _aggregate_coefficients(curves).selectExpr(
        "market_id",
        *alias_exprs(
            eq_kind=first_matching_label(kind_conditions, "solved"),
            eq_price=price,
            eq_quantity=quantity,
        ),
    )


def compute_scaled_residual_effect(
    curves: DataFrame, known_segment: str, factor: float
) -> DataFrame:
    """Compare equilibria before and after scaling demand outside ``known_segment`` by ``factor``."""
    is_residual = (
        f"side = 'demand' AND segment IS DISTINCT FROM {literal(known_segment)}"
    )
    residual_sums = {
        f"residual_{name}": snap_to_zero(f"sum(IF({is_residual}, {name}, 0D))")
        for name in ("intercept", "slope")
    }
    growth_rate = literal(float(factor - 1))
    old_price, old_quantity = _intersection_sql("demand_intercept", "demand_slope")
    new_price, new_quantity = _intersection_sql(
        f"demand_intercept + {growth_rate} * residual_intercept",
        f"demand_slope + {growth_rate} * residual_slope",
    )
    return (
        _aggregate_coefficients(curves, **residual_sums)
        .where("demand_slope IS NOT NULL AND supply_slope IS NOT NULL")
        .selectExpr(
            "market_id",
            *residual_sums,
            *alias_exprs(old_price=old_price, old_quantity=old_quantity),
            *alias_exprs(new_price=new_price, new_quantity=new_quantity),
        )
    )


def compute_elasticity_ranges(curves: DataFrame) -> DataFrame:
    """Find the unit-elastic price of downward-sloping demand and classify the equilibrium by it.

    Elasticity is 1, and revenue is highest, at half the choke price (where demand reaches zero).
    """
    range_conditions = {
        "unit": near("eq_price", "unit_price"),
        "elastic": "eq_price > unit_price",
        "inelastic": "eq_price < unit_price",
    }
    is_on_curve = f"eq_price > 0 AND {is_below('eq_price', 'choke_price')}"
    choke_price = "try_divide(-demand_intercept, demand_slope)"
    return (
        _aggregate_coefficients(curves)
        .where(
            f"{is_above('demand_intercept', '0')} AND {is_below('demand_slope', '0')}"
        )
        .selectExpr(
            "market_id",
            *alias_exprs(
                choke_price=choke_price,
                unit_price=f"{choke_price} / 2",
                max_revenue=f"{choke_price} / 2 * demand_intercept / 2",
                eq_price=_intersection_sql("demand_intercept", "demand_slope")[0],
            ),
        )
        .selectExpr(
            "*",
            *alias_exprs(
                eq_range=f"IF({is_on_curve}, {first_matching_label(range_conditions)}, NULL)"
            ),
        )
    )


def find_nonnegative_equilibria(curves: DataFrame) -> DataFrame:
    """Find each market's equilibrium with negative participant quantities clipped to zero.

    Upward-sloping demand and downward-sloping supply curves are excluded so that excess supply is
    non-decreasing in price.
    """
    eligible_curves = get_valid_curves(curves).where(
        "IF(side = 'demand', slope <= 0, slope >= 0)"
    )
    quantities = join_salted(
        eligible_curves,
        _find_clipped_clearing_prices(eligible_curves),
        ["market_id"],
        spread_by="curve_id",
        how="left",
    ).selectExpr("*", "intercept + slope * eq_price AS quantity")

    total_demand = f"sum(IF(quantity < 0, 0, quantity)) {DEMAND_FILTER}"
    n_traders = f"sum(CAST(quantity > {MIN_TRADE_QUANTITY} AS INT))"
    markets = quantities.groupBy("market_id").agg(
        *agg_columns(
            eq_price="max(eq_price)",
            eq_quantity=f"IF({total_demand} < {MIN_TRADE_QUANTITY}, 0D, {total_demand})",
            n_buyers=f"{n_traders} {DEMAND_FILTER}",
            n_sellers=f"{n_traders} {SUPPLY_FILTER}",
            has_both_sides="max(side = 'demand') AND max(side = 'supply')",
        )
    )
    return markets.where("has_both_sides").drop("has_both_sides")


def _find_clipped_clearing_prices(curves: DataFrame) -> DataFrame:
    """Find each market's clearing price with quantities clipped at zero.

    Excess supply is piecewise linear, with a kink wherever a seller enters or a buyer leaves.
    Running sums over the kinks give the line segment starting at each one. The clearing price lies
    on the first segment that reaches zero before the next kink.
    """
    infinity = "double('infinity')"
    kink = f"""CASE
        WHEN slope != 0 THEN greatest(0D, 0 - intercept / slope)
        WHEN (side = 'demand') = (intercept > 0) THEN {infinity}
        ELSE 0D END"""
    # Emit an extra all-zero row per curve so that every market has a kink at price 0.
    deltas = curves.selectExpr(
        "market_id",
        "side",
        f"stack(2, {kink}, intercept, slope, 0D, 0D, 0D) AS (kink, intercept, slope)",
    )
    sums = {name: f"coalesce({total}, 0D)" for name, total in _side_sums().items()}
    line_segments = ordered.with_running_aggregates(
        deltas.groupBy("market_id", "kink").agg(*agg_columns(**sums)),
        ["market_id"],
        ["kink"],
        entered_intercept=ordered.sum_before("supply_intercept"),
        entered_slope=ordered.sum_before("supply_slope"),
        staying_intercept=ordered.sum_after("demand_intercept"),
        staying_slope=ordered.sum_after("demand_slope"),
        next_kink=ordered.following("kink"),
    ).selectExpr(
        "market_id",
        "kink",
        *alias_exprs(
            next_kink=f"coalesce(next_kink, {infinity})",
            level="entered_intercept + supply_intercept - staying_intercept",
            rise="entered_slope + supply_slope - staying_slope",
        ),
    )
    root = "try_divide(-level, rise)"
    price = f"""CASE
        WHEN NOT {is_below('level + rise * kink', '0')} THEN kink
        WHEN {root} <= next_kink THEN {root} END"""
    reachable_segments = line_segments.where(f"kink < {infinity}")
    return reachable_segments.groupBy("market_id").agg(
        *agg_columns(eq_price=f"min({price})")
    )


def _coefficients_in_form(form: str) -> dict[str, str]:
    return {
        name: f"IF(curve_form = '{form}', {name}, {inverted})"
        for name, inverted in _INVERTED_COEFFICIENTS.items()
    }


def _side_sums() -> dict[str, str]:
    return {
        f"{side}_{name}": f"sum({name}) {side_filter}"
        for side, side_filter in (("demand", DEMAND_FILTER), ("supply", SUPPLY_FILTER))
        for name in ("intercept", "slope")
    }


def _aggregate_coefficients(curves: DataFrame, **extra_aggs: str) -> DataFrame:
    return (
        get_valid_curves(curves)
        .groupBy("market_id")
        .agg(*agg_columns(**_side_sums(), **extra_aggs))
    )


def _intersection_sql(demand_intercept: str, demand_slope: str) -> tuple[str, str]:
    """Return SQL for the price and quantity where a demand curve intersects market supply."""
    price = safe_divide(
        f"({demand_intercept}) - supply_intercept", f"supply_slope - ({demand_slope})"
    )
    return snap_to_zero(price), snap_to_zero(
        f"supply_intercept + supply_slope * {price}"
    )
