"""Changes, curve shifts and elasticities derived from monthly price and quantity reports.

Reports are first deduplicated to one per market and month. This bounds each market's window
partition by the number of months, regardless of how many reports it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import midpoint_change, relative_change
from chalkline.functions.sql import (
    array,
    first_matching_label,
    literal,
    alias_exprs,
    struct,
)
from chalkline.operators.joins import find_hot_keys, join_hot_salted
from chalkline.operators.rows import first_per_key
from chalkline.sources.workspace import materialize

MARKET_MONTH_KEY = ("market_id", "period_no")
IS_VALID_REPORT = "price > 0 AND quantity >= 0"
INVALID_REPORT_REASONS = {
    "no_price": "price IS NULL",
    "price_not_positive": "price <= 0",
    "no_quantity": "quantity IS NULL",
    "negative_quantity": "quantity < 0",
}

PRICE_CHANGE = midpoint_change("before.price", "price")
QUANTITY_CHANGE = midpoint_change("before.quantity", "quantity")

_MARKET_WINDOW = "PARTITION BY market_id ORDER BY period_no"


def get_valid_months(reports: DataFrame) -> DataFrame:
    """Return the latest report per market and month, dropping months where it is invalid."""
    latest_reports = first_per_key(
        reports, MARKET_MONTH_KEY, ["reported_at DESC", "report_id DESC"]
    )
    return latest_reports.where(IS_VALID_REPORT).selectExpr(
        *MARKET_MONTH_KEY, "price", "quantity"
    )


def with_previous_valid_month(reports: DataFrame) -> DataFrame:
    """Add the previous valid month to each valid month as ``before``, dropping rows with none."""
    lag_expr = f"lag(struct(period_no, price, quantity)) OVER ({_MARKET_WINDOW})"
    return (
        get_valid_months(reports)
        .selectExpr("*", *alias_exprs(before=lag_expr))
        .where("before IS NOT NULL")
    )


def pair_consecutive_months(reports: DataFrame) -> DataFrame:
    """Pair valid months that are one calendar month apart, with the earlier one as ``before``."""
    return with_previous_valid_month(reports).where("before.period_no = period_no - 1")


def compute_percent_changes(reports: DataFrame) -> DataFrame:
    """Compute simple and midpoint changes since the previous valid month, as fractions."""
    return with_previous_valid_month(reports).selectExpr(
        *MARKET_MONTH_KEY,
        *alias_exprs(
            previous_period="before.period_no",
            price_simple=relative_change("before.price", "price"),
            price_midpoint=PRICE_CHANGE,
            quantity_simple=relative_change("before.quantity", "quantity"),
            quantity_midpoint=QUANTITY_CHANGE,
        ),
    )


def compute_move_directions(reports: DataFrame) -> DataFrame:
    """Compute the signs of the month-over-month price and quantity changes."""
    sign_exprs = {
        f"{m}_move": f"CAST(sign({m} - before.{m}) AS INT)"
        for m in ("price", "quantity")
    }
    return pair_consecutive_months(reports).selectExpr(
        *MARKET_MONTH_KEY, *alias_exprs(**sign_exprs)
    )


def infer_curve_shifts(reports: DataFrame) -> DataFrame:
    """Infer which curve shifted in each market and month.

    Demand shifts move price and quantity in the same direction, supply shifts in opposite ones.
    """
    diagnosis_rules = {
        "demand_up": "price_move = 1 AND quantity_move = 1",
        "demand_down": "price_move = -1 AND quantity_move = -1",
        "supply_down": "price_move = 1 AND quantity_move = -1",
        "supply_up": "price_move = -1 AND quantity_move = 1",
        "unchanged": "price_move = 0 AND quantity_move = 0",
    }
    return compute_move_directions(reports).selectExpr(
        "*",
        *alias_exprs(diagnosis=first_matching_label(diagnosis_rules, "undetermined")),
    )


def compute_cross_price_elasticities(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the monthly elasticity of each market's quantity to each related market's price."""
    monthly_changes = pair_consecutive_months(reports).selectExpr(
        *MARKET_MONTH_KEY,
        *alias_exprs(price_change=PRICE_CHANGE, quantity_change=QUANTITY_CHANGE),
    )
    monthly_changes = materialize(monthly_changes)
    pairs = links.where("market_id != related_market_id").drop("link_kind").distinct()
    related_price_changes = monthly_changes.selectExpr(
        "market_id AS related_market_id", "period_no", "price_change"
    )
    pair_kinds = {
        "substitutes": "elasticity > 0",
        "complements": "elasticity < 0",
        "unrelated": "elasticity = 0",
    }
    quantity_changes = join_hot_salted(
        pairs,
        monthly_changes.drop("price_change"),
        ["market_id"],
        spread_by="related_market_id",
    )
    joined = join_hot_salted(
        quantity_changes,
        related_price_changes,
        ["related_market_id", "period_no"],
        spread_by="market_id",
        hot=find_hot_keys(pairs, ["related_market_id"]),
    )
    return joined.selectExpr(
        "market_id",
        "related_market_id",
        "period_no",
        "try_divide(quantity_change, price_change) + 0 AS elasticity",
    ).selectExpr("*", *alias_exprs(pair_kind=first_matching_label(pair_kinds)))


def elasticity_by_horizon(
    reports: DataFrame,
    price_changes: DataFrame,
    horizons: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Compute elasticity at each horizon, using the month before each price change as baseline."""

    def build_changes_expr(horizon: int) -> str:
        frame = f"{_MARKET_WINDOW} RANGE BETWEEN {horizon} FOLLOWING AND {horizon} FOLLOWING"
        return struct(
            price_change=midpoint_change("price", f"max(price) OVER ({frame})"),
            quantity_change=midpoint_change(
                "quantity", f"max(quantity) OVER ({frame})"
            ),
        )

    valid_months = get_valid_months(reports).selectExpr(
        "* EXCEPT (period_no)", "CAST(period_no AS BIGINT) AS period_no"
    )
    outcomes = valid_months.selectExpr(
        "market_id",
        *alias_exprs(
            period_no="period_no + 1", later=array(map(build_changes_expr, horizons))
        ),
    )
    dated_changes = price_changes.where("period_no IS NOT NULL").selectExpr(
        "change_id", *MARKET_MONTH_KEY
    )
    return (
        join_hot_salted(
            dated_changes, outcomes, MARKET_MONTH_KEY, spread_by="change_id", how="left"
        )
        .selectExpr(
            "*", f"posexplode({literal(list(horizons))}) AS (place, horizon_months)"
        )
        .selectExpr(
            "change_id",
            "horizon_months",
            "later[place].price_change AS price_change",
            "later[place].quantity_change AS quantity_change",
        )
        .selectExpr("*", "abs(try_divide(quantity_change, price_change)) AS elasticity")
    )
