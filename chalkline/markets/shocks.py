"""Curve shifts caused by news events and their directional effects on the equilibrium.

Only signs are known, so opposing effects make the net effect ambiguous regardless of their counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.calendar import month_number
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    recode,
)
from chalkline.markets import observations
from chalkline.markets.observations import IS_VALID_REPORT, MARKET_MONTH_KEY
from chalkline.operators import ordered

# Shift direction of each curve (1 = right) when a driver rises. A good's own price shifts neither.
DEMAND_SHIFTS = {
    "income_normal": 1,
    "income_inferior": -1,
    "substitute_price": 1,
    "complement_price": -1,
    "taste": 1,
    "expected_price": 1,
    "expected_income": 1,
    "buyers": 1,
}
SUPPLY_SHIFTS = {"input_price": -1, "technology": 1, "expected_price": -1, "sellers": 1}
OWN_PRICE = "own_price"
DRIVERS = (*(DEMAND_SHIFTS | SUPPLY_SHIFTS), OWN_PRICE)

_DIRECTION = "IF(direction IN (1, -1), direction, NULL)"

SHIFTS = {
    "demand_shift": f"{recode('driver', DEMAND_SHIFTS)} * {_DIRECTION}",
    "supply_shift": f"{recode('driver', SUPPLY_SHIFTS)} * {_DIRECTION}",
}

# Quantity moves with both shifts. Price moves with a demand shift and against a supply shift.
_SIGNED_SHIFTS = {
    "price": "demand_shift, -supply_shift",
    "quantity": "demand_shift, supply_shift",
}


def net_effect_sql(min_sign: str, max_sign: str) -> str:
    """Return SQL that labels the net effect from the minimum and maximum effect signs (1 or -1)."""
    effect_rules = {
        "up": f"{min_sign} > 0",
        "down": f"{max_sign} < 0",
        "ambiguous": f"{min_sign} < {max_sign}",
    }
    return first_matching_label(effect_rules, otherwise="none")


def net_effect_aggregates() -> dict[str, str]:
    """Return aggregate expressions for the net effect of ``SHIFTS`` on price and quantity."""
    return {
        f"{measure}_effect": net_effect_sql(
            f"min(least({signed_shifts}))", f"max(greatest({signed_shifts}))"
        )
        for measure, signed_shifts in _SIGNED_SHIFTS.items()
    }


def get_dated_shifts(shocks: DataFrame) -> DataFrame:
    """Return distinct dated events with their month and ``SHIFTS`` columns (null if no shift)."""
    dated_events = shocks.where("occurred_at IS NOT NULL")
    shift_exprs = alias_exprs(period_no=month_number("occurred_at"), **SHIFTS)
    return dated_events.selectExpr("shock_id", "market_id", *shift_exprs).distinct()


def classified(shocks: DataFrame) -> DataFrame:
    """Return one row per event and shifted curve, using ``none`` or ``unknown`` for no shift."""
    is_movement_along_curve = (
        f"driver = {literal(OWN_PRICE)} AND {_DIRECTION} IS NOT NULL"
    )
    stack_expr = """stack(3,
        'demand', demand_shift, demand_shift IS NOT NULL,
        'supply', supply_shift, supply_shift IS NOT NULL,
        IF(moves_along, 'none', 'unknown'), IF(moves_along, 0, NULL),
            demand_shift IS NULL AND supply_shift IS NULL
    ) AS (curve, shift, applies)"""
    return (
        shocks.selectExpr(
            "shock_id",
            "market_id",
            *alias_exprs(**SHIFTS, moves_along=is_movement_along_curve),
        )
        .distinct()
        .selectExpr("shock_id", "market_id", stack_expr)
        .where("applies")
        .selectExpr("shock_id", "curve", "market_id", "shift")
    )


def compute_monthly_effects(shocks: DataFrame) -> DataFrame:
    """Compute the net directional effect of events on the equilibrium per market and month."""
    by_month = get_dated_shifts(shocks).groupBy(*MARKET_MONTH_KEY)
    return by_month.agg(*agg_columns(n_events="count(*)", **net_effect_aggregates()))


def compute_prediction_accuracy(shocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute how often events predicted the observed direction, per market and measure."""
    stack_expr = """stack(2,
        'price', price_effect, price_move, 'quantity', quantity_effect, quantity_move
    ) AS (measure_kind, effect, move)"""
    agreement = f"{recode('effect', {'up': 1, 'down': -1})} * move"
    return (
        compute_monthly_effects(shocks)
        .join(observations.compute_move_directions(reports), list(MARKET_MONTH_KEY))
        .selectExpr("market_id", stack_expr)
        .selectExpr("*", *alias_exprs(agreement=agreement))
        .groupBy("market_id", "measure_kind")
        .agg(
            *agg_columns(
                n_hits="count_if(agreement = 1)",
                n_misses="count_if(agreement = -1)",
                n_flat="count_if(agreement = 0)",
                n_open="count_if(agreement IS NULL)",
            )
        )
        .selectExpr("*", "try_divide(n_hits, n_hits + n_misses) AS hit_rate")
    )


def build_event_entries(shocks: DataFrame) -> DataFrame:
    """Convert dated events to timeline entries keyed by market and month."""
    return shocks.where("occurred_at IS NOT NULL").selectExpr(
        "market_id",
        *alias_exprs(period_no=month_number("occurred_at")),
        *alias_exprs(is_report="false", entry_id="shock_id", entered_at="occurred_at"),
    )


def build_report_entries(reports: DataFrame) -> DataFrame:
    """Convert valid reports to timeline entries keyed by market and month."""
    return reports.where(IS_VALID_REPORT).selectExpr(
        *MARKET_MONTH_KEY,
        *alias_exprs(is_report="true", entry_id="report_id", entered_at="reported_at"),
        "price",
        "quantity",
    )


def first_reports(
    entries: DataFrame,
    partition_cols: Sequence[str] = MARKET_MONTH_KEY,
    within_days: int = 45,
) -> DataFrame:
    """Match each event to the next report in its partition, at most ``within_days`` days later.

    ``entries`` must already be deduplicated. Unmatched events have null report columns.
    """
    report_expr = "IF(is_report, struct(entry_id AS report_id, entered_at, price, quantity), NULL)"
    with_next_report = ordered.with_running_aggregates(
        entries,
        partition_cols,
        ["entered_at", "is_report", "entry_id"],
        report=ordered.following(report_expr),
    )
    within_time_limit = (
        f"report.entered_at - entered_at <= INTERVAL {int(within_days)} DAYS"
    )
    return (
        with_next_report.where("NOT is_report")
        .selectExpr(
            "entry_id AS shock_id",
            "period_no",
            f"IF({within_time_limit}, report, NULL) AS report",
        )
        .selectExpr(
            "shock_id",
            "period_no",
            "report.report_id",
            "report.price",
            "report.quantity",
        )
    )
