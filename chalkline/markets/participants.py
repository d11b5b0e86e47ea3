"""Participant counts and market concentration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.calendar import week_start
from chalkline.functions.numeric import round_for_ranking
from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.markets.schedules import (
    IS_VALID_POINT,
    PARTICIPANT_KEY,
    sum_quantity_by_key,
)
from chalkline.operators.rows import top_per_key

_MARKET_SIDE_KEY = ("market_id", "side")


def compute_concentration(points: DataFrame) -> DataFrame:
    """Compute the largest share, combined top-four share and Herfindahl index per market side."""
    volumes = sum_quantity_by_key(points, *PARTICIPANT_KEY).where("quantity > 0")
    totals = volumes.groupBy(*_MARKET_SIDE_KEY).agg(
        *agg_columns(
            n_participants="count(*)",
            total="sum(quantity)",
            squares="sum(quantity * quantity)",
        )
    )
    rounded_volumes = volumes.selectExpr(
        "*", *alias_exprs(volume=round_for_ranking("quantity"))
    )
    top_participants = (
        top_per_key(
            rounded_volumes,
            _MARKET_SIDE_KEY,
            ["volume DESC", "participant_id"],
            4,
            "place",
        )
        .groupBy(*_MARKET_SIDE_KEY)
        .agg(
            *agg_columns(
                top_participant_id="min_by(participant_id, place)",
                top="min_by(quantity, place)",
                top4="sum(quantity)",
            )
        )
    )
    return totals.join(top_participants, list(_MARKET_SIDE_KEY)).selectExpr(
        *_MARKET_SIDE_KEY,
        "n_participants",
        "top_participant_id",
        *alias_exprs(
            top_share="top / total",
            top4_share="top4 / total",
            sum_squared_shares="squares / total / total",
        ),
    )


def estimate_weekly_participants(points: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate weekly and cumulative distinct participant counts per market side.

    HyperLogLog sketches ignore duplicates and can be merged across weeks, so raw points are never
    shuffled and each window partition holds one sketch per week. 14 bits give an error under 1%.
    """
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(_MARKET_SIDE_KEY)} ORDER BY week_start)"
    )
    return (
        points.where(IS_VALID_POINT)
        .selectExpr("*", *alias_exprs(week_start=week_start("submitted_at")))
        .groupBy(*_MARKET_SIDE_KEY, "week_start")
        .agg(*agg_columns(sketch=f"hll_sketch_agg(participant_id, {int(sketch_bits)})"))
        .selectExpr(
            *_MARKET_SIDE_KEY,
            "week_start",
            *alias_exprs(
                n_week="hll_sketch_estimate(sketch)",
                n_to_date=f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window})",
            ),
        )
    )
