"""Score expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Mapping

from chalkline.functions.numeric import NULL_DOUBLE
from chalkline.functions.sql import literal

# Only plain decimals are parsed as points. This rejects strings such as "1e1", "4d" or "NaN",
# which a cast would accept.
NUMBER_PATTERN = r"\A-?[0-9]+([.][0-9]+)?\z"


def is_number(cell: str) -> str:
    """Check whether a string cell holds a plain decimal number; null for a null cell."""
    return f"({cell} RLIKE {literal(NUMBER_PATTERN)})"


def typed_number(cell: str) -> str:
    """Parse a plain decimal as a double; null for other text. Adding 0 normalises "-0" to 0."""
    return f"IF({is_number(cell)}, try_cast({cell} AS DOUBLE) + 0D, NULL)"


def to_decimal_string(number: str) -> str:
    """Format a double to round-trip through ``typed_number``; 340 decimals cover any double."""
    return f"format_number({number}, '0.' || repeat('#', 340))"


def cap_score(score: str, cap: float | None) -> str:
    """Limit ``score`` to ``cap``, if set. Unlike ``least``, this preserves nulls."""
    return (
        score
        if cap is None
        else f"IF({score} > {literal(cap)}, {literal(cap)}, {score})"
    )


def clamp_score(estimate: str) -> str:
    """Clamp an estimated score to [0, 1], preserving nulls."""
    return f"IF(({estimate}) IS NULL, NULL, least(greatest({estimate}, 0D), 1D))"


def score_fraction(points: str, possible_points: str) -> str:
    """Divide points by possible points; null if either is null or ``possible_points`` is 0."""
    return f"try_divide({points}, {possible_points})"


def zero_if_missing(score: str) -> str:
    """Replace a null ``score`` with 0."""
    return f"coalesce({score}, 0D)"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of the expressions, or null if any is null."""
    terms = [f"{literal(float(weight))} * ({expr})" for expr, weight in weights.items()]
    return f"({' + '.join(terms)})" if terms else NULL_DOUBLE


def non_null_weight(weights: Mapping[str, float]) -> str:
    """Return the total weight of the non-null expressions."""
    return weighted_sum(
        {f"IF(({expr}) IS NULL, 0, 1)": w for expr, w in weights.items()}
    )


def strict_mean(weights: Mapping[str, float]) -> str:
    """Return the weighted mean of the expressions, or null if any is null."""
    return (
        f"try_divide({weighted_sum(weights)}, {literal(float(sum(weights.values())))})"
    )


def skipping_mean(weights: Mapping[str, float]) -> str:
    """Return the weighted mean of the non-null expressions, or null if all are null."""
    total = weighted_sum(
        {zero_if_missing(expr): weight for expr, weight in weights.items()}
    )
    return f"try_divide({total}, {non_null_weight(weights)})"


def strict_mean_agg(score: str, weight: str = "1", over: str = "") -> str:
    """Compute ``strict_mean`` as an aggregate over the rows of a group or the window ``over``."""
    mean = f"try_divide(sum({weight} * {score}) {over}, sum({weight}) {over})"
    return f"IF(count({score}) {over} = count(*) {over}, {mean}, NULL)"
