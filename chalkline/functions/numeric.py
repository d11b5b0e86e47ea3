"""Numeric expressions that tolerate floating-point error and guard against division by zero."""

from __future__ import annotations

TOLERANCE = 1e-9
NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def is_below(value: str, threshold: str) -> str:
    """Check whether ``value`` is below ``threshold`` by more than ``TOLERANCE``."""
    return f"(({value}) < ({threshold}) - {TOLERANCE})"


def is_above(value: str, threshold: str) -> str:
    """Check whether ``value`` is above ``threshold`` by more than ``TOLERANCE``."""
    return f"(({value}) > ({threshold}) + {TOLERANCE})"


def near(value: str, target: str) -> str:
    """Check whether ``value`` is within ``TOLERANCE`` of ``target``."""
    return f"(abs(({value}) - ({target})) <= {TOLERANCE})"


def snap_to_zero(value: str) -> str:
    """Replace ``value`` with exactly 0 if it is within ``TOLERANCE`` of zero."""
    return f"IF(abs({value}) <= {TOLERANCE}, 0D, {value})"


def round_for_ranking(value: str) -> str:
    """Round to nine decimal places so that floating-point error does not break ranking ties."""
    return f"round({value}, 9)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is within ``TOLERANCE`` of zero."""
    return f"IF(abs({denominator}) > {TOLERANCE}, try_divide({numerator}, {denominator}), NULL)"


def relative_change(before: str, after: str) -> str:
    """Return the change as a fraction of ``before``, or null if ``before`` is 0."""
    return f"try_divide(({after}) - ({before}), {before})"


def midpoint_change(before: str, after: str) -> str:
    """Return the symmetric relative change: the difference divided by the two values' mean."""
    return f"try_divide(({after}) - ({before}), (({before}) + ({after})) / 2)"


def interpolate(start: str, end: str, fraction: str) -> str:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return f"(({start}) + (({end}) - ({start})) * ({fraction}))"


def array_sum(values: str) -> str:
    """Sum an array of non-null values, returning 0 if it is empty."""
    return f"aggregate({values}, 0D, (sum_so_far, addend) -> sum_so_far + addend)"
