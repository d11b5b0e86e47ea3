"""Fixed-point encoding of doubles as integer digits for exact addition and subtraction."""

from __future__ import annotations

import math

# A 64-bit sum can hold eight billion 30-bit digits without overflowing.
_DIGIT_BITS = 30
_LOWEST_EXPONENT = -3 * _DIGIT_BITS


class FixedPointDigits:
    """Fixed-point encoding for values from 0 to ``max_value``, with a resolution of about 1e-27."""

    def __init__(self, max_value: float) -> None:
        exponents = range(
            _LOWEST_EXPONENT, max(math.frexp(max_value)[1], 1), _DIGIT_BITS
        )
        self._units = [f"pow(2D, {exponent})" for exponent in exponents]

    def __len__(self) -> int:
        return len(self._units)

    def of(self, value: str) -> list[str]:
        """Encode ``value`` as one expression per digit, least significant first."""
        remainders = [
            *(f"({value}) % {unit}" for unit in self._units[1:]),
            f"({value})",
        ]
        return [
            f"BIGINT({rem} / {unit})"
            for rem, unit in zip(remainders, self._units, strict=True)
        ]

    def value(self, digits: list[str]) -> str:
        """Decode digits, or per-position sums of digits, back into a double."""
        return " + ".join(
            f"({d}) * {unit}" for d, unit in zip(digits, self._units, strict=True)
        )
