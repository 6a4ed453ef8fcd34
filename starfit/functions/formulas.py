"""Builders for Spark SQL expression strings.

A model grid needs hundreds of terms. SQL strings are sent to the JVM in one call, whereas Column operators
would need one call each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

# Compare scores at this many decimal places so floating-point summation order cannot affect ties.
SCORE_DECIMALS = 9


def double(value: float | None) -> str:
    """Return an exact SQL literal for a double."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def literal(value: str | int | float | None) -> str:
    """Return a SQL literal for a string, integer or double. None becomes a null double."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value) if isinstance(value, int) else double(value)


def element_at_sql(values: Iterable[str | int | float | None], index: str) -> str:
    """Return SQL that selects the element at a zero-based index from a short list of literals."""
    return f"array({', '.join(map(literal, values))})[{index}]"


def rmse(prediction: str, target: str = "rating") -> str:
    """Return a SQL aggregate for the RMSE over rows that have a prediction. It is null if there are none."""
    return f"sqrt(avg(pow({target} - ({prediction}), 2)))"


def regularized_mean(
    total: str, count: str, penalty: float, offset: float | None = 0.0
) -> str:
    """Return SQL for sum(value - offset) / (count + penalty), given a group's `total` and `count`."""
    return f"(({total} - {count} * {double(offset)}) / ({count} + {double(penalty)}))"


def round_score(score: str) -> str:
    """Return SQL that rounds a score to the precision used for ranking."""
    return f"round({score}, {SCORE_DECIMALS})"


def support_band(count: str) -> str:
    """Return SQL that rounds a positive count down to the nearest power of two."""
    return f"shiftleft(1L, length(bin({count})) - 1)"
