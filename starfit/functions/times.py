"""Date arithmetic on epoch seconds. All calculations use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
_START_OF_YEAR_10000 = 253_402_300_800


def period_index(epoch_col: str, period_seconds: int) -> Column:
    """Return floor(epoch_col / period_seconds), exact over the full 64-bit range."""
    return expr(
        f"{epoch_col} DIV {period_seconds} - IF({epoch_col} % {period_seconds} < 0, 1, 0)"
    )


def is_valid_timestamp(epoch_col: str) -> Column:
    """Check whether the timestamp falls in the years 1970 to 9999."""
    return expr(f"{epoch_col} >= 0 AND {epoch_col} < {_START_OF_YEAR_10000}")


def utc_date(epoch_col: str) -> Column:
    """Convert epoch seconds to a UTC date. Returns null outside the years 1970 to 9999."""
    return when(
        is_valid_timestamp(epoch_col),
        expr(
            f"date_from_unix_date(try_cast({epoch_col} DIV {SECONDS_PER_DAY} AS INT))"
        ),
    )
