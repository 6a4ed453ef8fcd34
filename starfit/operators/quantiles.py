"""Exact order statistics, computed from value counts to avoid sorting the rows."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from starfit.operators.ranking import running_total
from starfit.session import get_max_task_rows
from starfit.sources.scratch import checkpoint_with_metrics

_MAX_FETCHED_VALUES = 20_000


class Histogram:
    """Row counts per distinct value of the given non-null columns, weighted by the SQL expression `weight`."""

    def __init__(self, df: DataFrame, *columns: str, weight: str = "1"):
        self.columns = columns
        counts = df.groupBy(*columns).agg(expr(f"sum({weight}) AS n")).filter("n > 0")
        self.counts, metrics = checkpoint_with_metrics(
            counts, n_values="count(*)", n_rows="coalesce(sum(n), 0)"
        )
        self.n_values: int = metrics["n_values"]
        self.n_rows: int = metrics["n_rows"]

    def at_ranks(self, ranks: Iterable[int]) -> dict[int, Row]:
        """Return the value at each 1-based rank in sort order, with its count `n` and its `last_rank`."""
        ranks = sorted(set(ranks))
        if not ranks:
            return {}
        if self.n_values <= min(
            _MAX_FETCHED_VALUES, get_max_task_rows(self.counts.sparkSession)
        ):
            rows = sorted(self.counts.collect())
            last_ranks = list(accumulate(row.n for row in rows))
        else:
            cumulative = running_total(self.counts, self.columns, "n", "last_rank")
            rank_filter = " OR ".join(
                f"{rank} BETWEEN last_rank - n + 1 AND last_rank" for rank in ranks
            )
            rows = sorted(cumulative.filter(rank_filter).collect())
            last_ranks = [row.last_rank for row in rows]
        indices = {rank: bisect_left(last_ranks, rank) for rank in ranks}
        return {
            rank: Row(**{**rows[i].asDict(), "last_rank": last_ranks[i]})
            for rank, i in indices.items()
        }

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return quantiles of the first column, linearly interpolated at p * (n_rows - 1), or [] for empty input."""
        if not self.n_rows:
            return []
        positions = [p * (self.n_rows - 1) + 1 for p in probabilities]
        values = self.at_ranks(
            round_fn(pos) for pos in positions for round_fn in (floor, ceil)
        )
        intervals = (
            (values[floor(pos)][0], values[ceil(pos)][0], pos - floor(pos))
            for pos in positions
        )
        return [
            low + fraction * (high - low) if fraction else low
            for low, high, fraction in intervals
        ]
