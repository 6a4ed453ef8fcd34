"""Evaluate the movie and user model over a large penalty grid with a single shuffle of narrow rows.

A user effects table would need one column per grid point, widening every rating in the shuffle. However, a
movie's effect at any penalty depends only on its rating count and sum. Training and test rows are therefore
partitioned by user with just those statistics, and the grid is expanded within each partition.

Let r be a rating's residual after subtracting mu and the movie effect. The user effect is
b = sum(r) / (rows + penalty) over training rows, and the squared error over t test rows is
sum(r^2) - 2 * b * sum(r) + t * b^2. These aggregates are additive, so a user's rows can be split across tasks
and the partial sums merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.formulas import element_at_sql
from starfit.models.additive import GlobalMean
from starfit.models.recipes import validate_penalty
from starfit.operators.lookup import (
    Lookup,
    join_around_shuffle,
    find_skewed_keys_two_pass,
    repartition_by_size,
    with_salt,
)
from starfit.operators.ratings import usable

# Pairs of (movie penalty, user penalty).
Grid = Sequence[tuple[float, float]]

_SUM_COLUMNS = ("n_train", "train_sum", "n_test", "test_sum", "test_squares")
_PARTIAL_SUMS_SCHEMA = "user_id BIGINT, fold INT, grid_index INT, " + ", ".join(
    f"{name} DOUBLE" for name in _SUM_COLUMNS
)
_ROWS_PER_STEP = 1024

# A user's error is a difference of sums, so values below this relative tolerance are floating-point noise.
_ROUNDING_TOLERANCE = 1e-14


def compute_holdout_errors(
    train: DataFrame, test: DataFrame, grid: Grid, mean: GlobalMean | None = None
) -> DataFrame:
    """Fit the model on `train` and return `n_scored` and `rmse` on `test` for each `grid_index`."""
    train, test = (df.select("user_id", "movie_id", "rating") for df in (train, test))
    ratings = train.selectExpr("*", "-1 AS fold").union(test.selectExpr("*", "0"))
    return compute_fold_errors(ratings, 1, grid, mean).select(
        "grid_index", "n_scored", "rmse"
    )


def compute_fold_errors(
    ratings: DataFrame, n_folds: int, grid: Grid, mean: GlobalMean | None = None
) -> DataFrame:
    """Return `n_scored`, `squared_error` and `rmse` for each `grid_index` and each `fold` in [0, `n_folds`).

    `ratings` must have a `fold` column. Each fold is scored by a model fitted on all other rows, using their
    mean rating as mu unless `mean` is provided.
    """
    penalties = np.array(
        [[validate_penalty(penalty) for penalty in point] for point in grid],
        dtype=float,
    )
    ratings = usable(ratings).select("user_id", "movie_id", "rating", "fold")
    folds = range(n_folds)
    movie_totals = (
        ratings.filter(" OR ".join(f"fold != {fold}" for fold in folds))
        .groupBy("movie_id")
        .agg(
            *(expr(f"count_if(fold != {fold}) AS n_{fold}") for fold in folds),
            *(
                expr(f"sum(IF(fold != {fold}, rating, 0)) AS sum_{fold}")
                for fold in folds
            ),
        )
    )
    mean_exprs = {f"mu_{i}": f"try_divide(sum(sum_{i}), sum(n_{i}))" for i in folds}
    movies = Lookup.of(
        movie_totals, "movie_id", n_ratings="coalesce(sum(n_0), 0)", **mean_exprs
    ).popular_by("n_0")
    means = [mean.mu if mean else movies.totals[f"mu_{fold}"] for fold in folds]

    def repartition_by_user(df: DataFrame) -> DataFrame:
        salted = with_salt(
            df, ["user_id"], find_skewed_keys_two_pass(ratings, ["user_id"])
        )
        return repartition_by_size(
            salted, movies.totals["n_ratings"], "user_id", "_salt"
        )

    joined = (
        join_around_shuffle(ratings, [movies], repartition_by_user)
        .filter("n_0 IS NOT NULL")
        .drop("movie_id")
    )
    sorted_by_user = joined.sortWithinPartitions("user_id")
    partial_sums = sorted_by_user.mapInArrow(
        partial(_compute_partial_sums, means, penalties), _PARTIAL_SUMS_SCHEMA
    )
    return _aggregate_errors(partial_sums, n_folds, penalties[:, 1].tolist())


def _aggregate_errors(
    partial_sums: DataFrame, n_folds: int, user_penalties: list[float]
) -> DataFrame:
    user_errors = (
        partial_sums.groupBy("user_id", "fold", "grid_index")
        .agg(*(expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS))
        .filter("n_train > 0")
        .selectExpr(
            "*",
            f"train_sum / (n_train + {element_at_sql(user_penalties, 'grid_index')}) AS effect",
        )
        .selectExpr(
            "*", "test_squares + effect * (n_test * effect - 2 * test_sum) AS error"
        )
        .selectExpr(
            "fold",
            "grid_index",
            "n_test",
            f"IF(error > {_ROUNDING_TOLERANCE} * test_squares, error, 0) AS error",
        )
    )
    grid_size = len(user_penalties)
    fold_grid = partial_sums.sparkSession.range(n_folds * grid_size, numPartitions=1)
    totals = (
        user_errors.union(
            fold_grid.selectExpr(
                f"int(id DIV {grid_size})", f"int(id % {grid_size})", "0D", "0D"
            )
        )
        .groupBy("fold", "grid_index")
        .agg(
            expr("bigint(sum(n_test)) AS n_scored"), expr("sum(error) AS squared_error")
        )
    )
    return totals.selectExpr("*", "sqrt(try_divide(squared_error, n_scored)) AS rmse")


def _compute_partial_sums(
    means: list[float | None], grid: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for users that may span batches, and the total squared error for all other users.

    The total is emitted as a single placeholder user with a null id and a zero effect.
    """

    def build_batch(
        user_id: int | None, fold: int, *sums: np.ndarray | float
    ) -> pa.RecordBatch:
        grid_indices = np.arange(len(grid), dtype=np.int32)
        keys = [
            pa.array([user_id] * len(grid), pa.int64()),
            np.full_like(grid_indices, fold),
            grid_indices,
        ]
        values = [np.full(len(grid), value, float) for value in sums]
        return pa.record_batch(
            keys + values, ["user_id", "fold", "grid_index", *_SUM_COLUMNS]
        )

    for batch in filter(len, batches):
        user_ids, user_indices = np.unique(
            batch["user_id"].to_numpy(), return_inverse=True
        )
        is_partial = np.bincount(user_indices, batch["_salt"].to_numpy()) > 0
        is_partial[[0, -1]] = True
        for fold, mu in enumerate(means):
            if mu is None:
                continue
            sums = _compute_user_sums(batch, user_indices, fold, mu, grid[:, 0])
            yield from (
                build_batch(user_ids[i], fold, *(values[i] for values in sums))
                for i in np.flatnonzero(is_partial)
            )
            is_scored = ~is_partial & (sums[0] * sums[2] > 0).ravel()
            n_train, train_sum, n_test, test_sum, test_squares = (
                values[is_scored] for values in sums
            )
            effect = train_sum / (n_train + grid[:, 1])
            error = test_squares + effect * (n_test * effect - 2 * test_sum)
            yield build_batch(
                None,
                fold,
                1,
                0,
                n_test.sum(),
                0,
                (error * (error > _ROUNDING_TOLERANCE * test_squares)).sum(axis=0),
            )


def _compute_user_sums(
    batch: pa.RecordBatch,
    user_indices: np.ndarray,
    fold: int,
    mu: float,
    penalties: np.ndarray,
) -> list[np.ndarray]:
    """Compute the five `_SUM_COLUMNS` arrays for a batch sorted by user.

    Each array has one row per user. Residual sums have one column per penalty; counts have a single column.
    """
    rating, n, total = (
        batch[name].to_numpy() for name in ("rating", f"n_{fold}", f"sum_{fold}")
    )
    in_fold = batch["fold"].to_numpy() == fold
    train_rows = np.flatnonzero(~in_fold)
    test_rows = np.flatnonzero(in_fold & (n > 0))
    n_users = user_indices[-1] + 1
    unique_penalties, penalty_indices = np.unique(penalties, return_inverse=True)

    def sum_residuals(rows: np.ndarray, *powers: int) -> np.ndarray:
        sums = np.zeros((len(powers), n_users, len(unique_penalties)))
        for start in range(0, len(rows), _ROWS_PER_STEP):
            chunk = rows[start : start + _ROWS_PER_STEP, None]
            residuals = (
                rating[chunk]
                - mu
                - (total[chunk] - n[chunk] * mu) / (n[chunk] + unique_penalties)
            )
            chunk_users, user_offsets = np.unique(
                user_indices[chunk], return_index=True
            )
            for index, power in enumerate(powers):
                sums[index, chunk_users] += np.add.reduceat(
                    residuals**power, user_offsets
                )
        return sums.take(penalty_indices, axis=-1)

    n_train, n_test = (
        np.bincount(user_indices[rows], minlength=n_users)[:, None]
        for rows in (train_rows, test_rows)
    )
    return [
        n_train,
        *sum_residuals(train_rows, 1),
        n_test,
        *sum_residuals(test_rows, 1, 2),
    ]
