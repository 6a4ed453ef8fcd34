"""Regularization penalty tuning. The number of passes over the ratings is independent of the grid size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starfit.functions.formulas import element_at_sql
from starfit.models.additive import GlobalMean
from starfit.models.evaluation import compare, mark_best
from starfit.models.recipes import FOUR_TERMS, build_sequential_recipe
from starfit.models.sweep import compute_fold_errors, compute_holdout_errors
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import usable
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint, literal_table


def search_movie_user(
    train: DataFrame,
    test: DataFrame,
    penalties: Sequence[float],
    mean: GlobalMean | None = None,
) -> DataFrame:
    """Return the movie and user model's test RMSE for each penalty, applied to both effects."""
    errors = compute_holdout_errors(
        train, test, [(penalty, penalty) for penalty in penalties], mean
    )
    curve = errors.selectExpr(
        "grid_index",
        f"{element_at_sql(penalties, 'grid_index')} AS penalty",
        "rmse",
        "n_scored",
    )
    return mark_best(curve, "grid_index").sortWithinPartitions("grid_index")


def search_separate_penalties(
    train: DataFrame,
    test: DataFrame,
    movie_penalties: Sequence[float],
    user_penalties: Sequence[float],
) -> DataFrame:
    """Return the test RMSE for every combination of movie penalty and user penalty."""
    grid = list(product(movie_penalties, user_penalties))
    errors = compute_holdout_errors(train, test, grid).selectExpr(
        f"{element_at_sql((movie for movie, _ in grid), 'grid_index')} AS movie_penalty",
        f"{element_at_sql((user for _, user in grid), 'grid_index')} AS user_penalty",
        "rmse",
        "n_scored",
    )
    return mark_best(errors, "movie_penalty, user_penalty").sortWithinPartitions(
        "movie_penalty", "user_penalty"
    )


def search_nested_models(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    effect_counts: Sequence[int],
    penalties: Sequence[float],
) -> DataFrame:
    """Return an error curve for each number of leading effects in `effect_counts`, using a single fit."""
    candidates = [
        (
            {"n_effects": n_effects, "penalty": penalty},
            build_sequential_recipe(FOUR_TERMS[:n_effects], penalty),
        )
        for n_effects, penalty in product(effect_counts, penalties)
    ]
    curves = compare(train, test, candidates, movies).drop("n_total")
    return mark_best(curves, "penalty", within="n_effects").sortWithinPartitions(
        "n_effects", "penalty"
    )


def cross_validate(
    ratings: DataFrame, penalties: Sequence[float], n_folds: int = 5
) -> DataFrame:
    """Return the movie and user model's RMSE for each penalty, both per fold and pooled across folds.

    Folds are (user_id + movie_id) modulo `n_folds`, so duplicate pairs cannot leak between train and test.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    with_fold = ratings.selectExpr(
        "*", f"int(pmod(user_id % {n_folds} + movie_id % {n_folds}, {n_folds})) AS fold"
    )
    pooled_rmse_sql = (
        "sqrt(try_divide(sum(squared_error) OVER ({0}), sum(n_scored) OVER ({0})))"
    )
    curves = compute_fold_errors(
        with_fold, n_folds, [(penalty, penalty) for penalty in penalties]
    ).selectExpr(
        "fold",
        f"{element_at_sql(penalties, 'grid_index')} AS penalty",
        "n_scored",
        "rmse",
        f"{pooled_rmse_sql.format('PARTITION BY grid_index')} AS pooled_rmse",
    )
    return mark_best(curves, "penalty", error="pooled_rmse").sortWithinPartitions(
        "penalty", "fold"
    )


def refine_penalty(
    train: DataFrame, test: DataFrame, low: float = 0.0, high: float = 15.0
) -> DataFrame:
    """Find the real-valued penalty in [`low`, `high`] that minimizes the movie and user model's test error.

    The mean squared error is a rational function with poles at or below -1, so it is very smooth in
    log(1 + penalty), and a few dozen Chebyshev nodes interpolate it to within rounding error. One sweep
    therefore finds the global minimum, whereas a line search needs many and may converge to a local minimum.
    """
    if not 0 <= low < high:
        raise ValueError("The interval must not be empty or reach below zero.")
    start, stop = np.log1p([low, high])
    nodes = (start + stop) / 2 + (stop - start) / 2 * np.polynomial.chebyshev.chebpts1(
        12 + int(5 * (stop - start))
    )
    points = sorted(
        compute_holdout_errors(
            train, test, [(penalty, penalty) for penalty in np.expm1(nodes)]
        ).collect()
    )
    result = (None, None, 0)
    if points[0].n_scored:
        curve = np.polynomial.Chebyshev.fit(
            nodes, [point.rmse**2 for point in points], len(nodes) - 1, (start, stop)
        )
        extrema = np.expm1(
            np.clip(
                curve.deriv().trim(1e-15 * abs(curve.coef[0])).roots().real, start, stop
            )
        )
        best = min(
            [low, high, *np.clip(extrema, low, high)],
            key=lambda penalty: curve(np.log1p(penalty)),
        )
        result = (
            float(best),
            float(np.sqrt(max(curve(np.log1p(best)), 0))),
            points[0].n_scored,
        )
    return literal_table(
        train.sparkSession, [result], "penalty DOUBLE, rmse DOUBLE, n_scored BIGINT"
    )


def estimate_penalties(train: DataFrame) -> DataFrame:
    """Estimate the movie and user penalties from the training data alone, without a grid search.

    The optimal shrinkage is the ratio of within-group variance to the variance of the true group means. Both
    are estimated by one-way ANOVA, first of ratings by movie, then of movie-centered ratings by user.
    The penalty is null if the estimated between-group variance is not positive.
    """
    ratings = usable(train)
    movies = Lookup.of(_group_moments(ratings, "movie_id", "rating"), "movie_id")
    users = _group_moments(
        attach(ratings, movies.expecting("n").select("mean")),
        "user_id",
        "rating - mean",
    )
    groups = movies.table.withColumn("term", lit("movie")).union(
        users.withColumn("term", lit("user"))
    )
    between_squares = "try_divide(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), count(*) - 1)"
    variances = groups.groupBy("term").agg(
        expr("count(*) AS n_groups"),
        expr("try_divide(sum(n * variance), sum(n - 1)) AS within_variance"),
        expr(f"{between_squares} AS between_squares"),
        expr(
            "try_divide(sum(n) - sum(pow(n, 2)) / sum(n), count(*) - 1) AS typical_size"
        ),
    )
    return variances.selectExpr(
        "term",
        "n_groups",
        "within_variance",
        "(between_squares - within_variance) / typical_size AS between_variance",
    ).selectExpr(
        "*",
        "IF(between_variance > 0, within_variance / between_variance, NULL) AS penalty",
    )


def _group_moments(df: DataFrame, key: str, value_sql: str) -> DataFrame:
    moments = (
        "count(*) AS n",
        f"avg({value_sql}) AS mean",
        f"var_pop({value_sql}) AS variance",
    )
    return df.groupBy(key).agg(*map(expr, moments))


def tune_and_evaluate_holdout(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    penalties: Sequence[int],
) -> DataFrame:
    """Tune the four-effect model on `test`, refit it on `train` and `test`, and evaluate it once on `holdout`.

    To prevent leakage, holdout rows whose (user, movie) pair appears in `train` or `test` are excluded.
    """
    full_train = usable(train.unionByName(test))
    keys = ("user_id", "movie_id")
    tagged_pairs = full_train.selectExpr(*keys, "0 AS side").union(
        usable(holdout).selectExpr(*keys, "1")
    )
    overlap = (
        tagged_pairs.groupBy(*keys)
        .agg(expr("min(side) < max(side) AS shared"))
        .filter("shared")
        .select(*keys)
    )
    best, leaked_pairs = run_concurrently(
        train.sparkSession,
        lambda: search_nested_models(train, test, movies, [len(FOUR_TERMS)], penalties)
        .filter("is_best")
        .first(),
        lambda: Lookup.of(overlap, *keys),
    )
    labels = {"penalty": best and best.penalty, "tuning_rmse": best and best.rmse}
    recipe = build_sequential_recipe(FOUR_TERMS, best.penalty if best else penalties[0])
    unseen = attach(holdout, leaked_pairs, how="left_anti").select(*keys, "rating")
    result = compare(
        full_train,
        unseen if leaked_pairs.is_small else checkpoint(unseen),
        [(labels, recipe)],
        movies,
    )
    return result.selectExpr(
        "int(penalty) AS penalty",
        "tuning_rmse",
        "rmse AS holdout_rmse",
        "n_scored",
        "n_total",
    )
