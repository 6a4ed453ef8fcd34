"""Smoothing along an integer axis, such as years or days, using per-point aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.operators.lookup import Lookup, attach

_NORMAL_97_5 = 1.959963984540054


def fit_local_regression(
    points: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Fit a local linear regression and return the `fitted` value at each distinct target `x`.

    `points` has one row per `x`, with the mean `y` of its `n` observations. A point at distance d has the tricube
    weight n * (1 - (d / radius)^3)^3. Targets with one point within the radius get its mean; those with none are dropped.

    The axis is bucketed into blocks of width `radius`, so each target joins to at most three blocks of points.
    The line is fitted around the weighted centroid, computed first, which keeps it accurate for highly skewed weights.
    """
    block_sql = f"x DIV {radius}"
    exploded = points.selectExpr(
        f"explode(sequence({block_sql} - 1, {block_sql} + 1)) AS block",
        "x AS point_x",
        "y",
        "n",
    )
    neighbours = Lookup.of(exploded, "block")

    def join_weighted_neighbours(df: DataFrame) -> DataFrame:
        return (
            attach(df.selectExpr("*", f"{block_sql} AS block"), neighbours, how="inner")
            .selectExpr("*", "double(point_x - x) AS d")
            .where(f"abs(d) < {radius}")
            .selectExpr("*", f"1 - abs(d * d * d) / {radius**3} AS taper")
            .selectExpr("*", "n * taper * taper * taper AS w")
        )

    centroids = (
        join_weighted_neighbours(targets.select("x"))
        .groupBy("x")
        .agg(
            expr("sum(w * d) / sum(w) AS mean_d"), expr("sum(w * y) / sum(w) AS mean_y")
        )
    )
    slope_sql = "IF(count(*) = 1, 0, sum(w * (d - mean_d) * (y - mean_y)) / sum(w * (d - mean_d) * (d - mean_d)))"
    fits = (
        join_weighted_neighbours(centroids)
        .groupBy("x", "mean_d", "mean_y")
        .agg(expr(f"{slope_sql} AS slope"))
    )
    return fits.selectExpr("x", "mean_y - slope * mean_d AS fitted")


def fit_spline_with_band(points: DataFrame, n_knots: int = 10) -> DataFrame:
    """Fit a penalised natural cubic spline to all observations, with a pointwise 95% confidence band.

    `points` has one row per `x`, with the count `n`, mean `y` and sum of squared deviations `scatter` of its
    observations; fitting to these is equivalent to fitting to the raw observations. The fit runs in a single task,
    so `x` must have a bounded range, such as four-digit years. Adds `fitted`, `std_error`, `lower` and `upper`.
    """
    points = points.selectExpr("int(x) AS x", "n", "y", "scatter")
    schema = "x INT, n BIGINT, y DOUBLE, fitted DOUBLE, std_error DOUBLE"
    fitted = points.groupBy().applyInPandas(
        lambda pdf: _fit_spline(pdf, n_knots), schema
    )
    return fitted.selectExpr(
        "*",
        f"fitted - {_NORMAL_97_5}D * std_error AS lower",
        f"fitted + {_NORMAL_97_5}D * std_error AS upper",
    )


def _fit_spline(points: pd.DataFrame, n_knots: int) -> pd.DataFrame:
    """Fit the spline with a REML-selected smoothing parameter and Bayesian standard errors (Wood, 2017)."""
    points = points.sort_values("x")
    x, n, y = (points[column].to_numpy(float) for column in ("x", "n", "y"))
    basis, penalty_root = _natural_spline_basis(
        x, np.quantile(x, np.linspace(0, 1, min(n_knots, len(x))))
    )
    penalty_rank = len(penalty_root)
    dof = n.sum() - (basis.shape[1] - penalty_rank)

    # In this basis the weighted design is orthonormal and the penalty diagonal, so each lambda is cheap to evaluate.
    design, r = np.linalg.qr(basis * np.sqrt(n)[:, None])
    _, singular_values, rotation = np.linalg.svd(
        np.vstack([penalty_root, np.zeros_like(r)]) @ np.linalg.inv(r)
    )
    design = design @ rotation.T
    eigenvalues = np.where(np.arange(len(r)) < penalty_rank, singular_values**2, 0)
    response = np.sqrt(n) * y
    projected = design.T @ response
    rss = points["scatter"].sum() + np.sum((response - design @ projected) ** 2)

    lambdas = (
        np.geomspace(1e-6 / eigenvalues[0], 1e6 / eigenvalues[penalty_rank - 1], 600)
        if penalty_rank
        else np.ones(1)
    )
    shrinkage = 1 / (1 + lambdas[:, None] * eigenvalues)
    deviance = np.maximum(rss + (1 - shrinkage) @ projected**2, np.finfo(float).tiny)
    best_idx = np.argmin(
        dof * np.log(deviance)
        - np.log(shrinkage).sum(axis=1)
        - penalty_rank * np.log(lambdas)
    )

    variance = deviance[best_idx] / dof if dof > 0 else np.nan
    return points[["x", "n", "y"]].assign(
        fitted=design @ (shrinkage[best_idx] * projected) / np.sqrt(n),
        std_error=np.sqrt(variance * (design**2 @ shrinkage[best_idx]) / n),
    )


def _natural_spline_basis(
    x: np.ndarray, knots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis matrix and the penalty's square root. They map knot values to values at `x` and to a vector
    whose squared norm is the integral of the squared second derivative, respectively.
    """
    identity = np.eye(len(knots))
    linear = np.column_stack([np.interp(x, knots, unit) for unit in identity])
    if len(knots) < 3:
        return linear, identity[:0]
    spacing = np.diff(knots)
    gram = (
        np.diag(2 * (spacing[:-1] + spacing[1:]))
        + np.diag(spacing[1:-1], 1)
        + np.diag(spacing[1:-1], -1)
    ) / 6
    second_derivatives = np.linalg.solve(
        gram, np.diff(np.diff(identity, axis=0) / spacing[:, None], axis=0)
    )
    width = spacing[np.clip(np.searchsorted(knots, x) - 1, 0, len(spacing) - 1)]
    cubic = (linear**3 - linear) * width[:, None] ** 2 / 6
    return (
        linear + cubic[:, 1:-1] @ second_derivatives,
        np.linalg.cholesky(gram).T @ second_derivatives,
    )
