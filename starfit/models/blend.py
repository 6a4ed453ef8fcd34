"""Linear blending: fit a weight for each effect instead of summing the effects unweighted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starfit.models.additive import AdditiveModel
from starfit.sources.scratch import literal_table

# Variances below these tolerances (absolute, and relative to the largest) are treated as floating-point error.
_NO_VARIANCE, _NO_SHARE = 1e-24, 1e-14


def fit_blend_weights(model: AdditiveModel, test: DataFrame) -> DataFrame:
    """Regress the scored test ratings on the effects and an intercept, returning one `coefficient` per `term`.

    Least squares only needs the means and covariances, which are computed in a single pass.
    """
    columns = [*(f"{term}_effect" for term in model.effects), "rating"]
    triu_idx = np.triu_indices(len(columns))
    n_scored, means, triu_values = (
        model.scored(test)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({column})' for column in columns)})",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in zip(*triu_idx))})",
        )
        .first()
    )
    coefficients, rmse = [None] * len(columns), None
    if n_scored:
        covariance = np.empty((len(columns), len(columns)))
        covariance[triu_idx] = covariance.T[triu_idx] = triu_values
        coefficients, rmse = _solve_least_squares(np.array(means), covariance)
    rows = [
        (term, value, n_scored, rmse)
        for term, value in zip(["intercept", *model.effects], coefficients)
    ]
    return literal_table(
        model.spark,
        rows,
        "term STRING, coefficient DOUBLE, n_scored BIGINT, rmse DOUBLE",
    )


def _solve_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float]:
    """Regress the last variable on the others and an intercept, returning the minimum-norm solution and its RMSE.

    All least-squares solutions have the same mean prediction and the same slope along each eigenvector with
    non-zero variance.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
    is_nonzero = eigenvalues > max(_NO_VARIANCE, _NO_SHARE * eigenvalues.max())
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero].T
    slopes = eigenvectors @ covariance[:-1, -1] / eigenvalues
    constraints = np.vstack(
        [np.r_[1, means[:-1]], np.c_[np.zeros(len(slopes)), eigenvectors]]
    )
    coefficients = np.linalg.lstsq(constraints, np.r_[means[-1], slopes])[0]
    mse = covariance[-1, -1] - slopes**2 @ eigenvalues
    return coefficients.tolist(), (
        float(np.sqrt(mse)) if mse > _NO_SHARE * covariance[-1, -1] else 0.0
    )
