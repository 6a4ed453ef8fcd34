from fractions import Fraction

import numpy as np
import pytest

from starfit.analysis.trends import fit_year_spline
from starfit.operators.smoothing import fit_local_regression, fit_spline_with_band
from starfit.queries import exploration, exploration_sql
from starfit.sources.scratch import literal_table
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_movies_df,
    make_ratings_df,
    collect_tuples,
)


def evaluate_local_regression(spark, points, targets, radius):
    points_df = literal_table(spark, points, "x BIGINT, n BIGINT, y DOUBLE")
    return dict(
        collect_tuples(
            fit_local_regression(
                points_df,
                literal_table(spark, [(x,) for x in targets], "x BIGINT"),
                radius,
            )
        )
    )


def test_local_regression_preserves_linear_data_and_isolated_point_mean(spark):
    points = [
        (x, 1 + x * x, 2 - x / 8) for x in (-21, -13, -11, -10, -1, 0, 4, 9, 10)
    ] + [(50, 3, 7.0)]
    expected = {-12: 3.5, -10: 3.25, 0: 2, 5: 1.375, 41: 7, 50: 7}
    assert evaluate_local_regression(
        spark, points, [*expected, 40, 60], 10
    ) == pytest.approx(expected)


def test_local_regression_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.choice(np.arange(-40, 40), 50, replace=False)
    n = rng.integers(1, 500, 50)
    y = rng.normal(size=50)
    fitted = evaluate_local_regression(
        spark, zip(x.tolist(), n.tolist(), y), range(-35, 35), 10
    )
    assert len(fitted) == 70
    for target, value in fitted.items():
        weights = n * np.clip(1 - np.abs((x - target) / 10) ** 3, 0, None) ** 3
        assert value == pytest.approx(
            np.polyfit(x - target, y, 1, w=np.sqrt(weights))[1], abs=1e-9
        )


def test_local_regression_is_stable_for_distant_points_with_skewed_weights(spark):
    expected = float(Fraction(1, 4) - 363 * Fraction(1, 4))
    assert evaluate_local_regression(
        spark, [(363, 10**9, 0.25), (364, 1, 0.5)], [0], 365
    )[0] == pytest.approx(expected, abs=1e-9)


def fit_spline_band(spark, x, y, n_knots=10):
    groups = {int(x_value): y[x == x_value] for x_value in np.unique(x)}
    points = [
        (x_value, len(values), values.mean(), values.var() * len(values))
        for x_value, values in groups.items()
    ]
    return fit_spline_with_band(
        literal_table(spark, points, "x INT, n BIGINT, y DOUBLE, scatter DOUBLE"),
        n_knots,
    ).toPandas()


def fit_reference_spline(x, y, n_knots):
    """Fit a reference spline using a truncated power basis, a numerical penalty and a grid search over dense solves."""
    knots = np.quantile(np.unique(x), np.linspace(0, 1, n_knots))

    def truncated_power_basis(x_values, power):
        terms = np.clip(x_values[:, None] - knots[:-1], 0, None) ** power / (
            knots[-1] - knots[:-1]
        )
        return terms[:, :-1] - terms[:, -1:]

    design = np.c_[np.ones(len(x)), x, truncated_power_basis(x, 3)]
    curvature = np.c_[
        np.zeros((20_000, 2)),
        truncated_power_basis(np.linspace(knots[0], knots[-1], 20_000), 1),
    ]
    fits = []
    for penalty in np.geomspace(1e-2, 1e9, 2000):
        normal_matrix = design.T @ design + penalty * curvature.T @ curvature / len(
            curvature
        )
        coefficients = np.linalg.solve(normal_matrix, design.T @ y)
        deviance = y @ (y - design @ coefficients)
        score = (
            (len(y) - 2) * np.log(deviance)
            + np.linalg.slogdet(normal_matrix)[1]
            - (n_knots - 2) * np.log(penalty)
        )
        fits.append(
            (
                score,
                coefficients,
                np.linalg.inv(normal_matrix) * deviance / (len(y) - 2),
            )
        )
    _, coefficients, covariance = min(fits, key=lambda fit: fit[0])
    rows = design[np.unique(x, return_index=True)[1]]
    return rows @ coefficients, np.sqrt(
        np.einsum("ij,jk,ik->i", rows, covariance, rows)
    )


def test_spline_on_aggregates_matches_fit_on_raw_observations(spark):
    rng = np.random.default_rng(2)
    x = rng.triangular(0, 45, 60, 1500).round()
    y = np.sin(x / 9) + rng.normal(size=len(x))
    band, (fitted, std_error) = fit_spline_band(spark, x, y, 7), fit_reference_spline(
        x, y, 7
    )
    assert band.fitted.to_numpy() == pytest.approx(fitted, abs=5e-3)
    assert band.std_error.to_numpy() == pytest.approx(std_error, rel=1e-2)
    assert np.sin(band.x / 9).between(band.lower, band.upper).mean() > 0.85


@pytest.mark.parametrize(
    "x", [[3, 3], [3, 3, 8], [1, 2, 4, 4], [-999, *range(1900, 2020), 9999]]
)
def test_spline_preserves_linear_data(spark, x):
    band = fit_spline_band(spark, np.array(x), 2 + np.array(x) / 1024)
    assert band.fitted.to_numpy() == pytest.approx(2 + np.unique(x) / 1024)
    assert band.std_error.max() < 1e-6


def test_single_observation_has_no_confidence_band(spark):
    assert fit_spline_band(spark, np.array([1995]), np.array([4.0]))[
        ["fitted", "lower"]
    ].fillna(-1).values.tolist() == [[4, -1]]


@pytest.mark.parametrize("single_ratings", [False, True])
def test_year_spline_matches_dense_fit_with_one_row_per_rating(spark, single_ratings):
    rng = np.random.default_rng(3)
    x = rng.triangular(0, 45, 60, 1500).round()
    ratings = 3 + np.sin(x / 9) + rng.normal(size=len(x))
    band = fit_year_spline(
        make_ratings_df(
            spark, [(1, int(movie_id), rating) for movie_id, rating in zip(x, ratings)]
        ),
        make_movies_df(
            spark,
            [(movie_id, f"Title ({1950 + movie_id})", "") for movie_id in range(61)],
        ),
        n_knots=7,
        **({"single_ratings": True} if single_ratings else {}),
    ).toPandas()
    y = (
        ratings
        if single_ratings
        else np.array([ratings[x == year].mean() for year in x])
    )
    fitted, std_error = fit_reference_spline(x, y, 7)
    assert band.fitted_rating.to_numpy() == pytest.approx(fitted, abs=5e-3)
    assert band.std_error.to_numpy() == pytest.approx(std_error, rel=1e-2)


def test_year_trend_band_covers_every_rated_year(spark, odd_dir, empty_dir):
    rows = exploration.year_trend_band(spark, odd_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            row[:3]
            for row in connect_duckdb(odd_dir)
            .sql(exploration_sql.YEAR_TREND)
            .fetchall()
        ],
    )
    assert all(row.lower_bound < row.fitted_rating < row.upper_bound for row in rows)
    assert sum(
        row.n_ratings * (row.mean_rating - row.fitted_rating) for row in rows
    ) == pytest.approx(0, abs=1e-6)
    assert exploration.year_trend_band(spark, empty_dir).count() == 0
