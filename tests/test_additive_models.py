"""Tests for single-pass additive models and penalty search, mostly on a hand-computed example."""

import numpy as np
import pytest

from starfit.models.additive import AdditiveModel
from starfit.models.blend import fit_blend_weights
from starfit.models.fitting import fit_model
from starfit.models.recipes import (
    FOUR_TERMS,
    build_final_recipe,
    penalty_grid,
    build_sequential_recipe,
)
from starfit.models.search import (
    refine_penalty,
    search_movie_user,
    search_nested_models,
)
from starfit.queries import selection, shared_sql
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_movies_df,
    make_ratings_df,
    collect_tuples,
)
from tests.samples import TINY_MOVIES, TINY_TEST, TINY_TRAIN


@pytest.fixture
def tiny(spark):
    return (
        make_ratings_df(spark, TINY_TRAIN),
        make_ratings_df(spark, TINY_TEST),
        make_movies_df(spark, TINY_MOVIES),
    )


def collect_effects(model, term):
    return [row[-1] for row in sorted(model.effects[term].table.collect())]


def test_term_order_penalties_and_mu_are_configurable(tiny):
    model = fit_model(
        tiny[0],
        build_sequential_recipe(["user", "movie"], {"user": 2, "movie": 0}),
        mu=3,
    )
    assert collect_effects(model, "user") == pytest.approx([3 / 4, 0, 0, 1 / 3])
    assert collect_effects(model, "movie") == pytest.approx([5 / 4, 11 / 36, -5 / 4])


@pytest.mark.parametrize(
    ("terms", "penalty"),
    [
        (["movie"], -1),
        (["movie"], float("nan")),
        (["director"], 1),
        (["user", "movie", "user"], 1),
    ],
)
def test_rejects_invalid_recipes(terms, penalty):
    with pytest.raises(ValueError):
        build_sequential_recipe(terms, penalty)


def test_rejects_negative_grid_values_and_missing_catalogue(tiny):
    with pytest.raises(ValueError, match="negative"):
        search_movie_user(*tiny[:2], [1, -1])
    with pytest.raises(ValueError, match="genres"):
        fit_model(tiny[0], build_sequential_recipe(["genres"]))


def test_save_and_load_preserve_predictions(spark, tiny, tmp_path):
    train_df, test_df, movies_df = tiny
    model = fit_model(train_df, build_final_recipe(1), movies_df)
    model.save(str(tmp_path))
    loaded = AdditiveModel.load(spark, str(tmp_path))
    assert loaded.penalties == {"movie": 1, "user": 1, "genres": 1, "year": 14}
    assert_same_rows(
        loaded.predict(test_df).collect(), model.predict(test_df).collect(), tolerance=0
    )
    assert loaded.predict(test_df).where("prediction IS NULL").count() == 2


def test_penalty_grid_uses_exact_decimal_steps():
    assert penalty_grid(0, 10, 0.1) == [index / 10 for index in range(101)]
    assert penalty_grid(1, 2, 0.3) == [1.0, 1.3, 1.6, 1.9]


def test_perfect_fit_has_zero_rmse_and_ties_select_first_penalty(spark):
    additive_df = make_ratings_df(
        spark,
        [
            (user, movie, 0.7 * user + 0.1 * movie)
            for user in range(3)
            for movie in range(7)
        ],
    )
    assert search_movie_user(additive_df, additive_df, [0, 1]).first().rmse == 0
    tied_df = make_ratings_df(spark, [(1, 1, 0.1), (1, 1, 0.7), (1, 1, 0.3)])
    assert [
        row.is_best for row in search_movie_user(tied_df, tied_df, range(4)).collect()
    ] == [True, False, False, False]


def test_job_count_does_not_scale_with_grid_size(spark, tiny):
    def count_jobs(grid_size):
        spark.sparkContext.setJobGroup(f"grid of {grid_size}", "")
        search_movie_user(*tiny[:2], range(grid_size)).collect()
        search_nested_models(*tiny, [4], range(grid_size)).collect()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"grid of {grid_size}")
        )

    assert 0 < count_jobs(12) <= count_jobs(2) + 2


def make_reference_error_fn(data_dir):
    """Return a function that uses pandas to compute the movie-user model's test RMSE for a given penalty."""
    train_pdf, test_pdf = (
        connect_duckdb(data_dir).sql(query).df()
        for query in (shared_sql.TRAIN, shared_sql.PROBE)
    )
    mu = train_pdf.rating.mean()

    def compute_rmse(penalty):
        train_residuals = train_pdf.rating - mu
        test_residuals = test_pdf.rating - mu
        for key in ("movie_id", "user_id"):
            effect = train_residuals.groupby(train_pdf[key]).sum() / (
                train_residuals.groupby(train_pdf[key]).size() + penalty
            )
            train_residuals = train_residuals - train_pdf[key].map(effect)
            test_residuals = test_residuals - test_pdf[key].map(effect)
        return np.sqrt((test_residuals**2).mean())

    return compute_rmse


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_refined_penalty_is_no_worse_than_grid_search(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    (result,), reference_rmse = selection.refine_penalty(
        spark, data_dir
    ).collect(), make_reference_error_fn(data_dir)
    assert result.rmse == pytest.approx(reference_rmse(result.penalty), abs=1e-12)
    candidate_penalties = np.r_[
        np.linspace(0, 15, 61),
        np.clip(result.penalty + np.linspace(-0.05, 0.05, 21), 0, 15),
    ]
    assert result.rmse <= min(map(reference_rmse, candidate_penalties)) + 1e-12


def test_refine_penalty_handles_boundary_optima_and_empty_input(spark, tiny, empty_dir):
    train_df = tiny[0]
    assert (
        refine_penalty(
            train_df, train_df.selectExpr("user_id", "movie_id", "7 - rating AS rating")
        )
        .first()
        .penalty
        == 15
    )
    assert (
        refine_penalty(
            train_df,
            train_df.selectExpr("user_id", "movie_id", "3 * rating - 7 AS rating"),
        )
        .first()
        .penalty
        == 0
    )
    constant_df = make_ratings_df(spark, [(1, 1, 3.0)])
    assert collect_tuples(refine_penalty(constant_df, constant_df)) == [(0, 0, 1)]
    assert collect_tuples(selection.refine_penalty(spark, empty_dir)) == [
        (None, None, 0)
    ]


def assert_least_squares(result_df, observations):
    design_matrix = np.c_[np.ones(len(observations)), np.array(observations)[:, :-1]]
    target = np.array(observations)[:, -1]
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=1e-10)[0]
    rmse = np.sqrt(np.mean((target - design_matrix @ coefficients) ** 2))
    expected = [
        (term, value, len(target), rmse)
        for term, value in zip(("intercept", *FOUR_TERMS), coefficients)
    ]
    assert_same_rows(result_df.collect(), expected, tolerance=1e-7)


@pytest.mark.parametrize("catalogue", [TINY_MOVIES, []])
@pytest.mark.parametrize("test_rows", [TINY_TRAIN, TINY_TEST, TINY_TEST[:1]])
def test_blend_uses_minimum_norm_solution_for_collinear_effects(
    spark, catalogue, test_rows
):
    model = fit_model(
        make_ratings_df(spark, TINY_TRAIN),
        build_sequential_recipe(FOUR_TERMS),
        make_movies_df(spark, catalogue),
    )
    test_df = make_ratings_df(spark, test_rows)
    observations = (
        model.scored(test_df)
        .select(*(f"{term}_effect" for term in FOUR_TERMS), "rating")
        .collect()
    )
    assert_least_squares(fit_blend_weights(model, test_df), observations)
