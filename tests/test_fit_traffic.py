"""Tests for shuffle overhead in fitting and scoring when the movie and user tables are too large to broadcast."""

from itertools import permutations

import pytest

from starfit.models.fitting import Fit, fit_model, fit_movie_user
from starfit.models.recipes import FOUR_TERMS, build_sequential_recipe
from starfit.models.temporal import predict_with_drift
from starfit.operators.lookup import Lookup, find_skewed_keys
from starfit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from starfit.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, settings, run_with_stage_metrics

N_RATINGS, N_MOVIES = 40_000, 10_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Return synthetic ratings from 1,000 users over 100 days, with four ratings per movie."""
    return checkpoint(
        spark.range(0, N_RATINGS, 1, 1).selectExpr(
            "pmod(xxhash64(id, 1), 1000) AS user_id",
            f"id % {N_MOVIES} AS movie_id",
            "(pmod(xxhash64(id, 2), 10) + 1) / 2 AS rating",
            "pmod(xxhash64(id, 3), 8640000) AS rated_at",
        )
    )


@pytest.fixture(scope="module")
def movies(spark):
    attribute_exprs = (
        "concat('Movie (', 1990 + id % 9, ')') AS title",
        "concat('Genre ', id % 5) AS genres",
    )
    return spark.range(N_MOVIES - 10).selectExpr("id AS movie_id", *attribute_exprs)


@pytest.fixture(autouse=True)
def limits(spark):
    with settings(
        spark,
        {
            BROADCAST_BYTES_KEY: 20_000,
            TASK_ROWS_KEY: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def test_movie_aggregates_are_joined_without_recounting(spark, ratings, movies):
    _, stages = run_with_stage_metrics(
        spark,
        lambda: fit_model(
            ratings, build_sequential_recipe(["movie", "genres"]), movies
        ),
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5.5 * N_MOVIES


def test_drift_is_added_after_shuffle(spark, ratings):
    model = fit_movie_user(ratings)
    subset_df = ratings.filter("user_id < 20")
    _, baseline_stages = run_with_stage_metrics(
        spark, lambda: checkpoint(model.predict(ratings))
    )
    _, drift_stages = run_with_stage_metrics(
        spark, lambda: checkpoint(predict_with_drift(model, subset_df, ratings))
    )
    max_drift_bytes, max_baseline_bytes = (
        max(stage.shuffleWriteBytes() for stage in stages)
        for stages in (drift_stages, baseline_stages)
    )
    assert max_drift_bytes < 1.03 * max_baseline_bytes


def test_movie_aggregates_include_only_residuals_needed_for_movie_effects(
    spark, ratings, movies
):
    recipes = [build_sequential_recipe(order) for order in permutations(FOUR_TERMS)]

    def compute_mse(fit):
        mse_exprs = (
            f"avg(pow(rating - {fit.prediction(recipe)}, 2))" for recipe in recipes
        )
        return fit.attach(ratings).selectExpr(*mse_exprs).collect()

    with settings(spark, {BROADCAST_BYTES_KEY: 10**7}):
        fit, stages = run_with_stage_metrics(
            spark, lambda: Fit(ratings, recipes, movies)
        )
        with settings(spark, {TASK_ROWS_KEY: N_RATINGS}):
            assert_same_rows(
                compute_mse(fit), compute_mse(Fit(ratings, recipes, movies))
            )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 55 * N_RATINGS


def test_finds_skewed_keys_without_shuffling_full_table(spark):
    user_counts_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "greatest(id, 1) AS user_id", "IF(id < 3, 900, 1) AS user_n"
    )
    user_lookup = Lookup.of(user_counts_df, "user_id")
    skewed_keys, stages = run_with_stage_metrics(
        spark, lambda: user_lookup.expecting("user_n").crowded.collect()
    )
    assert (
        len(skewed_keys) == 1
        and skewed_keys
        == find_skewed_keys(user_counts_df, ["user_id"], "user_n").collect()
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) < user_lookup.n_rows / 10
    )
