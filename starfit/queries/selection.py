"""Model selection and penalty tuning on `ratings` (train), `probe_ratings` (test) and `new_ratings` (holdout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.analysis import comparisons
from starfit.analysis.bootstrap import bootstrap_regularization_gain
from starfit.models import search
from starfit.models.additive import GlobalMean
from starfit.models.leaderboard import RatingSets, build_leaderboard
from starfit.models.recipes import penalty_grid
from starfit.models.temporal import backtest_by_year
from starfit.plans.study import record_baselines
from starfit.sources.dataset import Dataset
from starfit.sources.scratch import new_scratch_path


def baseline_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the three unregularized baselines and return the metrics recorded in the results ledger."""
    dataset = Dataset(spark, sf_dir)
    metrics_df = record_baselines(
        dataset.ratings, dataset.probe_ratings, new_scratch_path(spark, "ledger")
    )
    return metrics_df.select("step", "model", "rmse", "n_scored", "n_total")


def leaderboard_on_given_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and compare the study's seven models on existing train, test and holdout splits."""
    dataset = Dataset(spark, sf_dir)
    splits = RatingSets(
        dataset.ratings,
        dataset.probe_ratings,
        dataset.new_ratings,
        GlobalMean.of(dataset.ratings),
        dataset.movies,
    )
    return build_leaderboard(splits).selectExpr(
        "step", "IF(step = 1, 0, penalty) AS penalty", "rmse", "n_scored"
    )


def common_rows_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate nested models with zero to four effects on the same test rows."""
    dataset = Dataset(spark, sf_dir)
    return comparisons.compare_nested_models(
        dataset.ratings, dataset.probe_ratings, dataset.movies
    )


def effect_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each effect's contribution by refitting the model without it."""
    dataset = Dataset(spark, sf_dir)
    return comparisons.run_ablation(
        dataset.ratings, dataset.probe_ratings, dataset.movies
    )


def effect_order_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE for every fitting order of the four effects."""
    dataset = Dataset(spark, sf_dir)
    return comparisons.compare_fitting_orders(
        dataset.ratings, dataset.probe_ratings, dataset.movies
    )


def sweep_movie_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the movie + user model's RMSE for 101 penalties from 0 to 10."""
    dataset = Dataset(spark, sf_dir)
    return search.search_movie_user(
        dataset.ratings, dataset.probe_ratings, penalty_grid(0, 10, 0.1)
    )


def sweep_genre_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of the three- and four-effect models for penalties 0 to 15."""
    dataset = Dataset(spark, sf_dir)
    return search.search_nested_models(
        dataset.ratings, dataset.probe_ratings, dataset.movies, (3, 4), range(16)
    )


def separate_penalty_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE for every combination of movie and user penalties from 0 to 10."""
    dataset = Dataset(spark, sf_dir)
    return search.search_separate_penalties(
        dataset.ratings, dataset.probe_ratings, range(11), range(11)
    )


def kfold_penalty_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate penalties 0 to 10 with five-fold cross-validation instead of a single split."""
    return search.cross_validate(Dataset(spark, sf_dir).ratings, range(11))


def refine_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best real-valued penalty between 0 and 15 for the movie and user model."""
    dataset = Dataset(spark, sf_dir)
    return search.refine_penalty(dataset.ratings, dataset.probe_ratings)


def estimate_penalties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate movie and user penalties from variance components, without a grid search or test set."""
    return search.estimate_penalties(Dataset(spark, sf_dir).ratings)


def clean_holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure out-of-sample error without leakage: tune on the test set, refit, and score the holdout once."""
    dataset = Dataset(spark, sf_dir)
    return search.tune_and_evaluate_holdout(
        dataset.ratings,
        dataset.probe_ratings,
        dataset.new_ratings,
        dataset.movies,
        range(11),
    )


def rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model trained on all earlier years."""
    return backtest_by_year(Dataset(spark, sf_dir).ratings)


def bootstrap_rmse_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the RMSE improvement from regularization on the test set and 200 bootstrap resamples of it."""
    dataset = Dataset(spark, sf_dir)
    return bootstrap_regularization_gain(dataset.ratings, dataset.probe_ratings)
