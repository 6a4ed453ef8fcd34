"""Error analysis queries for models fitted on `ratings` and evaluated on `probe_ratings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.analysis import diagnostics
from starfit.models.fitting import fit_model, fit_movie_user
from starfit.models.recipes import build_sequential_recipe
from starfit.sources.dataset import Dataset


def error_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE and bias by genre combination and by the number of training ratings per movie or user."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.error_by_segment(
        fit_movie_user(dataset.ratings), dataset.probe_ratings, dataset.movies
    )


def cold_start_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise cold starts by grouping test rows on which of their keys are missing from the training set."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.summarize_cold_starts(
        dataset.ratings, dataset.probe_ratings, dataset.movies
    )


def cold_start_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute prediction error for unseen users and movies, falling back to the available effects.

    Genre and year effects are fitted first so that they capture the signal available for unrated movies.
    """
    dataset = Dataset(spark, sf_dir)
    model = fit_model(
        dataset.ratings,
        build_sequential_recipe(["genres", "year", "movie", "user"]),
        dataset.movies,
    )
    return diagnostics.compute_fallback_errors(model, dataset.probe_ratings)


def prediction_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per quarter-star bin, with RMSE before and after clipping to the scale."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.compute_calibration(
        fit_movie_user(dataset.ratings), dataset.probe_ratings
    )


def largest_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 predictions with the largest absolute error."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.get_largest_errors(
        fit_movie_user(dataset.ratings), dataset.probe_ratings, dataset.movies
    )


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.compute_error_quantiles(
        fit_movie_user(dataset.ratings), dataset.probe_ratings
    )


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's pairwise concordance between the predicted and actual rankings of their test movies."""
    dataset = Dataset(spark, sf_dir)
    return diagnostics.compute_ranking_concordance(
        fit_model(dataset.ratings, build_sequential_recipe(["movie"])),
        dataset.probe_ratings,
    )
