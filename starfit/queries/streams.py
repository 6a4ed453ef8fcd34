"""Queries that run a streaming job to completion over an input table and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.models.fitting import fit_model, fit_movie_user
from starfit.models.recipes import FOUR_TERMS, build_sequential_recipe
from starfit.sources.dataset import Dataset
from starfit.sources.scratch import new_scratch_path
from starfit.streaming import charts, effects, ingest, scoring


def stream_ingest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw rating files as a stream and return the typed table."""
    output_path = new_scratch_path(spark, "stream")
    ingest.start_ingest(
        spark, Dataset(spark, sf_dir).unpack("rating_lines"), output_path
    ).awaitTermination()
    return ingest.read_ingested_lines(spark, output_path).typed


def stream_movie_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each movie's rating count, mean and regularized effect from the `ratings` stream."""
    output_path = new_scratch_path(spark, "stream")
    effects.start_movie_effects(
        spark, Dataset(spark, sf_dir).arrivals("ratings"), output_path
    ).awaitTermination()
    return effects.current_movie_effects(spark, output_path)


def stream_user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update user effects from the `new_ratings` stream, holding movie effects fixed."""
    dataset = Dataset(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream")
    effects.start_user_effects(
        fit_movie_user(dataset.ratings), dataset.arrivals("new_ratings"), output_path
    ).awaitTermination()
    return effects.current_user_effects(spark, output_path)


def stream_score_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every row of the `new_ratings` stream with a saved four-effect model."""
    dataset = Dataset(spark, sf_dir)
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "stream")
    fit_model(
        dataset.ratings, build_sequential_recipe(FOUR_TERMS), dataset.movies
    ).save(model_path)
    scoring.start_scoring(
        spark, model_path, dataset.arrivals("new_ratings"), output_path
    ).awaitTermination()
    return scoring.scored_ratings(spark, output_path)


def stream_error_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track a fixed model's daily error and coverage on the `new_ratings` stream."""
    dataset = Dataset(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream")
    scoring.start_error_monitor(
        fit_movie_user(dataset.ratings), dataset.arrivals("new_ratings"), output_path
    ).awaitTermination()
    return scoring.read_daily_errors(spark, output_path)


def stream_weekly_top_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each week's top ten movies by rating count from the `ratings` stream."""
    dataset = Dataset(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream")
    charts.start_weekly_top_movies(
        dataset.movies, dataset.arrivals("ratings"), output_path
    ).awaitTermination()
    return charts.weekly_charts(spark, output_path)
