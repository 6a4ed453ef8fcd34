"""End-to-end jobs that run on a dataset's raw files (`rating_lines` and `movie_lines`)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit.plans import ingest, prepare, publish, report, study, tuning
from starfit.session import run_concurrently
from starfit.sources.dataset import Dataset
from starfit.sources.scratch import new_scratch_path


def ingest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the ratings file into typed and quarantine tables, and return one row per input line."""
    ratings_path = Dataset(spark, sf_dir).unpack("rating_lines")
    return ingest.ingest_ratings(
        spark, ratings_path, new_scratch_path(spark, "ratings")
    ).every_line


def ingest_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the movies file into typed (with release years) and quarantine tables, and return one row per input line."""
    movies_path = Dataset(spark, sf_dir).unpack("movie_lines")
    return ingest.ingest_movies(
        spark, movies_path, new_scratch_path(spark, "movies")
    ).every_line


def prepare_rating_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each enriched rating with its reproducible split assignment: train, test or holdout."""
    return prepare.prepare_sets(
        spark, *_unpack_raw_files(spark, sf_dir), new_scratch_path(spark, "sets")
    ).rows


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movie, user, genre and year profiles, title pattern counts and null count."""
    patterns = Dataset(spark, sf_dir).title_patterns
    report_version = report.write_report(
        spark,
        *_unpack_raw_files(spark, sf_dir),
        patterns,
        new_scratch_path(spark, "report"),
    )
    return report.read_profiles(report_version)


def tuning_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the RMSE curves of the four penalty grid searches, flagging the best penalty in each."""
    output = new_scratch_path(spark, "tuning")
    searches = tuning.tune(
        prepare.prepare_sets(spark, *_unpack_raw_files(spark, sf_dir), output), output
    )
    return tuning.read_tuning_curves(searches).select(
        "search_name", "grid_index", "penalty", "rmse", "n_scored", "is_best"
    )


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full study on the raw files and return the leaderboard comparing the seven models by RMSE."""
    leaderboard_df = study.run_study(
        spark, *_unpack_raw_files(spark, sf_dir), new_scratch_path(spark, "study")
    )
    return leaderboard_df.drop("penalty_tuned_on").orderBy("step")


def publish_final_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and publish the final model, and return its parameters as reloaded from storage."""
    return publish.publish_final_model(
        spark, *_unpack_raw_files(spark, sf_dir), new_scratch_path(spark, "model")
    ).parameters()


def score_final_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each holdout rating with its prediction and residual from the published final model."""
    model_dir = new_scratch_path(spark, "model")
    sets_dir = new_scratch_path(spark, "sets")
    publish.publish_final_model(
        spark, *_unpack_raw_files(spark, sf_dir), model_dir, sets_dir
    )
    return publish.score_holdout(
        spark, model_dir, sets_dir, new_scratch_path(spark, "predictions")
    ).read("predictions")


def _unpack_raw_files(spark: SparkSession, sf_dir: str) -> list[str]:
    dataset = Dataset(spark, sf_dir)
    return run_concurrently(
        spark,
        partial(dataset.unpack, "rating_lines"),
        partial(dataset.unpack, "movie_lines"),
    )
