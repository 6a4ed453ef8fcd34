"""Queries that validate, enrich, split and upsert typed ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.analysis import audit
from starfit.operators import splits
from starfit.operators.copies import null_safe_anti_join
from starfit.operators.ratings import (
    join_movie_attributes,
    join_movie_attributes_small,
    enrich_with_movies,
    usable,
)
from starfit.plans.deliveries import LatestRatingsTable
from starfit.sources.dataset import Dataset
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_scratch_path
from starfit.sources.store import save_table

_PAIR = ("user_id", "movie_id")


def enrich_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the movie's title, genres and release year to each rating, and persist the result."""
    dataset = Dataset(spark, sf_dir)
    return save_table(
        enrich_with_movies(dataset.ratings, dataset.movies),
        new_scratch_path(spark, "enriched"),
    )


def missing_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls in the enriched ratings, per column and in total."""
    dataset = Dataset(spark, sf_dir)
    return audit.missing_cells(dataset.ratings, dataset.movies)


def preview_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first six enriched ratings in a deterministic order, independent of file layout."""
    dataset = Dataset(spark, sf_dir)
    preview_df = join_movie_attributes_small(
        audit.preview(dataset.ratings), dataset.movies, "title", "genres"
    )
    return preview_df.select("place", *RATING_COLUMNS, "title", "genres")


def title_pattern_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count regex and literal matches of each search pattern across the titles of all rating rows."""
    dataset = Dataset(spark, sf_dir)
    title_counts = join_movie_attributes(
        dataset.ratings.groupBy("movie_id").count().toDF("movie_id", "n"),
        dataset.movies,
        "title",
    )
    return audit.count_title_patterns(title_counts, dataset.title_patterns)


def dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the size, density and mean of the ratings."""
    return audit.summarize_ratings(Dataset(spark, sf_dir).ratings)


def rating_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid rows, unmatched movie IDs, off-scale ratings, duplicates and conflicting ratings."""
    dataset = Dataset(spark, sf_dir)
    return audit.run_integrity_checks(dataset.ratings, dataset.movies)


def rating_strata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact rating quartile strata, with each stratum's sample size for a 10% and a 20% split."""
    return splits.summarize_strata(
        usable(Dataset(spark, sf_dir).ratings),
        {"holdout_quota": 0.1, "test_quota": 0.2},
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid rating to train or test, with exactly 20% of each stratum in the test set."""
    return splits.stratified_split(
        usable(Dataset(spark, sf_dir).ratings), share=0.2, seed=2
    )


def approx_stable_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split ratings three ways by hashing user and movie, so assignments stay stable as new batches arrive."""
    shares = {"holdout": 0.1, "test": 0.18, "train": 0.72}
    return splits.hash_split(
        usable(Dataset(spark, sf_dir).ratings), shares, seed=1, keys=_PAIR
    )


def covered_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a holdout set from the probe ratings, moving rows with an unseen user or movie to the training set."""
    dataset = Dataset(spark, sf_dir)
    return splits.build_covered_holdout(dataset.ratings, dataset.probe_ratings, _PAIR)


def unmatched_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of the new batch that have no match in the existing ratings."""
    dataset = Dataset(spark, sf_dir)
    return null_safe_anti_join(dataset.new_ratings, dataset.ratings)


def merge_rating_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new batch and return the latest rating per user and movie, with its merge outcome."""
    dataset = Dataset(spark, sf_dir)
    table = LatestRatingsTable(spark, new_scratch_path(spark, "current"))
    table.merge(dataset.ratings)
    return table.outcomes(table.merge(dataset.new_ratings))
