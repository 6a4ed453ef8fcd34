"""Exploratory queries that profile the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.analysis import profiles, sketches, trends
from starfit.operators import components
from starfit.operators.ratings import with_mean
from starfit.sources.dataset import Dataset


def movie_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie, ranked by descending mean."""
    dataset = Dataset(spark, sf_dir)
    return profiles.compute_movie_popularity(dataset.ratings, dataset.movies)


def user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user, ranked by descending mean."""
    return profiles.compute_user_activity(Dataset(spark, sf_dir).ratings)


def genre_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank genre combinations by mean rating, including the rating count for each."""
    dataset = Dataset(spark, sf_dir)
    return profiles.rank_genres(dataset.ratings, dataset.movies)


def release_year_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating count and mean rating for every release year, flagging the year with the most ratings."""
    dataset = Dataset(spark, sf_dir)
    return profiles.flag_peak_year(
        with_mean(profiles.aggregate_by_release_year(dataset.ratings, dataset.movies))
    )


def year_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings per release year, excluding the year with the most ratings."""
    dataset = Dataset(spark, sf_dir)
    return profiles.exclude_peak_year(
        profiles.aggregate_by_release_year(dataset.ratings, dataset.movies)
    )


def year_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth the mean rating per release year using local regression weighted by rating count."""
    dataset = Dataset(spark, sf_dir)
    return trends.smooth_yearly_means(
        profiles.aggregate_by_release_year(dataset.ratings, dataset.movies)
    )


def year_trend_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a penalised spline to the release-year mean of each rating, with a 95% confidence band."""
    dataset = Dataset(spark, sf_dir)
    return trends.fit_year_spline(dataset.ratings, dataset.movies)


def movie_stats_per_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the movie's rating count and mean rating to each rating row."""
    dataset = Dataset(spark, sf_dir)
    df = profiles.with_movie_stats(dataset.ratings, dataset.movies)
    return df.select(
        "movie_id", "user_id", "rating", "title", "n_ratings", "mean_rating"
    )


def user_stats_per_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the user's rating count and mean rating to each rating row."""
    dataset = Dataset(spark, sf_dir)
    df = profiles.with_user_stats(dataset.ratings, dataset.movies)
    return df.select(
        "user_id", "movie_id", "rating", "title", "n_ratings", "mean_rating"
    )


def year_mean_per_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the release year's mean rating to each rating row."""
    dataset = Dataset(spark, sf_dir)
    df = profiles.with_year_mean(dataset.ratings, dataset.movies)
    return df.select("user_id", "movie_id", "rating", "release_year", "mean_rating")


def spread_by_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dispersion of movie and user mean ratings, bucketed by rating count."""
    return profiles.compute_dispersion_by_support(Dataset(spark, sf_dir).ratings)


def monthly_rating_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rating count, active users and mean rating per month, with a 12-month trailing mean."""
    return trends.compute_monthly_trend(Dataset(spark, sf_dir).ratings)


def movie_age_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean rating by movie age at the time of rating."""
    dataset = Dataset(spark, sf_dir)
    return trends.summarize_by_movie_age(dataset.ratings, dataset.movies)


def rating_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph."""
    return components.find_rating_components(Dataset(spark, sf_dir).ratings)


def approx_distinct_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct user counts per genre combination, per release year and overall."""
    dataset = Dataset(spark, sf_dir)
    return sketches.estimate_distinct_users(dataset.ratings, dataset.movies)


def approx_frequent_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find movies that account for at least 0.5% of all ratings."""
    dataset = Dataset(spark, sf_dir)
    return sketches.find_frequent_movies(dataset.ratings, dataset.movies)
