"""Rating distributions by movie, user, genre and release year. Only usable ratings are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit

from starfit.functions.formulas import support_band
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ranking import number_rows
from starfit.operators.ratings import (
    catalogue_of,
    join_movie_attributes,
    aggregate_ratings,
    roll_up,
    usable,
    with_mean,
)
from starfit.session import run_concurrently


def movie_totals(ratings: DataFrame, movies: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate ratings by movie and join its attributes. Coarser profiles roll this up to avoid joining raw ratings."""
    return join_movie_attributes(
        aggregate_ratings(usable(ratings), "movie_id"), movies, *attributes
    )


def rank_by_mean(totals: DataFrame, key: str) -> DataFrame:
    """Add `mean_rating` and rank groups by it in descending order. Ties are broken by `key`, nulls last."""
    return number_rows(with_mean(totals), [desc("mean_rating"), asc_nulls_last(key)])


def compute_movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's title, rating count and mean rating, ranked by descending mean."""
    totals = movie_totals(ratings, movies, "title")
    return rank_by_mean(
        totals.select("movie_id", "title", "n_ratings", "rating_sum"), "movie_id"
    )


def compute_user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, distinct movie count and mean rating, ranked by descending mean."""
    pair_totals = aggregate_ratings(usable(ratings), "user_id", "movie_id")
    return rank_by_mean(roll_up(pair_totals, "user_id", members="n_movies"), "user_id")


def rank_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank genre combinations by mean rating. The full string is the grouping key, so 'A|B' and 'B|A' differ."""
    return rank_by_mean(
        roll_up(movie_totals(ratings, movies, "genres"), "genres"), "genres"
    )


def aggregate_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by release year. Four-character years limit the result to about 11,000 rows."""
    return roll_up(movie_totals(ratings, movies, "release_year"), "release_year")


def flag_peak_year(yearly_totals: DataFrame) -> DataFrame:
    """Add `is_busiest` to flag the single year with the most ratings. Ties go to the earliest year, nulls last."""
    return yearly_totals.selectExpr(
        "*",
        "row_number() OVER (ORDER BY n_ratings DESC, release_year NULLS LAST) = 1 AS is_busiest",
    )


def exclude_peak_year(yearly_totals: DataFrame) -> DataFrame:
    """Return rating counts by release year, excluding the peak year, which would dominate a chart."""
    return (
        flag_peak_year(yearly_totals)
        .filter("NOT is_busiest")
        .select("release_year", "n_ratings")
    )


def with_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich each rating with its movie's title, rating count and mean rating.

    Like the next two functions, this joins aggregates back to the rows: a window would sort a whole group in one task.
    """
    stats = Lookup.of(with_mean(movie_totals(ratings, movies, "title")), "movie_id")
    return attach(usable(ratings), stats.expecting("n_ratings"))


def with_user_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich each rating with its movie's title and its user's rating count and mean rating."""
    titles, stats = run_concurrently(
        ratings.sparkSession,
        lambda: catalogue_of(movies, "title"),
        lambda: Lookup.of(
            with_mean(aggregate_ratings(usable(ratings), "user_id")), "user_id"
        ),
    )
    return attach(usable(ratings), stats.expecting("n_ratings"), titles)


def with_year_mean(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich each rating with its movie's release year and that year's mean rating."""
    by_movie = Lookup.of(movie_totals(ratings, movies, "release_year"), "movie_id")
    by_year = Lookup.of(
        with_mean(roll_up(by_movie.table, "release_year")), "release_year"
    )
    return attach(
        usable(ratings),
        by_movie.expecting("n_ratings").select("release_year"),
        by_year.select("mean_rating"),
    )


def compute_dispersion_by_support(ratings: DataFrame) -> DataFrame:
    """Compute the dispersion of movie and user mean ratings, bucketed by rating count in powers of two.

    Variance at low support is mostly noise, which is why effects are regularized.
    """
    movie_means, user_means = (
        with_mean(aggregate_ratings(usable(ratings), f"{entity}_id")).withColumn(
            "entity", lit(entity)
        )
        for entity in ("movie", "user")
    )
    by_band = movie_means.union(user_means).groupBy(
        "entity", expr(f"{support_band('n_ratings')} AS support_band")
    )
    return by_band.agg(
        expr("count(*) AS n_entities"),
        expr("sum(n_ratings) AS n_ratings"),
        expr("avg(mean_rating) AS mean_of_means"),
        expr("stddev_samp(mean_rating) AS sd_of_means"),
    )
