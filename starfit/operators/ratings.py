"""Common first steps for jobs: filtering ratings, joining movie attributes and aggregating by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.titles import release_year
from starfit.operators.lookup import Lookup, attach
from starfit.sources.schemas import IS_USABLE_RATING

MOVIE_ATTRIBUTES = ("title", "genres", "release_year")


def usable(ratings: DataFrame) -> DataFrame:
    """Filter to rows with a user, a movie and a rating. Duplicates and out-of-range ratings are kept."""
    return ratings.filter(IS_USABLE_RATING)


def select_movie_attributes(movies: DataFrame, *attributes: str) -> DataFrame:
    """Select `movie_id` and the given `MOVIE_ATTRIBUTES` (default: all). The year is parsed per movie, not per rating."""
    return movies.withColumn("release_year", release_year()).select(
        "movie_id", *(attributes or MOVIE_ATTRIBUTES)
    )


def catalogue_of(movies: DataFrame, *attributes: str) -> Lookup:
    """Build a lookup from `select_movie_attributes` for joining to ratings."""
    return Lookup.of(select_movie_attributes(movies, *attributes), "movie_id")


def join_movie_attributes(
    df: DataFrame, movies: DataFrame, *attributes: str
) -> DataFrame:
    """Like `enrich_with_movies`, for a table with only a few rows per movie, where a plain join cannot be skewed."""
    return df.join(select_movie_attributes(movies, *attributes), "movie_id", "left")


def join_movie_attributes_small(
    df: DataFrame, movies: DataFrame, *attributes: str
) -> DataFrame:
    """Like `join_movie_attributes`, for a small table. A semi join filters `movies` during the scan."""
    lookup = Lookup.of(df, "movie_id").one_to_one()
    return join_movie_attributes(
        lookup.table, attach(movies, lookup.select(), how="left_semi"), *attributes
    )


def enrich_with_movies(df: DataFrame, movies: DataFrame, *attributes: str) -> DataFrame:
    """Left join movie attributes to every row; they are null where `movie_id` is null or unmatched."""
    return attach(df, catalogue_of(movies, *attributes))


def aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_ratings` and `rating_sum` per group. Unlike means, these can be re-aggregated with `roll_up`."""
    return ratings.groupBy(*keys).agg(
        expr("count(*) AS n_ratings"), expr("sum(rating) AS rating_sum")
    )


def roll_up(totals: DataFrame, *keys: str, members: str | None = None) -> DataFrame:
    """Roll up `aggregate_ratings` output to a coarser grain; `members` names an optional subgroup count column."""
    sum_exprs = ["sum(n_ratings) AS n_ratings", "sum(rating_sum) AS rating_sum"]
    return totals.groupBy(*keys).agg(
        *map(expr, sum_exprs + ([f"count(*) AS {members}"] if members else []))
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace `rating_sum` with `mean_rating`."""
    return totals.selectExpr(
        "* EXCEPT (rating_sum)", "rating_sum / n_ratings AS mean_rating"
    )
