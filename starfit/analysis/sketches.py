"""Approximate aggregations that use mergeable sketches to avoid shuffling every user or movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.formulas import double
from starfit.operators.ratings import (
    join_movie_attributes_small,
    enrich_with_movies,
    usable,
)
from starfit.session import run_concurrently


def estimate_distinct_users(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct users per genre combination, per release year and overall.

    HyperLogLog with 2^precision registers has a relative error of about 1.04 / sqrt(2^precision): 0.8% at 14.
    Each rating is added to one (genres, year) sketch, and the sketches are merged for each of the three groupings.
    """
    sketches = (
        enrich_with_movies(usable(ratings), movies, "genres", "release_year")
        .groupBy("genres", "release_year")
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(user_id, {precision}) AS users"),
        )
    )
    stack_expr = "stack(3, 'genres', genres, 'year', string(release_year), 'all', NULL) AS (dimension, group_key)"
    default_row = ratings.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all'", "NULL", "0L", "NULL"
    )
    return (
        sketches.selectExpr(stack_expr, "n", "users")
        .union(default_row)
        .groupBy("dimension", "group_key")
        .agg(
            expr("sum(n) AS n_ratings"),
            expr("hll_sketch_estimate(hll_union_agg(users, true)) AS approx_users"),
        )
    )


def find_frequent_movies(
    ratings: DataFrame, movies: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the movies that account for at least `min_share` of the usable ratings.

    A frequent-items sketch yields at most 2 / min_share candidates with no false negatives; only those are counted.
    """
    movie_ids = usable(ratings).select("movie_id")
    (candidates,), n_total = run_concurrently(
        movie_ids.sparkSession,
        movie_ids.freqItems(["movie_id"], min_share / 2).first,
        movie_ids.count,
    )
    is_candidate = (
        f"movie_id IN ({', '.join(f'{movie_id}L' for movie_id in candidates)})"
        if candidates
        else "false"
    )
    counts = movie_ids.filter(is_candidate).groupBy("movie_id").count()
    frequent = counts.filter(f"count / {max(n_total, 1)} >= {double(min_share)}")
    return join_movie_attributes_small(frequent, movies, "title").selectExpr(
        "movie_id", "title", "count AS approx_ratings", f"{n_total}L AS n_total"
    )
