"""Error diagnostics for a fitted model on test ratings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.analysis.audit import HIGHEST_RATING, LOWEST_RATING, preview
from starfit.functions.formulas import round_score, double, rmse, support_band
from starfit.models.additive import AdditiveModel, join_term_tables
from starfit.models.recipes import FOUR_TERMS, MOVIE_USER, TERM_KEYS
from starfit.operators.concordance import count_concordant_pairs
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import (
    catalogue_of,
    join_movie_attributes_small,
    enrich_with_movies,
    aggregate_ratings,
    usable,
)
from starfit.session import run_concurrently
from starfit.sources.schemas import RATING_COLUMNS


def error_by_segment(
    model: AdditiveModel, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute RMSE and bias by genre combination and by movie and user support (training row count)."""
    scored = model.scored(
        enrich_with_movies(usable(test), movies, "genres")
    ).selectExpr(
        "genres",
        f"{support_band('movie_n')} AS movie_support",
        f"{support_band('user_n')} AS user_support",
        "prediction - rating AS error",
    )
    dimensions = ("genres", "movie_support", "user_support")
    partial_sums = scored.groupBy(*dimensions).agg(
        expr("count(*) AS n"),
        expr("sum(error) AS error"),
        expr("sum(error * error) AS squared"),
    )
    stack_args = ", ".join(f"'{name}', string({name})" for name in dimensions)
    return (
        partial_sums.selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)",
            "n",
            "error",
            "squared",
        )
        .groupBy("dimension", "segment")
        .agg(
            expr("sum(n) AS n_scored"),
            expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            expr("sum(error) / sum(n) AS bias"),
        )
    )


def summarize_cold_starts(
    train: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Summarize usable test rows by whether their movie, user, genres and year were seen in training."""

    def build_seen_lookup(df: DataFrame, term: str) -> Lookup:
        key = TERM_KEYS[term]
        return Lookup.of(
            df.select(key).distinct().selectExpr(key, f"true AS {term}_seen"), key
        )

    spark, train = train.sparkSession, usable(train)
    catalogue, seen_movies, seen_users = run_concurrently(
        spark,
        partial(catalogue_of, movies, "genres", "release_year"),
        partial(build_seen_lookup, train, "movie"),
        partial(build_seen_lookup, train, "user"),
    )
    enriched_movies = attach(seen_movies.table, catalogue)
    seen_attributes = run_concurrently(
        spark,
        partial(build_seen_lookup, enriched_movies, "genres"),
        partial(build_seen_lookup, enriched_movies, "year"),
    )
    flag_columns = [f"{term}_seen" for term in FOUR_TERMS]
    flagged = join_term_tables(
        usable(test), [seen_movies, seen_users, *seen_attributes], catalogue
    ).fillna(False, flag_columns)
    return aggregate_ratings(flagged, *flag_columns).selectExpr(
        *flag_columns,
        "n_ratings",
        "n_ratings / sum(n_ratings) OVER () AS row_share",
        "rating_sum / n_ratings AS mean_rating",
    )


def compute_fallback_errors(model: AdditiveModel, test: DataFrame) -> DataFrame:
    """Compute RMSE on all usable test rows with missing effects set to zero, alongside the global mean baseline.

    Rows are grouped by whether their movie and user were seen in training, which shows the cost of cold starts.
    """
    mu = double(model.mean.mu)
    fallback_expr = " + ".join(
        [mu, *(f"coalesce({term}_effect, 0)" for term in model.effects)]
    )
    seen_flags = (expr(f"{term}_n IS NOT NULL AS {term}_seen") for term in MOVIE_USER)
    metrics = (
        "count(*) AS n_ratings",
        f"{rmse(mu)} AS mean_only_rmse",
        f"{rmse(fallback_expr)} AS fallback_rmse",
    )
    return model.explain(usable(test)).groupBy(*seen_flags).agg(*map(expr, metrics))


def compute_hit_rates(
    recommendations: DataFrame, test: DataFrame, like_threshold: float = 4.0
) -> DataFrame:
    """Count recommendations offered, rated in `test` and liked at each rank (`place`), and compute precision@k.

    Only users with a usable test row count. A movie is liked if the user's highest test rating for it is at least `like_threshold`.
    """
    max_ratings = (
        usable(test).groupBy("user_id", "movie_id").agg(expr("max(rating) AS rating"))
    )
    test_user_recs = recommendations.join(
        usable(test).select("user_id").distinct(), "user_id", "left_semi"
    )
    counts = (
        test_user_recs.join(max_ratings, ["user_id", "movie_id"], "left")
        .groupBy("place")
        .agg(
            expr("count(*) AS n_offered"),
            expr("count(rating) AS n_rated"),
            expr(f"count_if(rating >= {double(like_threshold)}) AS n_liked"),
        )
    )
    cumulative_window = "OVER (ORDER BY place)"
    return counts.selectExpr(
        "*",
        f"sum(n_liked) {cumulative_window} / sum(n_offered) {cumulative_window} AS precision_at_place",
    )


def compute_calibration(
    model: AdditiveModel, test: DataFrame, bins_per_star: int = 4
) -> DataFrame:
    """Compare predicted and actual ratings per prediction bin, with RMSE before and after clipping to the scale."""
    clipped = f"least(greatest(prediction, {double(LOWEST_RATING)}), {double(HIGHEST_RATING)})"
    return (
        model.scored(test)
        .groupBy(
            expr(f"floor({bins_per_star} * {round_score('prediction')}) AS bin_index")
        )
        .agg(
            expr("count(*) AS n_scored"),
            expr("avg(prediction) AS mean_prediction"),
            expr("avg(rating) AS mean_rating"),
            expr(f"{rmse('prediction')} AS rmse"),
            expr(f"{rmse(clipped)} AS clipped_rmse"),
        )
    )


def get_largest_errors(
    model: AdditiveModel, test: DataFrame, movies: DataFrame, n: int = 100
) -> DataFrame:
    """Return the `n` test rows with the largest absolute error, including movie titles."""
    scored = model.scored(test).selectExpr(
        *RATING_COLUMNS,
        "prediction",
        f"-{round_score('abs(rating - prediction)')} AS fit",
    )
    largest_errors = join_movie_attributes_small(
        preview(scored, n, ("fit", *RATING_COLUMNS)), movies, "title"
    )
    return largest_errors.select("place", *RATING_COLUMNS, "title", "prediction")


def compute_error_quantiles(
    model: AdditiveModel,
    test: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate absolute error percentiles with a mergeable sketch, to a relative rank error of `rank_error`."""
    quantiles_sql = (
        f"array({', '.join(double(percentile / 100) for percentile in percentiles)})"
    )
    summary = model.scored(test).selectExpr(
        "count(*) AS n_scored",
        f"approx_percentile(abs(rating - prediction), {quantiles_sql}, {round(1 / rank_error)}) AS errors",
    )
    exploded = summary.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (index, pct)"
    )
    return exploded.selectExpr("pct", "n_scored", "errors[index] AS abs_error")


def compute_ranking_concordance(model: AdditiveModel, test: DataFrame) -> DataFrame:
    """Compute each user's fraction of differently rated test movie pairs that the movie effects rank correctly.

    Pairs with tied effects count as 0.5. Unseen users are included, since user effects do not change the ranking.
    """
    scores = (
        model.effects["movie"]
        .popular_by("movie_n")
        .select(f"{round_score('movie_effect')} AS score")
    )
    return count_concordant_pairs(usable(test), scores).selectExpr(
        "*", "(n_concordant + n_tied / 2) / n_pairs AS concordance"
    )
