"""Rating trends by release year, rating month and movie age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from starfit.functions.times import is_valid_timestamp, utc_date
from starfit.operators.ratings import (
    join_movie_attributes,
    aggregate_ratings,
    roll_up,
    usable,
    with_mean,
)
from starfit.operators.smoothing import fit_local_regression, fit_spline_with_band
from starfit.sources.scratch import checkpoint


def smooth_yearly_means(yearly_totals: DataFrame, radius: int = 10) -> DataFrame:
    """Compute each release year's mean rating and smooth it with a local regression over nearby years."""
    means = checkpoint(with_mean(yearly_totals.filter("release_year IS NOT NULL")))
    points = means.selectExpr("release_year AS x", "n_ratings AS n", "mean_rating AS y")
    smoothed = fit_local_regression(points, points, radius).toDF(
        "release_year", "smoothed_rating"
    )
    return means.join(smoothed, "release_year").select(
        "release_year", "n_ratings", "mean_rating", "smoothed_rating"
    )


def fit_year_spline(
    ratings: DataFrame,
    movies: DataFrame,
    n_knots: int = 10,
    single_ratings: bool = False,
) -> DataFrame:
    """Fit a spline of rating on release year, with a 95% confidence band, evaluated at each year that has ratings.

    By default each rating is replaced by its year's mean, so the band reflects only the residuals of the yearly means.
    With `single_ratings`, individual ratings are used, and the much wider band includes within-year variance.
    """
    within_year_ss = (
        "greatest(sum(squares) - pow(sum(total), 2) / sum(n), 0)"
        if single_ratings
        else "0D"
    )
    by_movie = (
        usable(ratings)
        .groupBy("movie_id")
        .agg(
            expr("count(*) AS n"),
            expr("sum(rating) AS total"),
            expr("sum(rating * rating) AS squares"),
        )
    )
    with_year = join_movie_attributes(by_movie, movies, "release_year").filter(
        "release_year IS NOT NULL"
    )
    points = with_year.groupBy(expr("release_year AS x")).agg(
        expr("sum(n) AS n"),
        expr("sum(total) / sum(n) AS y"),
        expr(f"{within_year_ss} AS scatter"),
    )
    return fit_spline_with_band(points, n_knots).toDF(
        "release_year",
        "n_ratings",
        "mean_rating",
        "fitted_rating",
        "std_error",
        "lower_bound",
        "upper_bound",
    )


def compute_monthly_trend(ratings: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute rating count, distinct users and mean rating per UTC month, plus a trailing mean over calendar months."""
    with_date = (
        usable(ratings)
        .filter(is_valid_timestamp("rated_at"))
        .withColumn("day", utc_date("rated_at"))
    )
    by_user = aggregate_ratings(
        with_date.selectExpr("*", "year(day) * 12 + month(day) - 1 AS month"),
        "month",
        "user_id",
    )
    # The unpartitioned window is safe: the years 1970 to 9999 span fewer than 100,000 months.
    trailing_window = f"OVER (ORDER BY month RANGE {trailing_months - 1} PRECEDING)"
    return roll_up(by_user, "month", members="n_users").selectExpr(
        "format_string('%04d-%02d', month DIV 12, month % 12 + 1) AS rating_month",
        "n_ratings",
        "n_users",
        "rating_sum / n_ratings AS mean_rating",
        f"sum(rating_sum) {trailing_window} / sum(n_ratings) {trailing_window} AS trailing_mean",
    )


def summarize_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, distinct movies and mean rating by the movie's age in years at the time of rating."""
    with_year = (
        usable(ratings)
        .filter(is_valid_timestamp("rated_at"))
        .withColumn("rated_year", year(utc_date("rated_at")))
    )
    by_movie = join_movie_attributes(
        aggregate_ratings(with_year, "movie_id", "rated_year"), movies, "release_year"
    )
    with_age = by_movie.filter("release_year IS NOT NULL").selectExpr(
        "*", "rated_year - release_year AS age_years"
    )
    return with_mean(roll_up(with_age, "age_years", members="n_movies"))
