"""Models and evaluations based on rating timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starfit.functions.formulas import double, rmse
from starfit.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    is_valid_timestamp,
    period_index,
    utc_date,
)
from starfit.models.additive import AdditiveModel
from starfit.models.fitting import fit_model
from starfit.models.recipes import (
    DEFAULT_PENALTY,
    validate_penalty,
    build_sequential_recipe,
)
from starfit.operators.lookup import (
    Lookup,
    attach,
    join_around_shuffle,
    repartition_by_size,
    split_by_skew,
)
from starfit.operators.ratings import aggregate_ratings, roll_up, usable
from starfit.operators.smoothing import fit_local_regression
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint


def week_effects(
    train: DataFrame, test: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each training week's effect, fitted after movie and user, and the test RMSE with and without it."""
    train, test = (
        df.withColumn("week_index", period_index("rated_at", SECONDS_PER_WEEK))
        for df in (train, test)
    )
    model = fit_model(
        train, build_sequential_recipe(("movie", "user", "week"), penalty)
    )
    errors = (
        model.scored(test)
        .groupBy("week_index")
        .agg(
            expr("count(*) AS n_scored"),
            expr(f"{rmse('prediction - week_effect')} AS rmse_without"),
            expr(f"{rmse('prediction')} AS rmse_with"),
        )
    )
    return attach(
        model.effects["week"].table, Lookup.of(errors, "week_index").one_to_one()
    ).selectExpr(
        "week_index",
        "week_n AS n_ratings",
        "week_effect",
        "coalesce(n_scored, 0) AS n_scored",
        "rmse_without",
        "rmse_with",
    )


def predict_with_drift(
    model: AdditiveModel, train: DataFrame, test: DataFrame, radius_days: int = 365
) -> DataFrame:
    """Predict the usable test rows, correcting for drift with a local regression of training residuals by day.

    `prediction` is null for rows with no timestamp, or with no training rows less than `radius_days` away.
    """
    day = period_index("rated_at", SECONDS_PER_DAY).alias("x")
    # Shuffling a day index is cheaper than shuffling a full timestamp.
    scored_train = model.scored(train.filter("rated_at IS NOT NULL").select("*", day))
    daily_residuals = scored_train.groupBy("x").agg(
        expr("count(*) AS n"), expr("avg(rating - prediction) AS y")
    )
    test_with_day = usable(test).select("*", day)
    drift = Lookup.of(
        fit_local_regression(
            daily_residuals, test_with_day.select("x").distinct(), radius_days
        ),
        "x",
    )
    predictions = attach(
        model.predict(usable(test)).select("*", day), drift.meeting(test_with_day)
    )
    return predictions.selectExpr(*test.columns, "prediction + fitted AS prediction")


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return the RMSE for each calendar year, using the movie and user model fitted on all earlier years.

    All years are fitted at once from cumulative movie totals. A rating is replicated only for the later years
    in which its user was active, since no other year's model needs that user's effect.
    """
    validate_penalty(penalty)
    valid_df = usable(ratings).filter(is_valid_timestamp("rated_at"))
    valid_df = valid_df.select(
        "user_id", "movie_id", "rating", F.year(utc_date("rated_at")).alias("year")
    )
    (non_skewed_df, skewed_df), movies = run_concurrently(
        ratings.sparkSession,
        lambda: split_by_skew(valid_df, "user_id"),
        lambda: _build_yearly_baselines(valid_df, penalty),
    )

    def add_active_years(df: DataFrame) -> DataFrame:
        repartitioned = repartition_by_size(df, movies.totals["n_ratings"], "user_id")
        return repartitioned.selectExpr(
            "*", "collect_set(year) OVER (PARTITION BY user_id) AS active_years"
        )

    by_user = _compute_yearly_errors(
        join_around_shuffle(non_skewed_df, [movies], add_active_years), penalty
    )
    if skewed_df is not None:
        activity = skewed_df.groupBy("user_id").agg(
            expr("collect_set(year) AS active_years")
        )
        by_user = by_user.union(
            _compute_yearly_errors(
                attach(skewed_df, Lookup.of(activity, "user_id"), movies), penalty
            )
        )
    n_scored_sql = "sum(nvl2(effect, n, 0))"
    return by_user.groupBy("test_year").agg(
        expr("sum(n_total) AS n_total"),
        expr(f"{n_scored_sql} AS n_scored"),
        expr(
            f"sqrt(try_divide(sum(n * (variance + pow(centre - effect, 2))), {n_scored_sql})) AS rmse"
        ),
    )


def _compute_yearly_errors(ratings: DataFrame, penalty: float) -> DataFrame:
    """For each user and active year, compute the user effect from earlier years and that year's residual moments."""
    residuals = (
        ratings.selectExpr("*", "explode(active_years) AS test_year")
        .filter("test_year >= year")
        .selectExpr(
            "*",
            "year = test_year AS is_test",
            "rating - expected[array_position(years, test_year) - 1] AS r",
        )
    )
    return residuals.groupBy("user_id", "test_year").agg(
        expr(
            f"try_divide(sum(IF(is_test, NULL, r)), count_if(NOT is_test) + {double(penalty)}) AS effect"
        ),
        expr("count_if(is_test) AS n_total"),
        expr("count(IF(is_test, r, NULL)) AS n"),
        expr("avg(IF(is_test, r, NULL)) AS centre"),
        expr("var_pop(IF(is_test, r, NULL)) AS variance"),
    )


def _build_yearly_baselines(ratings: DataFrame, penalty: float) -> Lookup:
    """Build a per-movie lookup of yearly baseline predictions.

    `years` starts at the year of the movie's first rating. For each year, `expected` holds mu plus the movie
    effect, both fitted on earlier years.

    Valid timestamps span 8,030 years, which bounds the size of the yearly totals, the window and the arrays.
    """
    totals = checkpoint(aggregate_ratings(ratings, "movie_id", "year"))
    means, running_count, running_sum = [], 0, 0.0
    for year, n_ratings, rating_sum in sorted(roll_up(totals, "year").collect()):
        means.append(
            f"struct({year}, {double(running_sum / running_count if running_count else None)})"
        )
        running_count = running_count + n_ratings
        running_sum = running_sum + rating_sum
    window_sql = "OVER (PARTITION BY movie_id ORDER BY year)"
    yearly_baselines = (
        totals.selectExpr(
            "*",
            f"sum(n_ratings) {window_sql} AS n",
            f"sum(rating_sum) {window_sql} AS total",
        )
        .selectExpr("*", f"lead(year, 1, 10000) {window_sql} AS next_year")
        .selectExpr(
            "*",
            f"inline(CAST(array({', '.join(means)}) AS ARRAY<STRUCT<test_year INT, mu DOUBLE>>))",
        )
        .filter(
            "(test_year > year AND test_year <= next_year) OR (test_year = year AND n = n_ratings)"
        )
        .selectExpr(
            "*",
            f"IF(test_year > year, mu + (total - n * mu) / (n + {double(penalty)}), NULL) AS value",
        )
    )
    by_movie = yearly_baselines.groupBy("movie_id").agg(
        expr("collect_list(struct(test_year, value)) AS list"), expr("max(n) AS n")
    )
    table = by_movie.selectExpr(
        "movie_id", "n", "list.test_year AS years", "list.value AS expected"
    )
    movies = Lookup.of(table, "movie_id", n_ratings="coalesce(sum(n), 0)")
    return movies.expecting("n").popular_by("n").select("years", "expected")
