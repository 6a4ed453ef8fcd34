"""Incremental updates to movie and user effects between refits. Late ratings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.formulas import double, regularized_mean
from starfit.models.additive import AdditiveModel
from starfit.models.recipes import DEFAULT_PENALTY, MOVIE_USER, validate_penalty
from starfit.operators.lookup import attach
from starfit.operators.ratings import usable
from starfit.sources.keyed import KeyedTable
from starfit.sources.store import VersionedStore
from starfit.streaming.runner import Pace, read_ratings_stream, start, upsert_batches

_MOVIE_TOTALS_SCHEMA = (
    "movie_id BIGINT, n_ratings BIGINT, rating_sum DOUBLE, last_rated_at BIGINT"
)
_USER_EFFECTS_SCHEMA = (
    "user_id BIGINT, n_history BIGINT, n_streamed BIGINT, effect DOUBLE"
)


def start_movie_effects(
    spark: SparkSession, input_path: str, output: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Maintain running totals per movie, upserting the rows that change in each batch."""
    totals_df = (
        usable(read_ratings_stream(spark, input_path, trigger))
        .groupBy("movie_id")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("sum(rating) AS rating_sum"),
            expr("max(rated_at) AS last_rated_at"),
        )
    )
    return start(
        spark,
        upsert_batches(
            totals_df,
            _open_movie_totals_table(spark, output),
            lambda batch_df: batch_df,
        ),
        output,
        trigger,
    )


def current_movie_effects(
    spark: SparkSession, output: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each movie's rating statistics and effect as of the last batch.

    Each rating shifts the global mean (mu) and therefore every effect. Effects are computed at read time to
    avoid rewriting all movies in every batch.
    """
    validate_penalty(penalty)
    totals_df = _open_movie_totals_table(spark, output).read()
    (mu,) = totals_df.selectExpr("sum(rating_sum) / sum(n_ratings)").first()
    effect_expr = regularized_mean("rating_sum", "n_ratings", penalty, mu)
    return totals_df.selectExpr(
        "movie_id",
        "n_ratings",
        "rating_sum / n_ratings AS mean_rating",
        "last_rated_at",
        f"{effect_expr} AS effect",
    )


def start_user_effects(
    model: AdditiveModel, input_path: str, output: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update the user effects of a movie and user model, holding mu and movie effects fixed.

    Ratings of movies unknown to the model are ignored. The query must be resumed with the same model.

    Per-user sums are kept in streaming state. The state is seeded once from the model's users, through a second
    source that delivers all its rows in the first batch, so later batches only update the affected users.
    """
    if set(model.effects) != set(MOVIE_USER):
        raise ValueError(
            "User effects can only be continued for a movie and user model."
        )
    spark = model.spark
    penalty = double(model.penalties["user"])
    history_df = model.effects["user"].table
    store = VersionedStore(spark, f"{output}/history")
    history_df = history_df.selectExpr(
        "user_id",
        "user_n AS n_history",
        f"user_effect * (user_n + {penalty}) AS residual",
    )
    if store.latest() is None:
        with store.draft() as version:
            version.write("rows", history_df)
    initial_state_df = spark.readStream.schema(history_df.schema).parquet(
        f"{store.current().path}/rows"
    )

    movie_effects = model.for_streams().effects["movie"]
    residuals_df = attach(
        usable(read_ratings_stream(spark, input_path, trigger)),
        movie_effects,
        how="inner",
    ).selectExpr(
        "user_id",
        "0L AS n_history",
        f"rating - {double(model.mean.mu)} - movie_effect AS residual",
        "1L AS n_streamed",
    )
    user_effects_df = (
        residuals_df.unionByName(initial_state_df.selectExpr("*", "0L AS n_streamed"))
        .groupBy("user_id")
        .agg(
            expr("sum(n_history) AS n_history"),
            expr("sum(n_streamed) AS n_streamed"),
            expr(
                f"sum(residual) / (sum(n_history) + sum(n_streamed) + {penalty}) AS effect"
            ),
        )
    )
    writer = upsert_batches(
        user_effects_df,
        _open_user_effects_table(spark, output),
        lambda batch_df: batch_df.filter("n_streamed > 0"),
    )
    return start(spark, writer, output, trigger)


def current_user_effects(spark: SparkSession, output: str) -> DataFrame:
    """Return the effects of users with at least one streamed rating, as of the last batch."""
    return _open_user_effects_table(spark, output).read()


def _open_movie_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/movies", _MOVIE_TOTALS_SCHEMA, ["movie_id"])


def _open_user_effects_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/users", _USER_EFFECTS_SCHEMA, ["user_id"])
