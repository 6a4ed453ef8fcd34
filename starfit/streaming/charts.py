"""Streaming weekly top-k movies by rating count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.times import SECONDS_PER_WEEK, period_index
from starfit.operators.ranking import top_k_per_group
from starfit.operators.ratings import (
    join_movie_attributes_small,
    aggregate_ratings,
    usable,
    with_mean,
)
from starfit.sources.keyed import KeyedTable
from starfit.sources.scratch import checkpoint
from starfit.streaming.runner import Pace, read_ratings_stream, start, upsert_batches

_TOP_MOVIES_SCHEMA = "week_index BIGINT, place INT, movie_id BIGINT, title STRING, n_ratings BIGINT, mean_rating DOUBLE"
_RANKING_ORDER = "n_ratings DESC, movie_id"


def start_weekly_top_movies(
    movies_df: DataFrame,
    input_path: str,
    output: str,
    trigger: Pace = Pace(),
    k: int = 10,
) -> StreamingQuery:
    """Maintain the `k` most rated movies per week. There is no watermark, so late data updates past weeks.

    Counts only increase, so a week's new top k is a subset of its previous top k and the top k of the movies
    updated in the batch. Other movies and unaffected weeks are never re-ranked.
    """
    spark = movies_df.sparkSession
    table = _open_top_movies_table(spark, output)
    ratings_df = usable(read_ratings_stream(spark, input_path, trigger)).filter(
        "rated_at IS NOT NULL"
    )
    totals_df = aggregate_ratings(
        ratings_df.withColumn("week_index", period_index("rated_at", SECONDS_PER_WEEK)),
        "week_index",
        "movie_id",
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        batch_top_df = checkpoint(
            top_k_per_group(with_mean(batch_df), "week_index", _RANKING_ORDER, k).drop(
                "place"
            )
        )
        stored_top_df = (
            table.read()
            .join(batch_top_df, "week_index", "left_semi")
            .select(*batch_top_df.columns)
        )
        candidates_df = (
            batch_top_df.union(stored_top_df)
            .groupBy("week_index", "movie_id")
            .agg(
                expr("max(n_ratings) AS n_ratings"),
                expr("max_by(mean_rating, n_ratings) AS mean_rating"),
            )
        )
        return join_movie_attributes_small(
            top_k_per_group(candidates_df, "week_index", _RANKING_ORDER, k),
            movies_df,
            "title",
        )

    return start(
        spark, upsert_batches(totals_df, table, compute_updates), output, trigger
    )


def weekly_charts(spark: SparkSession, output: str) -> DataFrame:
    return _open_top_movies_table(spark, output).read()


def _open_top_movies_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/charts", _TOP_MOVIES_SCHEMA, ["week_index", "place"]
    )
