"""Count each user's concordant pairs of ratings and scores without materializing the pairs.

Distinct ratings are ranked and treated as the leaves of a binary tree. Any two different ratings diverge at
exactly one node, into its low and high subtrees. The pair count at a node is therefore low * high, and each
high row is concordant with the low rows that have a lower score, which are counted with a running sum.
The cost is the row count times the tree depth, which is four for half-star ratings.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.operators.lookup import (
    Lookup,
    attach,
    join_around_shuffle,
    repartition_by_size,
    split_by_skew,
)
from starfit.operators.ranking import number_rows
from starfit.session import get_max_task_rows, run_concurrently

_MAX_BANDS = 4096
_RATINGS_PER_MOVIE = 16
_CELL_KEYS = ("user_id", "movie_id", "rating")


def count_concordant_pairs(ratings: DataFrame, scores: Lookup) -> DataFrame:
    """Return `n_pairs`, `n_concordant` and `n_tied` for each user with at least one comparable pair.

    Two rows are comparable if they differ in both movie and rating. `scores` provides each movie's `score`;
    ratings of movies missing from it are excluded.
    """
    leaves, (non_skewed_df, skewed_df) = run_concurrently(
        ratings.sparkSession,
        lambda: _build_leaf_lookup(ratings),
        lambda: split_by_skew(ratings.select(*_CELL_KEYS), "user_id"),
    )
    depth = max((leaves.n_rows - 1).bit_length(), 1)
    # Size partitions for the exploded data, which has one copy of each row per tree level.
    n_exploded_rows = leaves.totals["n_ratings"] * depth
    cells = join_around_shuffle(
        attach(non_skewed_df, leaves, how="inner").drop("rating"),
        [scores.select("score", "true AS is_scored")],
        lambda df: repartition_by_size(df, n_exploded_rows, "user_id"),
    )
    counts = _aggregate_by_user(
        _aggregate_by_band(
            cells.filter("is_scored").selectExpr("*", "1L AS count", "0 AS band"), depth
        )
    )
    if skewed_df is None:
        return counts
    cells = _with_bands(
        attach(skewed_df.groupBy(*_CELL_KEYS).count(), scores, leaves, how="inner"),
        scores,
    )
    by_band = _aggregate_by_band(
        repartition_by_size(cells, n_exploded_rows, "user_id", "band"), depth
    )
    return counts.union(
        _aggregate_by_user(_merge_partial_counts(by_band, ["user_id", "node"], "band"))
    )


def _build_leaf_lookup(ratings: DataFrame) -> Lookup:
    """Map each distinct rating to its `leaf` index, and record the input row count in `totals` as `n_ratings`."""
    ranked = number_rows(ratings.groupBy("rating").count(), ["rating"])
    return Lookup.of(ranked, "rating", n_ratings="coalesce(sum(count), 0)").select(
        "place - 1 AS leaf"
    )


def _aggregate_by_band(cells: DataFrame, depth: int) -> DataFrame:
    """Compute partial counts per user, score band and tree node."""
    node_counts = (
        cells.selectExpr("*", f"explode(sequence(0, {depth - 1})) AS level")
        .groupBy(
            "user_id",
            "band",
            expr(f"shiftright(leaf + {2**depth}L, level + 1) AS node"),
            "score",
            "movie_id",
        )
        .agg(
            expr("sum(count * (1 - getbit(leaf, level))) AS low"),
            expr("sum(count * getbit(leaf, level)) AS high"),
        )
    )
    by_score = node_counts.groupBy("user_id", "band", "node", "score").agg(
        expr("sum(low) AS low"),
        expr("sum(high) AS high"),
        expr("sum(low * high) AS same_movie"),
        expr("sum(low) * sum(high) AS same_score"),
        expr("0L AS concordant"),
    )
    return _merge_partial_counts(by_score, ["user_id", "band", "node"], "score")


def _aggregate_by_user(by_node: DataFrame) -> DataFrame:
    by_user = by_node.groupBy("user_id").agg(
        expr("sum(low * high - same_movie) AS n_pairs"),
        expr("sum(concordant) AS n_concordant"),
        expr("sum(same_score - same_movie) AS n_tied"),
    )
    return by_user.filter("n_pairs > 0")


def _merge_partial_counts(
    partial_counts: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Merge partial counts over ascending score ranges, adding the concordant pairs that span ranges."""
    window_sql = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return (
        partial_counts.selectExpr(
            "*", f"sum(low) OVER ({window_sql}) - low AS low_before"
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("low", "high", "same_movie", "same_score")
            ),
            expr("sum(concordant + high * low_before) AS concordant"),
        )
    )


def _with_bands(cells: DataFrame, scores: Lookup) -> DataFrame:
    """Bucket scores into quantile bands small enough that each (user, band) group fits in one task."""
    n_bands = min(
        scores.n_rows * _RATINGS_PER_MOVIE // get_max_task_rows(cells.sparkSession) + 2,
        _MAX_BANDS,
    )
    quantiles = scores.table.approxQuantile(
        "score", np.linspace(0, 1, n_bands + 1)[1:-1].tolist(), 0.25 / n_bands
    )
    splits = [
        -math.inf,
        *sorted({quantile + 0.0 for quantile in quantiles} or {0.0}),
        math.inf,
    ]
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    cells = cells.withColumn("score", expr("score + 0D"))
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="band").transform(
        cells
    )
    return bucketed.withColumn("band", expr("int(band)"))
