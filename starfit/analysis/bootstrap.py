"""Poisson bootstrap to assess whether the gain from regularization exceeds test set sampling noise."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.models.fitting import Fit
from starfit.models.recipes import DEFAULT_PENALTY, MOVIE_USER, build_sequential_recipe
from starfit.operators.ratings import usable
from starfit.session import run_concurrently

_ROWS_PER_BUCKET = 10_000
_ROW_KEY = ("user_id", "movie_id", "rating")
_SUMS_SCHEMA = "replicate INT, n DOUBLE, plain DOUBLE, shrunken DOUBLE"


def bootstrap_regularization_gain(
    train: DataFrame,
    test: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    replicates: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Compute the movie-user model's RMSE with and without regularization for each bootstrap replicate.

    Replicate 0 is the original test set. The others give each row a Poisson(1) weight, which needs no
    coordination between tasks, so all replicates are computed in one pass without duplicating rows.
    """
    unregularized = build_sequential_recipe(MOVIE_USER, 0)
    regularized = build_sequential_recipe(MOVIE_USER, penalty)
    fit, n_rows = run_concurrently(
        train.sparkSession,
        partial(Fit, train, [unregularized, regularized]),
        usable(test).count,
    )
    row_counts = usable(test).groupBy(*_ROW_KEY).agg(expr("count(*) AS copies"))
    squared_errors = (
        fit.attach(row_counts)
        .filter(fit.knows(MOVIE_USER))
        .selectExpr(
            f"pmod(xxhash64({', '.join(_ROW_KEY)}), {n_rows // _ROWS_PER_BUCKET + 1}) AS bucket",
            *_ROW_KEY,
            "copies",
            f"pow(rating - {fit.prediction(unregularized)}, 2) AS plain",
            f"pow(rating - {fit.prediction(regularized)}, 2) AS shrunken",
        )
    )
    bucket_sums = squared_errors.groupBy("bucket").applyInArrow(
        lambda bucket: _resample_bucket(bucket, replicates, seed), _SUMS_SCHEMA
    )
    default_rows = train.sparkSession.range(replicates + 1, numPartitions=1).selectExpr(
        "int(id)", "0D", "0D", "0D"
    )
    results = (
        bucket_sums.union(default_rows)
        .groupBy("replicate")
        .agg(
            *(
                expr(f"sqrt(try_divide(sum({model}), sum(n))) AS rmse_{model}")
                for model in ("plain", "shrunken")
            )
        )
    )
    return results.selectExpr("*", "rmse_plain - rmse_shrunken AS gain")


def _resample_bucket(bucket: pa.Table, replicates: int, seed: int) -> pa.Table:
    """Return a bucket's weighted sums per replicate. Its rows, row order and RNG depend only on the data and seed."""
    rows = bucket.sort_by([(column, "ascending") for column in _ROW_KEY])
    row_counts = rows["copies"].to_numpy()
    rng = np.random.default_rng([seed, rows["bucket"][0].as_py()])
    weights = np.vstack(
        [row_counts, rng.poisson(row_counts, (replicates, len(row_counts)))]
    ).astype(float)
    sums = [
        weights.sum(axis=1),
        weights @ rows["plain"].to_numpy(),
        weights @ rows["shrunken"].to_numpy(),
    ]
    return pa.table(
        [np.arange(replicates + 1, dtype=np.int32), *sums],
        ["replicate", "n", "plain", "shrunken"],
    )
