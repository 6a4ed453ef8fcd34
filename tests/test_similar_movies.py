"""Tests for movie similarity when rating lists are replicated across many blocks."""

import numpy as np
import pytest
from starfit.operators.lookup import Lookup
from starfit.operators.similarity import compute_cosine_similarities
from starfit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from starfit.sources.scratch import checkpoint, literal_table
from tests.helpers import assert_same_rows, settings


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_KEY: 600, TASK_ROWS_KEY: 7}],
    ids=["whole", "in parts"],
)
def test_offsets_are_subtracted_from_every_value(spark, limits):
    rng = np.random.default_rng(9)
    user_offsets = rng.normal(size=(40, 1))
    movie_offsets = rng.normal(size=30)
    values = rng.integers(1, 6, size=(40, 30)).astype(float)
    values[:, 2] = user_offsets[:, 0] + movie_offsets[2]
    is_rated = rng.random((40, 30)) < 0.35 * (np.arange(30) < 12)
    is_rated[0] = True
    residuals = values - user_offsets - movie_offsets
    expected = []
    for a, b in np.ndindex(30, 30):
        x, y = residuals[is_rated[:, a] & is_rated[:, b]][:, [a, b]].T
        if a != b and 2 not in (a, b) and len(x) >= 3:
            expected.append((a, b, len(x), x @ y / np.sqrt((x @ x) * (y @ y))))
    rows = [
        (user, movie, values[user, movie], user_offsets[user, 0])
        for user, movie in np.argwhere(is_rated).tolist()
    ]
    ratings_df = literal_table(
        spark, rows, "user_id BIGINT, movie_id BIGINT, value DOUBLE, user_offset DOUBLE"
    )
    movie_offsets_df = literal_table(
        spark, enumerate(movie_offsets), "movie_id BIGINT, movie_offset DOUBLE"
    )
    with settings(spark, limits):
        assert_same_rows(
            compute_cosine_similarities(
                ratings_df, 3, Lookup.of(movie_offsets_df, "movie_id")
            ).collect(),
            expected,
        )
