"""Check query results on small tables against hand-calculated values."""

from math import sqrt

import pytest

from starfit.queries import errors, exploration, selection
from tests.helpers import assert_same_rows, collect_tuples
from tests.samples import write_dataset

MOVIES = [(10, "Alpha (1995)", "A"), (20, "Beta (2001)", "B"), (30, "Gamma", "C")]


@pytest.fixture(scope="module")
def two_by_two(tmp_path_factory):
    """Write a two-user, two-movie dataset with a global mean of 3 and means of 4 and 2 for both movies and users."""
    ratings = [(1, 10, 5.0, 0), (2, 10, 3.0, 0), (1, 20, 3.0, 0), (2, 20, 1.0, 0)]
    probe_ratings = [(1, 10, 4.0, 0), (1, 30, 5.0, 0), (9, 30, 1.0, 0), (8, 30, 4.0, 0)]
    return write_dataset(
        tmp_path_factory.mktemp("two"),
        {"ratings": ratings, "probe_ratings": probe_ratings, "movies": MOVIES},
    )


def test_release_year_profile(spark, tmp_path):
    ratings = [
        (1, 10, 5.0, 0),
        (1, 20, 1.0, 0),
        (2, 20, 2.0, 0),
        (1, 30, 3.0, 0),
        (None, 10, 1.0, 0),
    ]
    result_df = exploration.release_year_profile(
        spark, write_dataset(tmp_path, {"ratings": ratings, "movies": MOVIES})
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(1995, 1, 5.0, False), (2001, 2, 1.5, True), (None, 1, 3.0, False)],
    )


def test_cold_start_errors(spark, two_by_two):
    # Movie 10 is one star above the mean; the genre, year and movie effects each absorb 2/7 of the remaining residual.
    expected = [
        (True, True, 1, 1.0, (5 / 7) ** 3 - 2 / 7),
        (False, True, 1, 2.0, 2 - 2 / 7),
        (False, False, 2, sqrt(5 / 2), sqrt(5 / 2)),
    ]
    assert_same_rows(
        collect_tuples(errors.cold_start_errors(spark, two_by_two)), expected
    )


def test_estimate_penalties(spark, two_by_two):
    # Mean squares are 2 within movies and 4 between movies, so the between-movie variance is (4 - 2) / 2.
    # User effects then explain all remaining variance.
    expected = [("movie", 2, 2.0, 1.0, 2.0), ("user", 2, 0.0, 2.0, 0.0)]
    assert_same_rows(
        collect_tuples(selection.estimate_penalties(spark, two_by_two)), expected
    )
