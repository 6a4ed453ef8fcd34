"""Tests for write and shuffle overhead when preparing the train, test and holdout splits."""

import pytest

from starfit.plans.prepare import prepare_sets
from tests.helpers import run_with_stage_metrics

N_RATINGS, N_USERS, N_MOVIES = 60_000, 30_000, 50


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return stage metrics from running prepare_sets on synthetic data with two ratings per user."""
    data_dir = tmp_path_factory.mktemp("traffic")
    rating_line_expr = f"concat_ws('::', id DIV {N_RATINGS // N_USERS}, id % {N_MOVIES}, id % 5 + 1, id % 7)"
    spark.range(0, N_RATINGS, 1, 4).selectExpr(rating_line_expr).write.text(
        f"{data_dir}/ratings"
    )
    spark.range(N_MOVIES).selectExpr("concat(id, '::Movie (1999)::Drama')").write.text(
        f"{data_dir}/movies"
    )
    return run_with_stage_metrics(
        spark,
        lambda: prepare_sets(
            spark, f"{data_dir}/ratings", f"{data_dir}/movies", f"{data_dir}/out"
        ),
    )[1]


def test_full_split_hashes_are_not_written(stages):
    assert sum(stage.outputBytes() for stage in stages) < 25 * N_RATINGS


def test_split_validation_does_not_shuffle_user_aggregates(stages):
    assert max(stage.shuffleWriteBytes() for stage in stages) < 12 * N_USERS
