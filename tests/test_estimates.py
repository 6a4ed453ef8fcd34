"""Tests that compare sketch and bootstrap estimates with exact results."""

import numpy as np
import pytest

from starfit.analysis.bootstrap import bootstrap_regularization_gain
from starfit.queries import errors, exploration, selection, shared_sql
from starfit.sources.dataset import Dataset
from tests.helpers import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_raters(spark, folder):
    group_keys = {
        "genres": "genres",
        "year": "release_year::VARCHAR",
        "all": "NULL::VARCHAR",
    }
    count_queries = [
        f"SELECT '{name}', {key}, count(*), count(DISTINCT user_id) FROM {shared_sql.RICH_TRAIN} GROUP BY ALL"
        for name, key in group_keys.items()
    ]
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(folder)
        .sql(shared_sql.union(count_queries))
        .fetchall()
    }
    estimates = {
        row[:3]: row.approx_users
        for row in exploration.approx_distinct_raters(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_frequent_movies(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT movie_id, title, count(*) AS n, sum(count(*)) OVER () AS total
            FROM {shared_sql.RICH_TRAIN} GROUP BY movie_id, title QUALIFY n * 200 >= total"""
    )
    assert_same_rows(
        exploration.approx_frequent_movies(spark, folder).collect(), exact.fetchall()
    )


def test_approx_error_quantiles(spark, folder):
    abs_errors = np.ravel(
        connect_duckdb(folder)
        .sql(f"SELECT abs(rating - prediction) FROM {shared_sql.SCORED_PROBE}")
        .fetchall()
    )
    rows = errors.approx_error_quantiles(spark, folder).collect()
    assert [row[:2] for row in rows] == [
        (pct, len(abs_errors)) for pct in (50, 75, 90, 95, 99)
    ]
    for pct, n, estimate in rows:
        assert np.sum(abs_errors < estimate - 1e-9) <= n * (pct + 0.1) / 100 + 1
        assert np.sum(abs_errors <= estimate + 1e-9) >= n * (pct - 0.1) / 100 - 1


def test_bootstrap_matches_theoretical_standard_error(spark, folder):
    def compute_squared_errors(penalty):
        predictions_sql = shared_sql.predicted(
            shared_sql.TRAIN,
            shared_sql.PROBE,
            shared_sql.TWO,
            shared_sql.fixed_penalty_sql(penalty),
        )
        sql = f"SELECT pow(rating - prediction, 2) AS e FROM {predictions_sql} WHERE e IS NOT NULL"
        return np.ravel(
            connect_duckdb(folder)
            .sql(f"{sql} ORDER BY user_id, movie_id, rating")
            .fetchall()
        )

    baseline_sq_errors = compute_squared_errors(0)
    regularized_sq_errors = compute_squared_errors(5)
    baseline_rmse = np.sqrt(baseline_sq_errors.mean())
    regularized_rmse = np.sqrt(regularized_sq_errors.mean())
    standard_error = np.std(
        baseline_sq_errors / baseline_rmse - regularized_sq_errors / regularized_rmse
    ) / (2 * np.sqrt(len(baseline_sq_errors)))
    point_estimate, *resamples = sorted(
        selection.bootstrap_rmse_gain(spark, folder).collect()
    )
    assert_same_rows(
        [point_estimate],
        [(0, baseline_rmse, regularized_rmse, baseline_rmse - regularized_rmse)],
    )
    assert [row.replicate for row in resamples] == list(range(1, 201))
    assert np.mean([row.gain for row in resamples]) == pytest.approx(
        point_estimate.gain, abs=standard_error / 2
    )
    assert np.std([row.gain for row in resamples]) == pytest.approx(
        standard_error, rel=0.25
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, odd_dir):
    train_df = Dataset(spark, odd_dir).ratings
    test_df = Dataset(spark, odd_dir).probe_ratings
    first_run = sorted(
        bootstrap_regularization_gain(train_df, test_df, replicates=5).collect()
    )
    assert_same_rows(
        bootstrap_regularization_gain(
            train_df, test_df.repartition(7), replicates=5
        ).collect(),
        first_run,
    )
    assert max(
        bootstrap_regularization_gain(train_df, test_df, replicates=5, seed=2).collect()
    ).gain != pytest.approx(first_run[-1].gain)


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_tuples(exploration.approx_distinct_raters(spark, empty_dir)) == [
        ("all", None, 0, 0)
    ]
    assert collect_tuples(exploration.approx_frequent_movies(spark, empty_dir)) == []
    assert (
        collect_tuples(errors.approx_error_quantiles(spark, empty_dir).drop("pct"))
        == [(0, None)] * 5
    )
    assert (
        collect_tuples(
            selection.bootstrap_rmse_gain(spark, empty_dir).drop("replicate")
        )
        == [(None, None, None)] * 201
    )
