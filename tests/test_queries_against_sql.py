"""Tests that compare each query with its reference SQL, where one exists, run by DuckDB on the same tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starfit.queries import all_queries
from tests.helpers import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    settings,
)

QUERIES = all_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

# Maps each scenario to its dataset fixture name and Spark config overrides.
SCENARIOS = {
    "sample": ("small_dir", {}),
    "odd_and_tight": ("odd_dir", LOW_THRESHOLD_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Yield the data directory and a future for each selected query, keyed by name. Small queries spend
    most of their time waiting, so several run concurrently."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    with settings(spark, conf), ThreadPoolExecutor(5) as pool:
        yield data_dir, {
            case["name"]: pool.submit(run_query, case["name"])
            for case in selected_cases
            if case["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    (result_df, rows), expected = futures[name].result(), connect_duckdb(data_dir).sql(
        SQL[name]
    )
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
