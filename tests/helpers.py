"""Test helpers for comparing results and inspecting Spark execution."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb

from starfit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from starfit.sources import schemas, store
from starfit.sources.scratch import literal_table
from tests.samples import SCHEMAS

# Thresholds low enough that a few hundred rows exercise the code paths for large, skewed tables.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES_KEY: 0,
    TASK_ROWS_KEY: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def make_ratings_df(spark, rows, num_partitions=3):
    """Build a ratings DataFrame from (user, movie, rating) or (user, movie, rating, time) tuples."""
    padded_rows = [(*row, None)[:4] for row in rows]
    return literal_table(spark, padded_rows, schemas.RATINGS_SCHEMA).repartition(
        num_partitions
    )


def make_movies_df(spark, rows):
    return literal_table(spark, rows, schemas.MOVIES_SCHEMA)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, including duplicates, in any order. Floats are compared within `tolerance`."""

    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def inject_commit_failure(path_substring=""):
    """Return a patch that fails a job after it writes a version's tables but before it commits the manifest."""
    original_publish = store._HadoopFileSystem.publish

    def publish_or_fail(fs, path, text):
        if path_substring in path:
            raise InterruptedError(path)
        original_publish(fs, path, text)

    return patch.object(store._HadoopFileSystem, "publish", publish_or_fail)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_stage_metrics(spark, action):
    """Run `action` and return its result along with the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = (
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    tracked_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def list_scratch_tables(spark):
    """Return the paths of the columnar checkpoints currently in the session's shared checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))
