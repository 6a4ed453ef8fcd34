"""Spark session setup, library configuration and concurrent execution of independent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.starfit.broadcastBytes"
TASK_ROWS_KEY = "spark.starfit.taskRows"
_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, spark-submit determines it."""
    builder = (
        SparkSession.builder.appName("starfit")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs run many short queries in one session; these two settings let them reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(map=dict(extra_conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task, above which a skewed key is split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it. Contexts may overlap."""
    ref_key = (id(spark), key)
    with _defaults_lock:
        if (
            is_managed := ref_key in _defaults_ref_counts
            or spark.conf.get(key, None) is None
        ):
            _defaults_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _defaults_lock:
            if is_managed:
                _defaults_ref_counts[ref_key] -= 1
                if not _defaults_ref_counts[ref_key]:
                    del _defaults_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions on up to `max_workers` threads and return their results in input order.

    Overlapping one job's straggler tasks with other jobs avoids leaving the cluster idle.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
