"""Predefined queries with default settings.

Each query takes a SparkSession and `sf_dir`, a `Dataset` directory, and returns a DataFrame. Any output is
written to a new directory under `spark.checkpoint.dir`; call the jobs in `starfit.plans` to choose the path.
Each module has a companion `_sql` module with equivalent DuckDB SQL for independent validation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starfit.queries import (
    errors,
    exploration,
    preparation,
    raw_files,
    selection,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (raw_files, preparation, exploration, selection, errors, streams)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
