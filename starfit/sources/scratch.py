"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfit.session import default_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and f"{posixpath.normpath(urlsplit(configured_dir).path)}/"
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starfit-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the columnar checkpoints created in this context. Results must be written out before then."""
    checkpoint_dirs: list[str] = []
    token = _scoped_tables.set(checkpoint_dirs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they accumulate across iterations until JVM garbage collection triggers cleanup.
    """
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


def checkpoint(df: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialize `df` and return it with its lineage truncated.

    With `columnar`, the data is stored as Parquet. This is slower to write, but allows column pruning on later
    reads and gives the optimizer actual sizes, so estimation errors do not compound across iterations.
    """
    spark = df.sparkSession
    if not columnar:
        get_scratch_dir(spark)
        return df.checkpoint()
    checkpoint_dir = new_scratch_path(spark, "table")
    if (checkpoint_dirs := _scoped_tables.get()) is not None:
        checkpoint_dirs.append(checkpoint_dir)
    df.write.parquet(checkpoint_dir)
    return spark.read.schema(df.schema).parquet(checkpoint_dir)


def checkpoint_with_metrics(
    df: DataFrame, columnar: bool = False, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    return checkpoint(observed_df, columnar), observation.get


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a plain file scan with too few partitions to use most cores. Large inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() * 2 <= parallelism else df
