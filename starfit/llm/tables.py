"""Helpers for checkpointing intermediate results, and for joining and tiling data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from starfit.operators.components import label_connected_components
from starfit.session import default_setting
from starfit.sources.scratch import checkpoint, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint directory and read them back, releasing their shuffle files immediately."""
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint(rows, columnar=True)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build_fn`, then delete the intermediate checkpoints it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stored, build_fn())


def join_totals(
    rows: DataFrame, totals: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition across tasks only if both sides come directly from a shuffle.
    An aggregate does not, so it is checkpointed first.
    """
    return rows.join(stored(totals), on, how)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, ignoring nulls and dropping documents with conflicting labels."""
    non_null_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    label_ranges = non_null_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def with_component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a connected component `label` from `edges` (`a`, `b`) and checkpoint the result, one row per `node`."""
    labels = label_connected_components(edges.select("a", "b")).table
    return stored(
        nodes.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )


def group_into_tiles(
    probe_df: DataFrame, build_df: DataFrame, keys: list[str], capacity: int
) -> GroupedData:
    """Group rows into tiles so that each pair of probe and build rows with equal `keys` shares exactly one tile.

    Both sides must have the same columns, including `node` and `load`. For each key, each side is hashed into buckets
    with a load of about `capacity`. A tile holds one bucket from each side, distinguished by the `probes` flag.
    """
    combined = probe_df.withColumn("probes", lit(True)).unionByName(
        build_df.withColumn("probes", lit(False))
    )
    grid_sizes = combined.groupBy(*keys).agg(
        expr(
            f"ceil(sum(IF(probes, least(load, {capacity}), 0)) / {capacity}) AS height"
        ),
        expr(
            f"ceil(sum(IF(probes, 0, least(load, {capacity}))) / {capacity}) AS width"
        ),
    )
    replicated = join_totals(
        combined, grid_sizes.filter("height > 0 AND width > 0"), keys
    ).selectExpr(
        "*",
        "pmod(xxhash64('tile', node), IF(probes, height, width)) AS own",
        "explode(sequence(0, IF(probes, width, height) - 1)) AS other",
    )
    tiled = replicated.selectExpr(
        *combined.columns,
        "IF(probes, own * width + other, other * width + own) AS tile",
    )
    # Without a repartition, Spark would reuse the join's partitioning, which puts all of a key's tiles in one partition.
    return tiled.repartition(*keys, "tile").groupBy(*keys, "tile")
