"""A merge-on-read table with one row per key, updated by writing only the changed rows."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from starfit.sources.scratch import literal_table
from starfit.sources.store import VersionedStore, Version


class Layer(NamedTuple):
    folder: str
    n_rows: int


class KeyedTable:
    """Upserts on top of a `VersionedStore`. Keys must not be null. A table that was never written to is empty.

    Data is stored in LSM-style layers, where newer rows supersede older rows with the same key. An upsert writes
    a new layer and compacts it with older layers until the next has at least twice their combined row count. This
    keeps the layer count logarithmic, and a large layer is rewritten only once newer changes exceed half its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.store = VersionedStore(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)

    def read(self) -> DataFrame:
        layer_dfs = list(map(self._read, self._layers()))
        return self._flatten(
            layer_dfs or [literal_table(self.store.spark, [], self.schema)]
        )

    def upsert(self, df: DataFrame, **metadata: Any) -> None:
        """Atomically insert or replace rows from `df`, which must have at most one row per key."""
        older_layers = self._layers()
        with self.store.draft(**metadata) as draft:
            new_layer = self._write(
                draft, "rows", df.to(StructType.fromDDL(self.schema))
            )
            layers_to_compact = [new_layer]
            while older_layers and older_layers[0].n_rows < 2 * sum(
                layer.n_rows for layer in layers_to_compact
            ):
                layers_to_compact.append(older_layers.pop(0))
            if len(layers_to_compact) > 1:
                new_layer = self._write(
                    draft,
                    "merged",
                    self._flatten(list(map(self._read, layers_to_compact))),
                )
            draft.notes["layers"] = (
                [new_layer, *older_layers] if new_layer.n_rows else older_layers
            )

    def _layers(self) -> list[Layer]:
        """Return the layers of the latest version, newest first."""
        latest_version = self.store.latest()
        return (
            [Layer(*layer) for layer in latest_version.notes["layers"]]
            if latest_version
            else []
        )

    def _read(self, layer: Layer) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(
            f"{self.store.path}/{layer.folder}"
        )

    def _write(self, draft: Version, name: str, df: DataFrame) -> Layer:
        observation = Observation()
        draft.write(name, df.observe(observation, count("*").alias("n_rows")))
        return Layer(
            f"{posixpath.basename(draft.path)}/{name}", observation.get["n_rows"]
        )

    def _flatten(self, layer_dfs: list[DataFrame]) -> DataFrame:
        *delta_dfs, base_df = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            dfs_with_age = (
                df.selectExpr("*", f"{age} AS _age") for age, df in enumerate(delta_dfs)
            )
            latest_value_exprs = (
                expr(f"min_by({c}, _age) AS {c}")
                for c in self.columns
                if c not in self.keys
            )
            changes_df = (
                reduce(DataFrame.union, dfs_with_age)
                .groupBy(*self.keys)
                .agg(*latest_value_exprs)
            )
        return (
            base_df.join(changes_df, self.keys, "left_anti")
            .unionByName(changes_df)
            .select(*self.columns)
        )
