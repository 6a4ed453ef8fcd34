"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Adding a
shard moves an equal fraction of keys to it from every existing shard, and no other keys are reassigned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, struct, to_json, xxhash64

from starfit.llm.columns import document_id
from starfit.llm.tables import stored
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ranking import number_rows

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key, advancing each key until its next candidate shard is out of range."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def compute_shard_id(n_shards: int) -> Column:
    """Return the zero-based shard id for `doc_id`. Rows with the same id share a shard, as do rows with a null id."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(document_id()))


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number within each shard.

    Slots are ordered by a hash of the id, so the order is pseudorandom, and rows that remain in a shard keep their
    relative order when shards are added. Ties on id are broken by row content, and duplicate rows get adjacent slots.
    All columns go through a range sort so that no shard has to fit in one task; drop unneeded columns first.
    """
    input_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    temp_cols = [f"column_{i}" for i in range(len(input_cols))]
    sharded = docs.drop("shard", "slot").select(
        "*", compute_shard_id(n_shards), _shuffle_key(), xxhash64(to_json(struct("*")))
    )
    numbered = number_rows(
        stored(sharded.toDF(*temp_cols, "shard", "draw", "content")),
        ["shard", "draw", "content"],
    )
    shard_offsets = Lookup.of(
        numbered.groupBy("shard").agg(F.min("place").alias("first")), "shard"
    )
    return (
        attach(numbered, shard_offsets)
        .selectExpr(*temp_cols, "shard", "place - first")
        .toDF(*input_cols, "shard", "slot")
    )


def find_shard_moves(docs: DataFrame, n_shards: int, new_n_shards: int) -> DataFrame:
    """Return the rows that move from `shard` to `new_shard` when the shard count changes."""
    assignments = docs.withColumns(
        {
            "shard": compute_shard_id(n_shards),
            "new_shard": compute_shard_id(new_n_shards),
        }
    )
    return assignments.filter("shard != new_shard")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the rows to a new Parquet table partitioned by shard. Large shards are split across multiple files."""
    docs.withColumn("shard", compute_shard_id(n_shards)).orderBy(
        "shard", _shuffle_key()
    ).write.partitionBy("shard").parquet(path)


def _shuffle_key() -> Column:
    return xxhash64(lit("slot"), document_id())
