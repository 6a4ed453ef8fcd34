"""Skew-aware joins against lookup tables of any size.

A table's size is measured when its lookup is created. Small tables are broadcast. Large tables use a salted
shuffle join, which spreads each skewed key over several tasks and replicates its lookup rows to each of them.
Adaptive query execution (AQE) alone is not enough: it splits a skewed join only when both sides come directly
from a shuffle and no downstream operator relies on the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr
from pyspark.sql.types import ArrayType, StringType

from starfit.session import get_broadcast_threshold, get_max_task_rows
from starfit.sources.scratch import checkpoint_with_metrics

# The list of skewed keys is broadcast; at 12 bytes per key, this caps it at about 1 MB. Keys beyond the limit
# are joined without salting, and each accounts for less than 1/100,000 of the rows.
MAX_SKEWED_KEYS = 100_000
MAX_SALT_BUCKETS = 65_536
_ROW_OVERHEAD_BYTES = 32
_COUNTING_BUCKETS = 2**14

# `repartition_by_size` targets about this multiple of `taskRows` rows per partition.
_REPARTITION_SIZE_FACTOR = 10

# Hot keys fill only this fraction of the broadcast threshold, since their rows may be larger than average.
_HOT_KEY_FILL_RATIO = 0.9


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and size metrics. Joins are null-safe."""

    table: DataFrame
    keys: tuple[str, ...]
    totals: Mapping[str, Any]
    crowded: DataFrame | None = None
    may_be_crowded: bool = True
    loads: DataFrame | None = None

    @classmethod
    def of(
        cls, table: DataFrame, *keys: str, columnar: bool = False, **aggregates: str
    ) -> Lookup:
        """Checkpoint `table` and measure its size. Results of extra SQL `aggregates` are stored in `totals`."""
        checkpointed, metrics = checkpoint_with_metrics(
            table, columnar, **_size_aggregates(table, keys), **aggregates
        )
        return cls(checkpointed, keys, metrics)

    @classmethod
    def of_stored(cls, table: DataFrame, *keys: str, **aggregates: str) -> Lookup:
        """Like `of`, but skip the checkpoint for a table that is already on disk."""
        metrics = table.selectExpr(
            *(
                f"{sql} AS {name}"
                for name, sql in (_size_aggregates(table, keys) | aggregates).items()
            )
        )
        return cls(table, keys, metrics.first().asDict())

    @property
    def n_rows(self) -> int:
        return self.totals["n_rows"]

    @property
    def n_bytes(self) -> int:
        return (
            self.n_rows * (_ROW_OVERHEAD_BYTES + 8 * len(self.table.columns))
            + self.totals["variable_bytes"]
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.table.sparkSession)

    @property
    def broadcast_rows(self) -> int:
        """The number of average-sized rows that fit within the broadcast threshold."""
        return (
            get_broadcast_threshold(self.table.sparkSession)
            * self.n_rows
            // max(self.n_bytes, 1)
        )

    @property
    def values(self) -> list[str]:
        """The non-key columns that a join adds."""
        return [column for column in self.table.columns if column not in self.keys]

    def select(self, *exprs: str) -> Lookup:
        """Select the join keys and the given SQL expressions, which must not create new strings or arrays."""
        return replace(self, table=self.table.selectExpr(*self.keys, *exprs))

    def rekeyed(self, keys: Mapping[str, str], *exprs: str) -> Lookup:
        """Like `select`, but with new join keys. `keys` maps each new key name to a non-null source column."""
        table = self.table.selectExpr(
            *(f"{column} AS {key}" for key, column in keys.items()), *exprs
        )
        return Lookup(table, tuple(keys), self.totals)

    def expecting(self, count_sql: str) -> Lookup:
        """Detect skewed keys from expected match counts, given as SQL over the table, to avoid counting them."""
        return (
            self
            if self.is_small
            else replace(
                self,
                crowded=find_skewed_keys_two_pass(self.table, self.keys, count_sql),
            )
        )

    def meeting(self, df: DataFrame) -> Lookup:
        """Detect skewed keys in `df` unless they are already known. `df` must be cheap to scan."""
        if self.is_small or self.crowded is not None or not self.may_be_crowded:
            return self
        return replace(
            self, crowded=find_skewed_keys_two_pass(df, _cast_join_keys(self))
        )

    def popular_by(self, frequency_sql: str) -> Lookup:
        """Set the estimated key frequency, as SQL over the table, that `join_around_shuffle` uses to pick hot keys."""
        return replace(
            self, loads=self.table.selectExpr(*self.keys, f"{frequency_sql} AS _load")
        )

    def one_to_one(self) -> Lookup:
        """Skip skew handling for joins whose left side has only one or a few rows per key."""
        return replace(self, may_be_crowded=False)


def attach(df: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to `df` in turn; `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Consecutive lookups with the same join keys share a single shuffle of `df`.
    """
    joined = df
    for keys, group in groupby(lookups, lambda lookup: lookup.keys):
        lookups_to_salt = []
        for lookup in group:
            if lookup.is_small:
                joined = _join_lookup(
                    joined, broadcast(lookup.table), keys, lookup, how
                )
            elif lookup.may_be_crowded:
                lookups_to_salt.append(lookup)
            else:
                joined = _join_lookup(
                    joined, lookup.table.hint("merge"), keys, lookup, how
                )
        if lookups_to_salt:
            key_source_df = df if set(keys) <= set(df.columns) else joined
            joined = _apply_salted_joins(joined, lookups_to_salt, key_source_df, how)
    return joined


def join_around_shuffle(
    df: DataFrame, lookups: Sequence[Lookup], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Left-join lookups that share join keys, preserving the partitioning that `shuffle` applies on another key.

    Broadcast joins run after the shuffle. For large tables, only the hot keys are broadcast. Only rows with
    cold keys need a shuffle join and carry the lookup values through `shuffle`.
    """
    if all(lookup.is_small for lookup in lookups):
        return attach(shuffle(df), *lookups)
    hot_lookup = None if df.isStreaming else _build_hot_key_lookup(lookups)
    if hot_lookup is None:
        return shuffle(attach(df, *lookups))
    cold_df, hot_df = (
        attach(df, hot_lookup.select(), how=how) for how in ("left_anti", "left_semi")
    )
    shuffled = shuffle(
        attach(cold_df, *lookups).unionByName(hot_df, allowMissingColumns=True)
    )
    aliases = {column: f"_popular_{column}" for column in hot_lookup.values}
    joined = attach(
        shuffled,
        hot_lookup.select(
            *(f"{column} AS {alias}" for column, alias in aliases.items())
        ),
    )
    return joined.withColumns(
        {column: coalesce(column, alias) for column, alias in aliases.items()}
    ).drop(*aliases.values())


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate how many partitions `repartition_by_size` needs for `n_rows` rows."""
    return ceil(n_rows / (_REPARTITION_SIZE_FACTOR * get_max_task_rows(spark)))


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into partitions of bounded size, regardless of the session's shuffle partition count."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def split_by_skew(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed and skewed rows (None if no key is skewed). `df` must be cheap to scan."""
    skewed_keys, metrics = checkpoint_with_metrics(
        find_skewed_keys_two_pass(df, [key]), n="count(*)"
    )
    if not metrics["n"]:
        return df, None
    condition = expr(f"xxhash64({key}) = _crowd")
    return df.join(broadcast(skewed_keys), condition, "left_anti"), df.join(
        broadcast(skewed_keys), condition, "left_semi"
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], count_sql: str = "1"
) -> DataFrame:
    """Return the keys that exceed the per-task row limit, as `_crowd` (key hash) and `_ways` (salt bucket count)."""
    max_rows = get_max_task_rows(df.sparkSession)
    return (
        df.groupBy(expr(f"xxhash64({', '.join(keys)}) AS _crowd"))
        .agg(expr(f"sum({count_sql}) AS _load"))
        .filter(f"_load > {max_rows}")
        .orderBy(desc("_load"), "_crowd")
        .limit(MAX_SKEWED_KEYS)
        .selectExpr(
            "_crowd",
            f"int(least(ceil(_load / {max_rows}), {MAX_SALT_BUCKETS})) AS _ways",
        )
    )


def find_skewed_keys_two_pass(
    df: DataFrame, keys: Sequence[str], count_sql: str = "1"
) -> DataFrame:
    """Like `find_skewed_keys`, for inputs that are cheaper to scan twice than to shuffle.

    The first pass counts rows per hash bucket. The second counts individual keys, only in oversized buckets.
    """
    bucketed = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {_COUNTING_BUCKETS}) AS _bucket"
    )
    bucket_counts = bucketed.groupBy("_bucket").agg(expr(f"sum({count_sql}) AS _load"))
    oversized_buckets = bucket_counts.filter(
        f"_load > {get_max_task_rows(df.sparkSession)}"
    )
    return find_skewed_keys(
        bucketed.join(broadcast(oversized_buckets), "_bucket", "left_semi"),
        keys,
        count_sql,
    )


def with_salt(df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame) -> DataFrame:
    """Add a `_salt` column: 1 to `_ways` for keys in `skewed_keys`, and 0 for all other keys.

    The salt hashes the id columns and the partition id, so even identical rows can be spread out. Unlike a random
    salt, it is deterministic across task retries. Other columns are excluded to allow column pruning.
    """
    id_columns = [
        f"`{column}`" for column in df.columns if column.rpartition("_")[2] == "id"
    ]
    hash_sql = f"hash({', '.join(['spark_partition_id()', *id_columns])})"
    return _add_salt_column(
        df, keys, skewed_keys, f"coalesce(pmod({hash_sql}, _ways) + 1, 0)"
    )


def _add_salt_column(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt_sql: str
) -> DataFrame:
    joined = df.join(
        broadcast(skewed_keys), expr(f"xxhash64({', '.join(keys)}) = _crowd"), "left"
    )
    return joined.selectExpr("*", f"{salt_sql} AS _salt").drop("_crowd", "_ways")


def _build_hot_key_lookup(lookups: Sequence[Lookup]) -> Lookup | None:
    """Combine the lookups' columns for as many hot keys as fit in one broadcast, or return None if none qualify."""
    ranked = next((lookup for lookup in lookups if lookup.loads is not None), None)
    if ranked is None:
        return None
    widths = (
        8 * len(lookup.values) + lookup.totals["variable_bytes"] / max(lookup.n_rows, 1)
        for lookup in lookups
    )
    row_bytes = _ROW_OVERHEAD_BYTES + 8 * len(ranked.keys) + sum(widths)
    max_rows = int(
        _HOT_KEY_FILL_RATIO
        * get_broadcast_threshold(ranked.table.sparkSession)
        / row_bytes
    )
    if not max_rows:
        return None
    candidates = ranked.loads
    if max_rows < ranked.n_rows:
        fraction = max_rows / ranked.n_rows
        threshold = candidates.selectExpr(
            f"approx_percentile(_load, {1 - fraction}D, {min(ceil(50 / fraction), 10**6)})"
        ).first()[0]
        candidates = candidates.filter(col("_load") > threshold)
    hot_keys = candidates.select(*ranked.keys).distinct()
    hot_lookup = Lookup.of(
        attach(hot_keys, *(lookup.one_to_one() for lookup in lookups)), *ranked.keys
    )
    return hot_lookup if hot_lookup.n_rows and hot_lookup.is_small else None


def _cast_join_keys(lookup: Lookup) -> list[str]:
    """Return SQL casting the join keys to the table's types, as equal numbers of different types hash differently."""
    types = dict(lookup.table.dtypes)
    return [f"try_cast({key} AS {types[key]})" for key in lookup.keys]


def _apply_salted_joins(
    df: DataFrame, lookups: list[Lookup], key_source_df: DataFrame, how: str
) -> DataFrame:
    keys = lookups[0].keys
    cast_keys = _cast_join_keys(lookups[0])
    known_skewed_keys = [
        lookup.crowded for lookup in lookups if lookup.crowded is not None
    ]
    skewed_keys = (
        known_skewed_keys[0]
        if known_skewed_keys
        else find_skewed_keys(key_source_df, cast_keys)
    )
    df = with_salt(df, cast_keys, skewed_keys)
    for lookup in lookups:
        replicated = _add_salt_column(
            lookup.table,
            cast_keys,
            skewed_keys,
            "explode(coalesce(sequence(1, _ways), array(0)))",
        )
        df = _join_lookup(df, replicated.hint("merge"), (*keys, "_salt"), lookup, how)
    return df.drop("_salt")


def _join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], lookup: Lookup, how: str
) -> DataFrame:
    # Plain equality is faster than null-safe equality, and equivalent when the table has no null keys.
    equality_op = "<=>" if lookup.totals["null_keys"] else "="
    aliases = {key: f"_match_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return df.join(table.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _size_aggregates(table: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return SQL aggregates for estimating the in-memory size of a table of numbers, strings and numeric arrays."""
    size_exprs = ["0L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}) + 8, 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8L * array_size({field.name}) + 16, 0)")
    return {
        "n_rows": "count(*)",
        "variable_bytes": f"coalesce(sum({' + '.join(size_exprs)}), 0)",
        "null_keys": f"count_if({' OR '.join(f'{key} IS NULL' for key in keys)})",
    }
