"""Operators for duplicate rows that scale to any number of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.operators.lookup import Lookup, attach
from starfit.session import get_max_task_rows
from starfit.sources.scratch import checkpoint_with_metrics


def replicate_rows(df: DataFrame, count_col: str, index_col: str = "copy") -> DataFrame:
    """Replicate each row by its positive `count_col` value, numbering the copies from 1 in `index_col`.

    Rows with too many copies for one task are split into chunks, which are repartitioned before being exploded.
    """
    max_rows = get_max_task_rows(df.sparkSession)
    columns = [column for column in df.columns if column != count_col]
    skewed_count_sql = f"coalesce(sum(IF({count_col} > {max_rows}, {count_col}, 0)), 0)"
    df, metrics = checkpoint_with_metrics(df, columnar=True, crowded=skewed_count_sql)
    non_skewed_df = df.filter(f"{count_col} <= {max_rows}").selectExpr(
        *columns, f"explode(sequence(1L, {count_col})) AS {index_col}"
    )
    if not metrics["crowded"]:
        return non_skewed_df
    chunks = df.filter(f"{count_col} > {max_rows}").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {max_rows}L)) AS _run"
    )
    skewed_df = chunks.repartition(metrics["crowded"] // max_rows + 1).selectExpr(
        *columns,
        f"explode(sequence(_run, least(_run + {max_rows - 1}, {count_col}))) AS {index_col}",
    )
    return non_skewed_df.unionByName(skewed_df)


def number_duplicates(df: DataFrame, index_col: str = "copy") -> DataFrame:
    """Make every row unique by numbering its duplicates. The result is independent of input partitioning.

    When duplicates are rare, as they usually are, only hashes are shuffled to find them and unique rows
    avoid the shuffle.
    """

    def add_copy_index(subset: DataFrame) -> DataFrame:
        return replicate_rows(
            subset.groupBy(*df.columns).agg(expr("count(*) AS _copies")),
            "_copies",
            index_col,
        )

    hashed = df.selectExpr("*", f"{row_hash(df.columns)} AS _hash")
    duplicate_hashes = Lookup.of(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count"), "_hash"
    )
    if not duplicate_hashes.is_small:
        return add_copy_index(df)
    unique_df = attach(hashed, duplicate_hashes, how="left_anti").selectExpr(
        *df.columns, f"1L AS {index_col}"
    )
    return unique_df.union(
        add_copy_index(attach(hashed, duplicate_hashes, how="left_semi"))
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` with no null-safe match in `right` on all columns, preserving duplicates.

    Unlike `exceptAll`, a single match removes every duplicate. Duplicates are pre-aggregated before the shuffle.
    """
    tagged = left.selectExpr("*", "false AS _other").unionByName(
        right.selectExpr(*left.columns, "true AS _other")
    )
    counts = tagged.groupBy(*left.columns).agg(
        expr("count(*) AS _copies"), expr("bool_or(_other) AS _other")
    )
    return replicate_rows(
        counts.filter("NOT _other").drop("_other"), "_copies", "_copy"
    ).drop("_copy")


def row_hash(columns: list[str]) -> str:
    """Return a SQL expression that hashes the columns. Null flags are included because Spark's hashes skip nulls."""
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"


def multiset_digest(columns: list[str]) -> str:
    """Return a SQL aggregate for an order-independent checksum of a table's rows, including duplicates.

    The checksum is additive: the digests of a table's partitions sum to the digest of the whole table.
    """
    return f"coalesce(sum(CAST({row_hash(columns)} AS DECIMAL(28, 0))), 0)"
