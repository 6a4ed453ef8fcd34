"""Row numbers, running totals and top-k selection without moving a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from starfit.functions.formulas import element_at_sql
from starfit.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the high bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add consecutive global row numbers in the given order, starting at 1."""
    partitioned, offset_sql = _range_partition_with_offsets(df, order_by, "1")
    return partitioned.selectExpr(
        *df.columns,
        f"{offset_sql} + (_position & {2**_ROW_BITS - 1}) + 1 AS {output_col}",
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer `weight`, including the current row."""
    partitioned, offset_sql = _range_partition_with_offsets(df, order_by, weight)
    local_sum_sql = f"sum({weight}) OVER (PARTITION BY _slice ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    return partitioned.selectExpr(
        *df.columns, f"{offset_sql} + {local_sum_sql} AS {output_col}"
    )


def top_k_per_group(
    df: DataFrame, group_by: str, order_by: str, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows of each group by the SQL expression `order_by`, numbered from 1.

    Spark also applies the limit before the shuffle, so each group shuffles at most `k` rows per input partition.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS {output_col}",
    )
    return ranked.filter(f"{output_col} <= {k}")


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: str
) -> tuple[DataFrame, str]:
    """Return the sorted, range-partitioned rows and SQL for the total weight of all preceding partitions.

    Partition boundaries are sampled, so the sort is checkpointed before anything depends on them.
    The source partition ID is the last sort key, which lets a long run of equal rows span several partitions.
    """
    partitioned = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .selectExpr(
            *df.columns,
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )
    weights = dict(partitioned.groupBy("_slice").agg(expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (weights.get(index, 0) for index in range(max(weights, default=0))), initial=0
    )
    return partitioned, element_at_sql(offsets, "_slice")
