"""Tests that a skewed key is distributed across tasks when broadcast joins are disabled."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count_distinct, spark_partition_id

from starfit.llm.tables import (
    group_into_tiles,
    join_totals,
    stored,
    materialize_with_cleanup,
)
from starfit.sources.store import exists
from tests.helpers import settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def crowded(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield spark.range(0, 20_000, 1, 10).selectExpr(
            "IF(id % 10 = 0, id + 1, 0) AS key", "id AS node", "1 AS load"
        )


def test_join_totals_splits_skewed_key_across_partitions(crowded):
    joined = join_totals(crowded, crowded.groupBy("key").count(), "key")
    partition_sizes = [
        size
        for _, size in joined.groupBy(spark_partition_id())
        .agg(count_distinct("node"))
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000


def test_tiles_cover_each_pair_once_and_are_balanced_across_tasks(crowded):
    def compute_tile_stats(tile):
        n_probe_rows = sum(tile["probes"].to_pylist())
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {
                "task": [partition_id],
                "n_rows": [len(tile)],
                "n_pairs": [n_probe_rows * (len(tile) - n_probe_rows)],
            }
        )

    tiles = group_into_tiles(crowded.where("node < 10000"), crowded, ["key"], 2000)
    tile_stats = tiles.applyInArrow(
        compute_tile_stats, "task BIGINT, n_rows BIGINT, n_pairs BIGINT"
    ).toPandas()
    assert (
        tile_stats.n_pairs.sum() == 9000 * 18_000 + 1000
        and tile_stats.n_rows.max() < 4500
    )
    assert tile_stats.groupby("task").n_pairs.sum().max() < tile_stats.n_pairs.sum() / 4


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediates = []
    result = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(stored(spark.range(5)))
        or intermediates[0].where("id > 1"),
    )
    assert result.count() == 3 and not any(
        exists(spark, file) for file in intermediates[0].inputFiles()
    )
