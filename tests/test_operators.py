"""Tests that compare the skew-resistant operators with plain Python reference results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from starfit.operators.copies import (
    multiset_digest,
    number_duplicates,
    null_safe_anti_join,
)
from starfit.operators.lookup import Lookup, attach
from starfit.operators.quantiles import Histogram
from starfit.operators.ranking import number_rows, running_total, top_k_per_group
from starfit.operators.ratings import catalogue_of, usable
from starfit.session import BROADCAST_BYTES_KEY, run_concurrently
from starfit.sources.dataset import Dataset
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_attach_matches_null_safe_join(spark, any_limits, how):
    rows = (
        [("hot", 0)] * 90
        + [(None, 1)] * 40
        + [("unlisted", 2)] * 30
        + [("", 3), ("cold", 4)]
    )
    lookup_rows = [("hot", 10), ("hot", 11), (None, 12), ("cold", 13), ("unused", 14)]
    matches_per_row = [
        [value for key, value in lookup_rows if key == row[0]] for row in rows
    ]
    expected = {
        "left": [
            (*row, value)
            for row, matches in zip(rows, matches_per_row)
            for value in matches or [None]
        ],
        "inner": [
            (*row, value)
            for row, matches in zip(rows, matches_per_row)
            for value in matches
        ],
        "left_semi": [row for row, matches in zip(rows, matches_per_row) if matches],
        "left_anti": [
            row for row, matches in zip(rows, matches_per_row) if not matches
        ],
    }
    lookup = Lookup.of(
        literal_table(spark, lookup_rows, "key STRING, value INT"), "key"
    )
    joined_df = attach(
        literal_table(spark, rows, "key STRING, x INT").repartition(5), lookup, how=how
    )
    assert_same_rows(joined_df.collect(), expected[how])


def test_skewed_key_with_identical_rows_is_spread_across_partitions(
    spark, tight_limits
):
    with settings(spark, MANY_PARTITIONS_CONF):
        skewed_df = spark.range(0, 3200, 1, 32).selectExpr("id DIV 3199 AS key")
        joined_df = attach(
            skewed_df,
            Lookup.of(spark.range(2).selectExpr("id AS key", "id AS value"), "key"),
        )
        assert joined_df.count() == 3200
        assert max_partition_size(joined_df) <= 800


def test_skewed_key_in_single_partition_is_redistributed(spark, tight_limits):
    with settings(spark, MANY_PARTITIONS_CONF):
        skewed_df = (
            spark.range(3200)
            .repartition(2, lit(0))
            .selectExpr("id DIV 3199 AS key", "id")
        )
        joined_df = attach(
            skewed_df,
            Lookup.of(spark.range(2).selectExpr("id AS key", "id AS value"), "key"),
        )
        assert max_partition_size(skewed_df) == joined_df.count() == 3200
        assert max_partition_size(joined_df) <= 500


def test_salted_joins_on_same_key_share_shuffle_and_preserve_scan_pruning(
    spark, odd_dir, tight_limits
):
    dataset = Dataset(spark, odd_dir)
    title_lookup, genre_lookup = (
        catalogue_of(dataset.movies, attribute) for attribute in ("title", "genres")
    )
    plan = get_executed_plan(
        attach(usable(dataset.ratings), title_lookup, genre_lookup).select(
            "rating", "title", "genres"
        )
    )
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange hashpartitioning(movie_id") == 1
    assert "IsNotNull(rating)" in plan and "rated_at" not in plan


def test_salted_join_recovers_from_lost_shuffle_files(spark, tight_limits):
    with settings(spark, MANY_PARTITIONS_CONF):
        df = (
            spark.range(0, 600, 1, 3)
            .repartition(8, "id")
            .selectExpr("id % 2 AS key", "id AS `row number`")
        )
        joined_rdd = attach(
            df, Lookup.of(spark.range(2).selectExpr("id AS key", "-id AS value"), "key")
        ).rdd
        rows_before_loss = spark.sparkContext.runJob(joined_rdd, list, range(8))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows_after_loss = spark.sparkContext.runJob(joined_rdd, list, range(8, 16))
    assert rows_before_loss and rows_after_loss
    assert_same_rows(
        rows_before_loss + rows_after_loss, [(i % 2, i, -(i % 2)) for i in range(600)]
    )


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: 10_000}):
        small_lookup, large_lookup = (
            Lookup.of(
                spark.range(10).selectExpr("id", f"repeat('x', {n}) AS text"), "id"
            )
            for n in (5, 5000)
        )
        assert small_lookup.is_small and not large_lookup.is_small
        assert "SortMergeJoin" not in get_executed_plan(
            attach(spark.range(5), small_lookup)
        )
        assert "SortMergeJoin" in get_executed_plan(
            attach(spark.range(5), large_lookup)
        )


def test_row_numbers_and_running_totals_span_partitions(spark):
    values = random.Random(1).sample(range(1000), 300)
    with settings(spark, MANY_PARTITIONS_CONF):
        df = literal_table(
            spark, [(value,) for value in values], "x BIGINT"
        ).repartition(4)
        values_desc = sorted(values, reverse=True)
        assert collect_tuples(number_rows(df, [desc("x")])) == [
            (value, i) for i, value in enumerate(values_desc, 1)
        ]
        assert_same_rows(
            running_total(df, [desc("x")], "x", "total").collect(),
            zip(values_desc, accumulate(values_desc)),
        )


def test_number_rows_spreads_ties_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(
            spark.range(0, 800, 1, 8).selectExpr("id DIV 799 AS x"), ["x"]
        )
        assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 801))
        assert max_partition_size(numbered_df) <= 200


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS g", "id"), "g", "id DESC", 2
    )
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_k_df).splitlines())
        if "WindowGroupLimit" in line
    )
    assert_same_rows(
        top_k_df.collect(), [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )


@pytest.mark.parametrize("n_rows", [1, 2, 7, 400])
def test_quantiles_are_exact(spark, any_limits, n_rows):
    rng = random.Random(n_rows)
    values = [rng.choice([3.0, rng.gauss(3, 1)]) for _ in range(n_rows)]
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    histogram = Histogram(
        literal_table(spark, [(value,) for value in values], "x DOUBLE"), "x"
    )
    assert histogram.quantiles(probabilities) == pytest.approx(
        np.quantile(values, probabilities), abs=1e-14
    )


def test_number_duplicates_spreads_rows_across_partitions(spark, tight_limits):
    numbered_df = number_duplicates(
        literal_table(spark, [(1,)] * 100 + [(None,)] * 12 + [(2,)] * 13, "x INT")
    )
    assert_same_rows(
        numbered_df.collect(),
        [(x, i + 1) for x, n in ((1, 100), (None, 12), (2, 13)) for i in range(n)],
    )
    assert max_partition_size(numbered_df) <= 36


def test_null_safe_anti_join_removes_all_matching_duplicates(spark, any_limits):
    left_df = literal_table(
        spark, [(1, None)] * 2 + [(None, 1)] * 30 + [(1, 2)], "a INT, b INT"
    )
    right_df = literal_table(spark, [(1, None), (2, 1)], "a INT, b INT")
    assert Counter(collect_tuples(null_safe_anti_join(left_df, right_df))) == {
        (None, 1): 30,
        (1, 2): 1,
    }


def test_digest_depends_on_duplicates_and_null_position_but_not_row_order(spark):
    def compute_digest(rows):
        return (
            literal_table(spark, rows, "a INT, b INT")
            .selectExpr(multiset_digest(["a", "b"]))
            .first()[0]
        )

    rows = [(1, None), (1, None), (2, 3)]
    assert compute_digest(rows) == compute_digest(rows[::-1])
    assert (
        len(
            {
                compute_digest(rows),
                compute_digest([(1, None), (2, 3), (2, 3)]),
                compute_digest([(1, None), (None, 1), (2, 3)]),
            }
        )
        == 3
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
