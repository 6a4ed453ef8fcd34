import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from starfit.operators.ratings import usable
from starfit.operators.splits import (
    SAMPLE_KEY_BITS,
    coarse_sample_key,
    build_covered_holdout,
    hash_split,
    summarize_strata,
    mark_stratified_sample,
    stratified_split,
)
from starfit.queries import preparation
from starfit.sources.dataset import Dataset
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, make_ratings_df, collect_tuples

SPLIT_FRACTIONS = {"holdout": 0.1, "test": 0.18, "train": 0.72}
USER_MOVIE_KEY = ("user_id", "movie_id")


def make_stratum_fn(values):
    boundaries = {
        boundary
        for boundary in np.quantile(values, [0.25, 0.5, 0.75])
        if boundary > min(values)
    }
    return lambda value: sum(int(boundary < value) for boundary in boundaries)


@pytest.mark.parametrize("share", [0, 0.07, 0.5, 1])
def test_stratified_sample_selects_lowest_keys_per_stratum(spark, any_limits, share):
    rng = random.Random(3)
    sample_keys = (
        [rng.getrandbits(SAMPLE_KEY_BITS) for _ in range(6)]
        + list(range(30))
        + [2**SAMPLE_KEY_BITS - 1] * 20
    )
    rows = [
        (rng.randrange(10) / 2, rng.choice(sample_keys), rng.choice("abc"))
        for _ in range(400)
    ]
    get_stratum = make_stratum_fn([row[0] for row in rows])
    by_stratum = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], row[0], row[2])):
        by_stratum[get_stratum(row[0])].append(row)
    expected = [
        (*row, stratum, rank < math.ceil(len(stratum_rows) * Fraction(str(share))))
        for stratum, stratum_rows in by_stratum.items()
        for rank, row in enumerate(stratum_rows)
    ]
    df = literal_table(
        spark, rows, "rating DOUBLE, ticket BIGINT, tag STRING"
    ).repartition(3)
    assert_same_rows(
        mark_stratified_sample(df, share, "ticket", ["rating", "tag"]).collect(),
        expected,
    )


@pytest.mark.parametrize("share", [0, 0.07, 0.7, 1])
def test_coarse_and_full_sample_keys_select_same_rows(spark, share):
    rng = random.Random(4)
    sample_keys = (
        [rng.getrandbits(SAMPLE_KEY_BITS) for _ in range(30)]
        + list(range(10)) * 3
        + [2**SAMPLE_KEY_BITS - 1]
    )
    rows = [
        (rng.randrange(10) / 2, rng.choice(sample_keys), rng.choice("abc"))
        for _ in range(400)
    ]
    df = literal_table(spark, rows, "rating DOUBLE, whole BIGINT, tag STRING")
    df = df.selectExpr("*", f"{coarse_sample_key('whole')} AS coarse").repartition(3)
    marked_df = mark_stratified_sample(
        df, share, "coarse", ["rating", "tag"], whole_ticket="whole"
    )
    assert_same_rows(
        marked_df.collect(),
        mark_stratified_sample(df, share, "whole", ["rating", "tag"]).collect(),
    )


def test_stratified_split_has_exact_counts_and_preserves_rows(
    spark, odd_dir, any_limits
):
    rows = preparation.stratified_split(spark, odd_dir).collect()
    input_rows = usable(Dataset(spark, odd_dir).ratings).collect()
    assert_same_rows([row[:4] for row in rows], input_rows)
    get_stratum = make_stratum_fn([row.rating for row in input_rows])
    assert all(row.stratum == get_stratum(row.rating) for row in rows)
    test_counts = Counter(row.stratum for row in rows if row.set_name == "test")
    assert test_counts == {
        stratum: math.ceil(size / 5)
        for stratum, size in Counter(row.stratum for row in rows).items()
    }


def test_stratified_split_depends_on_seed_not_partitioning(spark, small_dir):
    ratings_df = usable(Dataset(spark, small_dir).ratings)
    baseline = Counter(stratified_split(ratings_df, 0.2, 2).collect())
    assert (
        Counter(
            stratified_split(
                ratings_df.orderBy("rating").repartition(7), 0.2, 2
            ).collect()
        )
        == baseline
    )
    assert Counter(stratified_split(ratings_df, 0.2, 3).collect()) != baseline


def test_duplicates_are_sampled_at_same_rate_as_unique_rows(spark):
    rows = [(1, 1, 3.0)] * 1000 + [(user_id, 2, 3.0) for user_id in range(2000)]
    test_df = stratified_split(make_ratings_df(spark, rows), 0.2, 2).filter(
        "set_name = 'test'"
    )
    assert test_df.count() == 600
    assert 150 < test_df.filter("movie_id = 1").count() < 250


def test_splits_handle_single_row_and_empty_input(spark, empty_dir):
    assert collect_tuples(
        stratified_split(make_ratings_df(spark, [(1, 1, 3.0)]), 0.2, 2)
    ) == [(1, 1, 3.0, None, 0, "test")]
    assert preparation.stratified_split(spark, empty_dir).count() == 0
    assert preparation.approx_stable_split(spark, empty_dir).count() == 0


def test_constant_ratings_and_empty_strata(spark):
    def collect_strata(values):
        return sorted(
            collect_tuples(
                summarize_strata(
                    make_ratings_df(spark, [(1, 1, value) for value in values]),
                    {"quota": 0.07},
                )
            )
        )

    assert collect_strata([2.0] * 100) == [(0, 2.0, 2.0, 100, 7)]
    assert collect_strata([1.0, 5.0]) == [(0, 1.0, 2.0, 1, 1), (3, 4.0, 5.0, 1, 1)]


def test_rejects_invalid_split_fractions(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_split(make_ratings_df(spark, []), 1.5, 1)
    with pytest.raises(ValueError, match="add up"):
        hash_split(make_ratings_df(spark, []), {"a": 0.5, "b": 0.6}, 1, USER_MOVIE_KEY)


def test_hash_split_depends_only_on_user_movie_key(spark, odd_dir):
    rows = preparation.approx_stable_split(spark, odd_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], usable(Dataset(spark, odd_dir).ratings).collect()
    )
    assignments = {(row.user_id, row.movie_id, row.set_name) for row in rows}
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    resplit_df = hash_split(
        make_ratings_df(spark, [(*row[:2], 1.0, 5) for row in rows[::3]]),
        SPLIT_FRACTIONS,
        1,
        USER_MOVIE_KEY,
    )
    assert (
        set(collect_tuples(resplit_df.select(*USER_MOVIE_KEY, "set_name")))
        <= assignments
    )


def test_hash_split_preserves_fractions_within_movie_or_user(spark):
    n = 20_000
    pairs_df = spark.range(n).selectExpr(
        "stack(3, 0, id, 7L, 1, 7L, id, 2, id, id) AS (shape, user_id, movie_id)"
    )
    counts = (
        hash_split(pairs_df, SPLIT_FRACTIONS, 1, USER_MOVIE_KEY)
        .groupBy("shape", "set_name")
        .count()
        .collect()
    )
    assert len(counts) == 9
    for _, name, count in counts:
        assert abs(count - n * SPLIT_FRACTIONS[name]) < 4 * math.sqrt(
            n * SPLIT_FRACTIONS[name] * (1 - SPLIT_FRACTIONS[name])
        )


def test_holdout_coverage_is_checked_per_key_against_original_train_set(spark):
    train_df = make_ratings_df(spark, [(1, 10, 1.0), (2, 20, 1.0), (None, 30, 1.0)])
    candidates_df = make_ratings_df(
        spark,
        [(1, 20, 2.0), (None, 10, 2.0), (1, None, 2.0), (3, 10, 2.0), (3, 20, 2.0)],
    )
    result_df = (
        build_covered_holdout(train_df, candidates_df, USER_MOVIE_KEY)
        .filter("rating = 2")
        .select(*USER_MOVIE_KEY, "moved")
    )
    assert_same_rows(
        result_df.collect(),
        [
            (1, 20, False),
            (None, 10, False),
            (1, None, True),
            (3, 10, True),
            (3, 20, True),
        ],
    )
