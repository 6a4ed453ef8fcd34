"""Tests for operators that avoid enumerating all pairs, checked against brute-force implementations."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from starfit.operators.components import find_rating_components
from starfit.operators.concordance import count_concordant_pairs
from starfit.operators.lookup import Lookup
from starfit.operators.similarity import compute_cosine_similarities
from starfit.queries import exploration, shared_sql
from starfit.sources.scratch import literal_table
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_ratings_df,
    list_scratch_tables,
)


def reference_connected_components(edges):
    components = []
    for user, movie in edges:
        endpoints = {("user", user), ("movie", movie)}
        components = [c for c in components if not c & endpoints] + [
            endpoints.union(*(c for c in components if c & endpoints))
        ]
    for component in components:
        user_ids = [node_id for node_type, node_id in component if node_type == "user"]
        yield from (
            (*node, min(user_ids), len(user_ids), len(component) - len(user_ids))
            for node in component
        )


def test_components_match_reference_on_edge_case_data(spark, odd_dir, any_limits):
    edges = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT user_id, movie_id FROM {shared_sql.TRAIN}")
        .fetchall()
    )
    assert_same_rows(
        exploration.rating_components(spark, odd_dir).collect(),
        reference_connected_components(edges),
    )


def test_components_handle_long_chains_and_isolated_edges(spark, tight_limits):
    ids = random.Random(2).sample(range(1000), 400)
    edges = [
        (ids[i], ids[i + step])
        for i in range(399)
        for step in (0, 1)
        if step == 0 or i not in (250, 390, 391, 393)
    ]
    tables_before = list_scratch_tables(spark)
    components_df = find_rating_components(
        make_ratings_df(spark, [(*edge, 3.0) for edge in edges])
    )
    assert list_scratch_tables(spark) == tables_before
    assert_same_rows(components_df.collect(), reference_connected_components(edges))


def test_empty_input_has_no_components(spark, empty_dir):
    assert exploration.rating_components(spark, empty_dir).count() == 0


@pytest.mark.parametrize("n_values", [1, 2, 150])
def test_concordant_pair_counts_handle_tied_scores_and_any_rating_scale(
    spark, any_limits, n_values
):
    rng = random.Random(n_values)
    scores = {movie: rng.choice([-0.0, 0.0, 0.25, rng.random()]) for movie in range(30)}
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(32), rng.randrange(n_values) / 7)
        for _ in range(300)
    ]
    expected = defaultdict(lambda: np.zeros(3, int))
    for low, high in combinations(
        sorted((row for row in rows if row[1] in scores), key=lambda row: row[2]), 2
    ):
        if low[0] == high[0] and low[1] != high[1] and low[2] != high[2]:
            expected[low[0]] += (
                1,
                scores[low[1]] < scores[high[1]],
                scores[low[1]] == scores[high[1]],
            )
    lookup = Lookup.of(
        literal_table(spark, scores.items(), "movie_id BIGINT, score DOUBLE"),
        "movie_id",
    )
    pair_counts_df = count_concordant_pairs(make_ratings_df(spark, rows), lookup)
    assert_same_rows(
        pair_counts_df.collect(),
        [(user, *counts.tolist()) for user, counts in expected.items()],
    )


@pytest.mark.parametrize("n_raters_of_everything", [0, 1, 2, 4])
def test_cosine_similarity_handles_users_who_rate_every_movie(
    spark, any_limits, n_raters_of_everything
):
    rng = random.Random(4)
    movie_vectors = defaultdict(dict)
    for user in range(60):
        movies = (
            range(70)
            if user < n_raters_of_everything
            else {0, *rng.sample(range(14), 4)}
        )
        for movie in movies:
            movie_vectors[movie][user] = 0.0 if movie == 5 else rng.gauss(0, 1)
    expected = []
    for a, b in permutations(movie_vectors, 2):
        x, y = (
            np.array(
                [
                    movie_vectors[movie][user]
                    for user in sorted(
                        movie_vectors[a].keys() & movie_vectors[b].keys()
                    )
                ]
            )
            for movie in (a, b)
        )
        if len(x) >= 3 and x.any() and y.any():
            expected.append((a, b, len(x), x @ y / np.sqrt((x @ x) * (y @ y))))
    rows = [
        (user, movie, value)
        for movie, vector in movie_vectors.items()
        for user, value in vector.items()
    ]
    df = literal_table(spark, rows, "user_id BIGINT, movie_id BIGINT, value DOUBLE")
    assert_same_rows(compute_cosine_similarities(df, min_common=3).collect(), expected)
