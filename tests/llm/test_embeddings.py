import math

import numpy as np

from starfit.llm.embeddings import RandomProjectionSearch
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import min_component_ids, with_conflicting_columns


def embeddings(spark, rows, num_partitions=3):
    return literal_table(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).repartition(num_partitions)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_finds_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    random_vectors = l2_normalize(rng.standard_normal((4000, 64)))
    vectors = np.vstack(
        [
            random_vectors,
            make_vectors_at_cosine(rng, random_vectors[:500], 0.9001),
            make_vectors_at_cosine(rng, random_vectors[500:1000], 0.8999),
        ]
    )
    result_df = RandomProjectionSearch(window=64).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    n_links = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.95 * expected.sum()


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((300, 32)))
    dense_cluster = make_vectors_at_cosine(
        rng, centroids[[0] * 1300], rng.uniform(0.955, 0.999, (1300, 1))
    )
    arc_vectors = np.array(
        [[math.cos(step / 20), math.sin(step / 20)] + [0] * 30 for step in range(60)]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centroids,
                dense_cluster,
                arc_vectors,
                centroids[[1] * 500],
                4 * centroids[:3],
                dense_cluster[:40],
            ]
        )
    )
    adjacency = exact_adjacency_matrix(vectors)
    ids = list(range(len(vectors)))
    component_ids = min_component_ids(ids, np.argwhere(np.triu(adjacency)).tolist())
    result_df = RandomProjectionSearch(window=32, passes=6).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    is_representative = [
        vec_id == component_id for vec_id, component_id in enumerate(component_ids)
    ]
    assert_same_rows(
        collect_tuples(result_df),
        zip(ids, adjacency.sum(axis=1).tolist(), component_ids, is_representative),
    )


def test_link_counts_are_exact_at_boundary_of_large_cluster(spark):
    rng = np.random.default_rng(3)
    centroid = l2_normalize(rng.standard_normal((1, 64)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(rng, centroid[[0] * 3000], 0.98),
            make_vectors_at_cosine(rng, centroid[[0] * 60], 0.895),
        ]
    )
    result_rows = (
        RandomProjectionSearch()
        .groups(embeddings(spark, enumerate(vectors.tolist())))
        .orderBy("vec_id")
        .collect()
    )
    n_links = np.array([row.n_links for row in result_rows])
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert n_links[3000:].sum() == expected[3000:].sum()
    assert (n_links == expected).all() and {
        row.component_id for row in result_rows
    } == {0}


def test_finds_pairs_among_many_below_threshold_neighbors(spark):
    rng = np.random.default_rng(4)
    random_vectors = l2_normalize(rng.standard_normal((6000, 64)))
    # A third of the rows have a cosine similarity of about 0.8 with each other, and 0.91 with one paired row.
    offsets = l2_normalize(rng.standard_normal((1500, 63)))
    cluster_vectors = np.insert(
        np.vstack([offsets, make_vectors_at_cosine(rng, offsets, 0.55)]), 0, 2, axis=1
    )
    vectors = np.vstack([cluster_vectors, random_vectors])
    result_df = RandomProjectionSearch(window=32).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    n_links, component_ids = np.array(
        result_df.orderBy("vec_id").select("n_links", "component_id").collect()
    ).T
    expected = np.pad(
        exact_adjacency_matrix(cluster_vectors).sum(axis=1), (0, len(random_vectors))
    )
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.98 * expected.sum()
    assert (component_ids[:1500] == component_ids[1500:3000]).mean() >= 0.98


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [3.0, None, 0.0],
        [3.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [3.0, 1.0]),
        (4, [0.0, -1e300, 0.0]),
        (4, [0.0, -1e300, 0.0]),
        (None, [0.0, -1e-300, 0.0]),
        (None, [-1.0, 0.0, 0.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
        (None, 0, None, False),
    ]
    assert_same_rows(
        collect_tuples(
            RandomProjectionSearch().groups(
                with_conflicting_columns(embeddings(spark, rows))
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert RandomProjectionSearch().groups(embeddings(spark, [])).count() == 0


def test_pass_count_grows_with_row_count():
    pass_counts = [
        RandomProjectionSearch().n_passes(n_rows)
        for n_rows in (0, 128, 10**4, 10**6, 10**9)
    ]
    assert (
        pass_counts == sorted(pass_counts)
        and pass_counts[:2] == [1, 1]
        and pass_counts[-1] < 200
    )
