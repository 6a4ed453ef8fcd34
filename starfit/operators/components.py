"""Connected components of the user-movie rating graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import usable
from starfit.session import get_max_task_rows
from starfit.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_scope


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return every user and movie with its component's id (the smallest user id in it) and size.

    Effects are only comparable within a component, because no ratings link the scales of different components.
    """
    edges = usable(ratings).select("user_id", "movie_id")
    # A user connects all the movies they rated, so the user node can be contracted into one of those movies.
    user_nodes = Lookup.of(
        edges.groupBy("user_id").agg(
            expr("min(movie_id) AS node"), expr("count(*) AS n")
        ),
        "user_id",
    )
    users = user_nodes.table.selectExpr(
        "'user' AS entity", "user_id AS entity_id", "node"
    )
    movies = (
        edges.select("movie_id")
        .distinct()
        .selectExpr("'movie'", "movie_id", "movie_id")
    )
    with scratch_scope(ratings.sparkSession):
        labels = label_connected_components(
            attach(edges, user_nodes.expecting("n")).selectExpr(
                "movie_id AS a", "node AS b"
            )
        )
        members = checkpoint(
            attach(users.union(movies), labels).selectExpr(
                "entity", "entity_id", "coalesce(label, node) AS label"
            )
        )

    components = members.groupBy("label").agg(
        expr("min(IF(entity = 'user', entity_id, NULL)) AS component_id"),
        expr("count_if(entity = 'user') AS n_users"),
        expr("count_if(entity = 'movie') AS n_movies"),
    )
    return attach(
        members, Lookup.of(components, "label").expecting("n_users + n_movies")
    ).drop("label")


def label_connected_components(edges: DataFrame) -> Lookup:
    """Return each `node`'s component `label` for the edge list (`a`, `b`). Omitted nodes are their own label.

    Each iteration contracts every node into its neighbour with the lowest hash. For any graph, this removes a
    constant fraction of the nodes in expectation (Bögeholz, Brand and Todor, 2020), so even a long chain needs
    only O(log n) iterations. Once the remaining edges fit in a single task, union-find completes the labelling.
    """
    contractions = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges > get_max_task_rows(edges.sparkSession):
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates = endpoints.selectExpr("node", "explode(array(a, b)) AS label")
        mapping = candidates.groupBy("node").agg(
            expr(f"min_by(label, xxhash64({len(contractions)}, label)) AS label")
        )
        contractions.append(Lookup.of(mapping, "node"))
        for _ in range(2):
            edges = attach(
                edges.selectExpr("a AS node", "b"), contractions[-1]
            ).selectExpr("b AS a", "label AS b")
        edges, n_edges = _deduplicate_edges(edges)

    labels = Lookup.of(
        edges.coalesce(1).mapInArrow(_union_find, "node BIGINT, label BIGINT"), "node"
    )
    for mapping in reversed(contractions):
        propagated = attach(
            mapping.table.selectExpr("node AS origin", "label AS node"), labels
        )
        labels = Lookup.of(
            propagated.selectExpr("origin AS node", "coalesce(label, node) AS label"),
            "node",
            columnar=True,
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    checkpointed, metrics = checkpoint_with_metrics(
        distinct_edges, columnar=True, n_edges="count(*)"
    )
    return checkpointed, metrics["n_edges"]


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    yield pa.record_batch(
        [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())],
        ["node", "label"],
    )
