"""Detect near-duplicate embeddings with random projection locality-sensitive hashing (LSH; Charikar, 2002).

Each pass computes a bit signature per vector from the signs of its random projections, sorts the vectors by
signature, and compares each with a sliding window of its successors. Similar vectors tend to share a signature
prefix, so each pass has a fair chance of placing them in one window. Verified pairs from all passes are unioned.

A window cannot hold all neighbours of a vector in a dense cluster. These vectors are flagged as `crowded` and keep
only enough edges to preserve connectivity. Exact degrees are then recomputed for every member of their component.

A window can also fill up with candidates just below the threshold. To handle this, vectors are bucketed by signature
prefix, and buckets larger than a window get a tiled all-pairs comparison. Two vectors in the same bucket are therefore
always candidates, and the recall guarantee does not depend on the distribution of the other vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    first,
    hypot,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from starfit.llm.arrays import mark_group_starts, flatten_list_array
from starfit.llm.columns import let
from starfit.llm.tables import (
    group_into_tiles,
    join_totals,
    stored,
    materialize_with_cleanup,
    with_component_labels,
)
from starfit.operators.ranking import number_rows

_SIGNATURE_BITS = 62
_WINDOWS_PER_BLOCK = 8
# A vector is flagged as `crowded` when its neighbour count reaches this fraction of the window size.
_DENSE_FRACTION = 1 / 8
_TILE_VECTORS = 1024
_BUCKET_ORDER = ("bucket", "party", "node")
_PAIRS_SCHEMA = "a BIGINT, b BIGINT, a_copies BIGINT, b_copies BIGINT, a_crowded BOOLEAN, b_crowded BOOLEAN"
_VECTOR_DIGEST_SQL = "struct(xxhash64(0, vector) AS high, xxhash64(1, vector) AS low)"
_IS_VALID_VECTOR_SQL = "nvl(forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0), false)"


@dataclass(frozen=True)
class RandomProjectionSearch:
    """Links vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    A pair exactly at the threshold is found with probability at least `recall`, regardless of the data distribution;
    more similar pairs have higher recall. Cost is quadratic in the size of a cluster just below the threshold. More
    `passes` produce smaller buckets. Vectors are shuffled in batches of `passes_at_once` passes.
    """

    threshold: float = 0.9
    window: int = 128
    recall: float = 0.98
    passes: int | None = None
    passes_at_once: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "The threshold and the recall must lie between 0 and 1, and the window be positive."
            )

    def n_passes(self, n_vectors: int) -> int:
        """Return `passes` if set, or the number needed to achieve `recall` when buckets average one window in size."""
        if self.passes or n_vectors <= self.window:
            return self.passes or 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** math.log2(
            n_vectors / self.window
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def bucket_signs(self, n_passes: int) -> int:
        """Return the maximum prefix length that a pair at the threshold shares in some pass with probability `recall`."""
        collision_prob = -math.expm1(math.log1p(-self.recall) / n_passes)
        return min(
            int(
                math.log(collision_prob)
                / math.log1p(-math.acos(self.threshold) / math.pi)
            ),
            _SIGNATURE_BITS,
        )

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) input row.

        `n_links` is the number of other rows linked directly. `component_id` is the smallest id in the row's
        connected component, and `kept` is true when that is the row's own id. Rows with a null id are linked
        normally but never kept. Duplicate rows are linked to each other and get the same result.

        Vectors that are null, empty or all zeros, or that contain a null or non-finite element, have no links.
        Vectors of different dimensions are never linked.
        """
        vectors = embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding AS vector"
        )
        valid_vectors = vectors.filter(_IS_VALID_VECTOR_SQL).selectExpr(
            "*", f"{_VECTOR_DIGEST_SQL} AS digest"
        )

        def build_components() -> DataFrame:
            deduplicated = valid_vectors.groupBy("digest").agg(
                first("vector").alias("vector"),
                F.min("vec_id").alias("first"),
                count("*").alias("copies"),
            )
            nodes = stored(
                deduplicated.withColumn("node", monotonically_increasing_id())
            )
            pairs = self._pairs(nodes)
            labelled = with_component_labels(nodes.drop("vector"), pairs)
            components = labelled.groupBy("label").agg(
                F.min("first").alias("component_id")
            )
            node_stats = (
                join_totals(labelled, components, "label")
                .join(self._degrees(nodes, pairs, labelled), "node", "left")
                .selectExpr(
                    "digest", "copies - 1 + nvl(partners, 0) AS n_links", "component_id"
                )
            )
            valid_results = valid_vectors.join(node_stats, "digest").select(
                "vec_id", "n_links", "component_id"
            )
            return valid_results.union(
                vectors.filter(f"NOT {_IS_VALID_VECTOR_SQL}").selectExpr(
                    "vec_id", "0L", "vec_id"
                )
            )

        result = materialize_with_cleanup(embeddings.sparkSession, build_components)
        return result.selectExpr("*", "nvl(vec_id = component_id, false) AS kept")

    def _pairs(self, nodes: DataFrame) -> DataFrame:
        """Find similar pairs across all passes. Sorted vectors are split into blocks that overlap by one window."""
        n_passes = self.n_passes(nodes.count())
        seed = self.seed
        window = self.window
        threshold = self.threshold
        signatures = nodes.selectExpr(
            "node", "xxhash64(digest) AS content", "vector"
        ).mapInArrow(
            lambda batches: _compute_signatures(batches, n_passes, seed),
            "node BIGINT, content BIGINT, dimension INT, pass INT, signs BIGINT",
        )
        ranked = number_rows(
            signatures, ["pass", "dimension", "signs", xxhash64("pass", "content")]
        )
        prefix = shiftright("signs", _SIGNATURE_BITS - self.bucket_signs(n_passes))
        # The files are sorted by pass, so each scan below skips the other passes' row groups.
        sorted_nodes = stored(
            ranked.withColumn("prefix", prefix).drop("signs", "content")
        )
        block_size = window * _WINDOWS_PER_BLOCK
        blocks_sql = f"explode(sequence((place - {window}) DIV {block_size}, place DIV {block_size})) AS block"
        pair_dfs = [
            stored(
                sorted_nodes.filter(col("pass").isin(*pass_batch))
                .join(nodes.select("node", "copies", "vector"), "node")
                .selectExpr(
                    "pass", "dimension", "place", "node", "copies", "vector", blocks_sql
                )
                .groupBy("pass", "dimension", "block")
                .applyInArrow(
                    lambda table: _compare_windows(table, window, threshold),
                    _PAIRS_SCHEMA,
                )
            )
            for pass_batch in batched(range(n_passes), self.passes_at_once)
        ]
        window_pairs = _merge_pairs(pair_dfs)
        return _merge_pairs(
            [
                window_pairs,
                *self._bucket_pairs(nodes, sorted_nodes, window_pairs, n_passes),
            ]
        )

    def _bucket_pairs(
        self,
        nodes: DataFrame,
        sorted_nodes: DataFrame,
        known_pairs: DataFrame,
        n_passes: int,
    ) -> list[DataFrame]:
        """Find similar pairs in buckets that are too large for one window.

        These buckets are concatenated, each sorted by comparison group (`party`), and split into slices. A tile holds
        one or two slices. A vector is sent only to tiles where it is compared with another group in its bucket.
        """
        bucket_keys = ["pass", "dimension", "prefix"]
        threshold = self.threshold
        buckets = sorted_nodes.groupBy(*bucket_keys).agg(
            F.min("place").alias("bucket"), count("*").alias("size")
        )
        oversized_buckets = stored(buckets.filter(col("size") > self.window + 1))
        if oversized_buckets.isEmpty():
            return []
        members = sorted_nodes.join(oversized_buckets, bucket_keys).join(
            _assign_comparison_groups(nodes, known_pairs), "node"
        )
        ranked = stored(
            number_rows(
                stored(members.select("pass", "bucket", "party", "node")), _BUCKET_ORDER
            )
        )
        rank_range = expr("struct(min(place) AS low, max(place) AS high)")
        group_ranges = (
            ranked.groupBy("bucket", "party")
            .agg(rank_range.alias("own"))
            .filter("own.low < own.high")
        )
        with_bucket_ranges = stored(
            join_totals(
                ranked,
                ranked.groupBy("bucket").agg(rank_range.alias("whole")),
                "bucket",
            )
        )

        def build_slices_sql(low: str, high: str) -> str:
            return f"IF({low} > {high}, array(), sequence(({low}) DIV {_TILE_VECTORS}, ({high}) DIV {_TILE_VECTORS}))"

        preceding = build_slices_sql("whole.low", "nvl(own.low, place) - 1")
        following = build_slices_sql("nvl(own.high, place) + 1", "whole.high")
        slice_assignments = stored(
            join_totals(
                with_bucket_ranges, group_ranges, ["bucket", "party"], "left"
            ).selectExpr(
                "pass",
                *_BUCKET_ORDER,
                f"place DIV {_TILE_VECTORS} AS slice",
                f"array_union({preceding}, {following}) AS met",
            )
        )
        tiles_sql = "inline(transform(met, other -> struct(least(slice, other) AS low, greatest(slice, other) AS high)))"
        return [
            stored(
                slice_assignments.filter(col("pass").isin(*pass_batch))
                .join(nodes.select("node", "copies", "vector"), "node")
                .selectExpr(*_BUCKET_ORDER, "slice", "copies", "vector", tiles_sql)
                .groupBy("low", "high")
                .applyInArrow(
                    lambda table: _compare_buckets(table, threshold), _PAIRS_SCHEMA
                )
            )
            for pass_batch in batched(range(n_passes), self.passes_at_once)
        ]

    def _degrees(
        self, nodes: DataFrame, pairs: DataFrame, labelled: DataFrame
    ) -> DataFrame:
        """Count the neighbouring rows (`partners`) of each linked `node`, excluding its exact duplicates."""
        endpoints = pairs.selectExpr(
            "stack(2, a, b_copies, a_crowded, b, a_copies, b_crowded) AS (node, n, crowded)"
        )
        degrees = stored(
            endpoints.groupBy("node").agg(
                F.sum("n").alias("partners"), F.max("crowded").alias("crowded")
            )
        )
        if degrees.filter("crowded").isEmpty():
            return degrees.drop("crowded")
        linked_nodes = degrees.select("node", "crowded").join(
            labelled.select("node", "label"), "node"
        )
        dense_members = join_totals(
            linked_nodes.drop("crowded"),
            linked_nodes.filter("crowded").select("label").distinct(),
            "label",
        )
        dense_members = stored(
            dense_members.join(nodes.select("node", "copies", "vector"), "node")
        )
        return (
            degrees.drop("crowded")
            .join(dense_members, "node", "left_anti")
            .unionByName(self._recount(dense_members))
        )

    def _recount(self, members: DataFrame) -> DataFrame:
        """Compute exact neighbour counts (`partners`) for all members of the given components.

        Members within half the threshold angle of their component's centroid form its core. By the triangle
        inequality, core members are all linked to each other, so they are only compared with non-core members.
        """
        coordinates = members.select("label", posexplode(_l2_normalize(col("vector"))))
        coordinate_sums = coordinates.groupBy("label", "pos").agg(
            F.sum("col").alias("sum")
        )
        centroids = coordinate_sums.groupBy("label").agg(
            expr("sort_array(collect_list(struct(pos, sum))).sum AS centre")
        )
        centroid_similarity = _dot(_l2_normalize(col("vector")), col("centre"))
        is_core = coalesce(
            centroid_similarity >= math.cos(math.acos(self.threshold) / 2) + 1e-9,
            lit(False),
        )
        classified = join_totals(
            members,
            centroids.select("label", _l2_normalize(col("centre")).alias("centre")),
            "label",
        )
        classified = stored(
            classified.withColumns({"core": is_core, "load": lit(1)}).drop("centre")
        )

        queries = classified.withColumn("for_core", col("core"))
        candidates = classified.selectExpr(
            "*", "explode(IF(core, array(false), array(false, true))) AS for_core"
        )
        threshold = self.threshold
        tile_counts = group_into_tiles(
            queries, candidates, ["label", "for_core"], _TILE_VECTORS
        ).applyInArrow(
            lambda table: _count_neighbors(table, threshold),
            "node BIGINT, partners BIGINT",
        )
        core_sizes = (
            classified.filter("core")
            .groupBy("label")
            .agg(F.sum("copies").alias("n_core"))
        )
        core_counts = join_totals(
            classified.filter("core"), core_sizes, "label"
        ).selectExpr("node", "n_core - copies")
        return (
            tile_counts.union(core_counts)
            .groupBy("node")
            .agg(F.sum("partners").alias("partners"))
        )


def _merge_pairs(pair_dfs: list[DataFrame]) -> DataFrame:
    pairs = reduce(DataFrame.union, pair_dfs).groupBy("a", "b", "a_copies", "b_copies")
    return stored(
        pairs.agg(
            F.max("a_crowded").alias("a_crowded"), F.max("b_crowded").alias("b_crowded")
        )
    )


def _assign_comparison_groups(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each `node` a comparison group (`party`): its component if that is dense, otherwise a singleton.

    A component is dense if it contains a `crowded` vector. Its degrees are recomputed later, so no edges are
    needed within a group, and one edge is enough between any two groups.
    """
    dense_nodes = pairs.filter("a_crowded OR b_crowded").selectExpr("a AS node")
    if dense_nodes.isEmpty():
        return nodes.selectExpr("node", "node AS party")
    labelled = with_component_labels(nodes.select("node"), pairs)
    dense_components = (
        labelled.join(dense_nodes, "node", "left_semi")
        .groupBy("label")
        .agg(F.min("node").alias("party"))
    )
    return stored(
        join_totals(labelled, dense_components, "label", "left").selectExpr(
            "node", "nvl(party, node) AS party"
        )
    )


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    l2_norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return let(l2_norm, lambda norm: transform(vector, lambda x: try_divide(x, norm)))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow and underflow when squaring."""
    matrix = (
        flatten_list_array(table["vector"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n_passes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique().to_pylist():
            rows = batch.filter(pc.equal(dimensions, dimension))
            matrix = _to_scaled_matrix(pa.table(rows))
            for pass_index in range(n_passes):
                projection_matrix = np.random.default_rng(
                    [seed, pass_index]
                ).standard_normal((dimension, _SIGNATURE_BITS))
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "content": rows["content"],
                        "dimension": np.full(len(rows), dimension, np.int32),
                        "pass": np.full(len(rows), pass_index, np.int32),
                        "signs": (matrix @ projection_matrix > 0)
                        @ (1 << np.arange(_SIGNATURE_BITS)),
                    }
                )


def _compare_windows(table: pa.Table, window: int, threshold: float) -> pa.Table:
    table = table.sort_by("place")
    matrix = _to_scaled_matrix(table)
    pair_indices = []
    for start in range(0, len(table), window):
        is_similar = (
            _cosine_similarities(
                matrix[start : start + window], matrix[start : start + 2 * window]
            )
            >= threshold
        )
        pair_indices.append(
            np.argwhere(np.tril(np.triu(is_similar, 1), window)) + start
        )
    a, b = np.concatenate(pair_indices).T
    is_dense = np.bincount(np.concatenate([a, b]), minlength=len(table)) >= max(
        _DENSE_FRACTION * window, 2
    )

    # Prune dense edges: chains of consecutive nodes, plus one edge per pair of linked chains, preserve connectivity.
    is_dense_edge = is_dense[a] & is_dense[b]
    keep_mask = ~is_dense_edge | (b == a + 1)
    chain_ids = np.cumsum(~np.isin(np.arange(len(table)), b[is_dense_edge & keep_mask]))
    cross_edges = np.flatnonzero(is_dense_edge & (chain_ids[a] != chain_ids[b]))
    keep_mask[
        cross_edges[
            np.unique(
                chain_ids[a[cross_edges]] * (len(table) + 1)
                + chain_ids[b[cross_edges]],
                return_index=True,
            )[1]
        ]
    ] = True
    return _to_pairs_table(table, a[keep_mask], b[keep_mask], is_dense)


def _compare_buckets(table: pa.Table, threshold: float) -> pa.Table:
    matrix = _to_scaled_matrix(table)
    bucket_ids, group_ids, slice_ids = (
        table[name].to_numpy() for name in ("bucket", "party", "slice")
    )
    pair_indices = []
    for bucket_id in np.unique(bucket_ids):
        left, right = (
            np.flatnonzero(
                (bucket_ids == bucket_id) & (slice_ids == table[side][0].as_py())
            )
            for side in ("low", "high")
        )
        a, b = np.nonzero(
            (_cosine_similarities(matrix[left], matrix[right]) >= threshold)
            & (group_ids[left, None] < group_ids[right])
        )
        pair_indices.append([left[a], right[b]])
    a, b = np.concatenate(pair_indices, axis=1)
    order = np.lexsort([group_ids[a], group_ids[b]])
    keep_indices = order[mark_group_starts(group_ids[a[order]], group_ids[b[order]])]
    return _to_pairs_table(
        table, a[keep_indices], b[keep_indices], np.zeros(len(table), bool)
    )


def _to_pairs_table(
    table: pa.Table, a: np.ndarray, b: np.ndarray, is_dense: np.ndarray
) -> pa.Table:
    node_ids = table["node"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    a, b = np.where(node_ids[a] < node_ids[b], [a, b], [b, a])
    columns = [
        values[indices]
        for values in (node_ids, copy_counts, is_dense)
        for indices in (a, b)
    ]
    return pa.table(
        columns, ["a", "b", "a_copies", "b_copies", "a_crowded", "b_crowded"]
    )


def _count_neighbors(table: pa.Table, threshold: float) -> pa.Table:
    matrix = _to_scaled_matrix(table)
    node_ids = table["node"].to_numpy()
    is_query = table["probes"].to_numpy()
    is_neighbor = (
        _cosine_similarities(matrix[is_query], matrix[~is_query]) >= threshold
    ) & (node_ids[is_query, None] != node_ids[~is_query])
    return pa.table(
        {
            "node": node_ids[is_query],
            "partners": is_neighbor @ table["copies"].to_numpy()[~is_query],
        }
    )
