"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a token within their short prefixes, so
prefix tokens serve as the join key. A candidate pair must pass the length, positional and suffix filters before its
intersection is computed. Only its first common token triggers verification, so each pair is verified once.

Candidate pairs are never materialized as rows. Each token's bucket is keyed by its *anchor*, the most typical set
in it, and a set is shuffled once to each of its anchors. An anchor group too large for one task is split into
partitions, which are searched individually and then against each other in tiles. When only connected components
are needed, sets already known to be connected are not compared, so a cluster of near-duplicates takes linear time.

A text's shingle set holds its distinct n-grams of `width` words, with A-Z lower-cased. A text with fewer words has
one shingle, and a null or blank text has none and matches nothing. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnull,
    lit,
    struct,
)

from starfit.llm.arrays import (
    lengths_to_offsets,
    mark_group_starts,
    flatten_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from starfit.llm.columns import document_id, text_key
from starfit.llm.shingles import HASH_BITS, build_shingle_sets
from starfit.llm.tables import (
    group_into_tiles,
    join_totals,
    stored,
    materialize_with_cleanup,
    with_component_labels,
)

_ROW_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_key)"
_SUFFIX_PIVOTS = 15
# Fixed overhead of each set in a task, measured in tokens.
_PER_SET_LOAD = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that matches two documents if 100 * intersection >= `percent` * union.

    `part_load` and `tile_load` limit the tokens per task, and `block_bytes` limits the text whose shingles are
    shuffled as one block. None of them affects the results. Larger blocks use more memory and shuffle less.
    """

    width: int = 5
    percent: int = 80
    part_load: int = 2**16
    tile_load: int = 2**18
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.width, self.part_load, self.tile_load, self.block_bytes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "The width and the sizes must be positive, and the percentage from 1 to 100."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: `doc_id`, `text_key`, `n_shingles`, `component_id` and `is_first`.

        `component_id` is the smallest id in the row's connected component, or null if all of its ids are null.
        `is_first` marks the component's representative row and any exact duplicates of that row.
        Rows that share an id are treated as separate documents, ordered by `text_key`.
        """

        def build_components() -> DataFrame:
            members, sets = self._distinct_sets(docs)
            labelled = with_component_labels(
                sets.select("node", "digest", "first"),
                self._links(sets, every_link=False),
            )
            representatives = labelled.groupBy("label").agg(
                F.min("first").alias("first")
            )
            components = join_totals(
                labelled.drop("first"), representatives, "label"
            ).select("digest", "first")
            singletons = members.filter("digest IS NULL").selectExpr(
                "*", f"{_ROW_ORDER} AS first"
            )
            return (
                members.join(components, "digest")
                .unionByName(singletons)
                .selectExpr(
                    "doc_id",
                    "text_key",
                    "n_shingles",
                    "first.doc_id AS component_id",
                    f"first = {_ROW_ORDER} AS is_first",
                )
            )

        return materialize_with_cleanup(docs.sparkSession, build_components)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets (`id_a`, `id_b`, `n_common`, `n_either`) and a membership table.

        A set is identified by its smallest document id. The second table maps `doc_id` to that `representative`.
        """
        members, sets = self._distinct_sets(docs)
        edges = self._links(sets, every_link=True)
        for side in "ab":
            edges = edges.join(
                sets.selectExpr(f"node AS {side}", f"first.doc_id AS id_{side}"), side
            )
        ordered_pairs = edges.withColumn("ids", array_sort(array("id_a", "id_b")))
        membership = members.join(sets.select("digest", "first"), "digest").selectExpr(
            "doc_id", "first.doc_id"
        )
        singletons = members.filter("digest IS NULL").select("doc_id", "doc_id")
        return (
            ordered_pairs.selectExpr(
                "ids[0] AS id_a", "ids[1] AS id_b", "n_common", "n_either"
            ),
            membership.union(singletons).toDF("doc_id", "representative"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the representative row of each component, keeping only one of any rows with the same id and text."""
        representatives = (
            self.groups(docs)
            .filter("is_first")
            .selectExpr("doc_id IS NULL", "nvl(doc_id, 0)", "text_key")
        )
        join_keys = ["unnamed", "doc_id", "text_key"]
        keyed_docs = docs.select(
            isnull("doc_id"), coalesce(document_id(), lit(0)), text_key(), struct("*")
        )
        unique_docs = keyed_docs.toDF(*join_keys, "row").dropDuplicates(join_keys)
        return unique_docs.join(
            representatives.toDF(*join_keys).distinct(), join_keys
        ).select("row.*")

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a table of all rows and a table of the distinct shingle sets that may have matches.

        A set with more frequent prefix tokens has fewer unique edits and gets a lower `node` id.
        """
        members = stored(
            build_shingle_sets(docs, self.width, self.percent, self.block_bytes)
        )
        by_digest = members.filter("digest IS NOT NULL").groupBy("digest", "n_shingles")
        sets = by_digest.agg(
            first("shared").alias("shared"), expr(f"min({_ROW_ORDER}) AS first")
        ).selectExpr(
            "*",
            f"int(size(shared) - ({self.percent} * n_shingles + 99) DIV 100 + 1) AS n_prefix",
        )
        freq_class_sum = f"aggregate(slice(shared, 1, n_prefix), 0L, (sum, token) -> sum + shiftright(token, {HASH_BITS}))"
        rarity_score = (
            f"255 - 2 * {freq_class_sum} DIV (n_prefix + n_shingles - size(shared))"
        )
        sets = sets.selectExpr(
            "*",
            f"shiftleft({rarity_score}, 55) + monotonically_increasing_id() AS node",
        )
        return members.drop("shared"), stored(sets)

    def _crowds(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and anchor, with its partition and the prefix tokens the anchor owns (`owned`)."""
        postings = sets.selectExpr(
            "node",
            "n_shingles",
            "size(shared) AS n_shared",
            "posexplode(slice(shared, 1, n_prefix)) AS (position, token)",
        )
        buckets = postings.groupBy("token").agg(
            F.min("node").alias("anchor"),
            F.min("n_shingles").alias("smallest"),
            count("*").alias("n"),
        )
        # Apply the positional filter against the bucket's smallest set, which requires the least overlap.
        positional_filter = f"{100 + self.percent}L * (n_shared - position) >= {self.percent} * (n_shingles + smallest)"
        assignments = stored(
            join_totals(postings, buckets.filter("n > 1").drop("n"), "token")
            .filter(f"node = anchor OR {positional_filter}")
            .groupBy("anchor", "node", (col("n_shared") + _PER_SET_LOAD).alias("load"))
            .agg(collect_list("token").alias("owned"))
        )
        by_anchor = assignments.filter("node != anchor").groupBy("anchor")
        partition_counts = by_anchor.agg(
            expr(
                f"ceil(sum(least(load, {self.part_load // 4 + 1})) / {self.part_load}) AS n_parts"
            )
        )
        return join_totals(assignments, partition_counts, "anchor").selectExpr(
            "*", "pmod(xxhash64(node), n_parts) AS part"
        )

    def _links(self, sets: DataFrame, every_link: bool) -> DataFrame:
        """Return verified edges: all of them if `every_link`, otherwise enough to preserve the connected components."""
        tokens = sets.select("node", "n_shingles", "shared")
        anchor_groups = self._crowds(sets)
        columns = ("anchor", "node", "n_shingles", "shared", "owned")
        partitioned = anchor_groups.join(tokens, "node").selectExpr(
            *columns,
            "explode(IF(node = anchor, sequence(0, n_parts - 1), array(part))) AS part",
        )
        local_edges = self._search(partitioned.groupBy("anchor", "part"), every_link)

        split_groups = stored(anchor_groups.filter("n_parts > 1 AND node != anchor"))
        if split_groups.isEmpty():
            return local_edges
        nodes = sets.select("node")
        labels = (
            nodes.selectExpr("node", "node AS label")
            if every_link
            else with_component_labels(nodes, local_edges)
        )
        labelled = stored(
            split_groups.join(labels, "node")
            .join(labels.toDF("anchor", "anchor_label"), "anchor")
            .join(tokens, "node")
            .selectExpr(
                *columns, "load", "part", "label", "label != anchor_label AS outside"
            )
        )
        tiles = group_into_tiles(
            labelled.filter("outside"), labelled, ["anchor"], self.tile_load
        )
        return local_edges.union(self._search(tiles, every_link))

    def _search(self, groups: GroupedData, every_link: bool) -> DataFrame:
        percent = self.percent
        schema = "a BIGINT, b BIGINT, n_common BIGINT, n_either BIGINT"
        return stored(
            groups.applyInArrow(
                lambda table: _find_similar_pairs(table, percent, every_link), schema
            )
        )


def _find_similar_pairs(table: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Find similar pairs within a partition (a self-join) or a tile (a probe side against an indexed side)."""
    table = table.sort_by("node")
    nodes = table["node"].to_numpy()
    if "probes" in table.column_names:
        is_probe, is_outside, partitions, labels = (
            table[name].to_numpy() for name in ("probes", "outside", "part", "label")
        )
        is_indexed = ~is_probe
    else:
        is_probe = is_indexed = is_outside = np.ones(len(nodes), bool)
        partitions = labels = nodes
    index = _PrefixIndex(table, is_indexed, percent)
    labels = labels.copy()

    edges = [np.empty((4, 0), np.int64)]
    for row in np.flatnonzero(is_probe):
        # A pair appears twice when both sets probe, so only the higher node id verifies it.
        is_eligible = (
            is_indexed
            & (labels != labels[row])
            & (partitions != partitions[row])
            & (~is_outside | (nodes < nodes[row]))
        )
        if not is_eligible.any():
            continue
        matches, overlaps = index.matches(row, is_eligible)
        if not every_link:
            merged_labels, first_per_label = np.unique(
                labels[matches], return_index=True
            )
            matches = matches[first_per_label]
            overlaps = overlaps[first_per_label]
            labels[np.isin(labels, merged_labels)] = labels[row]
        union_sizes = index.sizes[row] + index.sizes[matches] - overlaps
        edges.append(
            np.stack(
                [
                    np.full(len(matches), nodes[row]),
                    nodes[matches],
                    overlaps,
                    union_sizes,
                ]
            )
        )
    return pa.table(
        list(np.concatenate(edges, axis=1)), ["a", "b", "n_common", "n_either"]
    )


class _PrefixIndex:
    """Flattened tokens of a group of sets, with an inverted index over the prefixes of the indexed side."""

    def __init__(self, table: pa.Table, is_indexed: np.ndarray, percent: int) -> None:
        self.percent = percent
        self.sizes = table["n_shingles"].to_numpy()
        shared_tokens, self.bounds = flatten_list_array(table["shared"])
        vocabulary, self.tokens = np.unique(shared_tokens, return_inverse=True)
        self.owned = np.zeros(len(vocabulary), bool)
        self.owned[
            np.searchsorted(vocabulary, flatten_list_array(table["owned"])[0])
        ] = True
        self.holder = lengths_to_parent_indices(np.diff(self.bounds))
        self.addresses = self.holder * len(vocabulary) + self.tokens
        self.prefix_ends = self.bounds[1:] - (percent * self.sizes + 99) // 100 + 1
        prefix_positions = concat_ranges(
            self.bounds[:-1], (self.prefix_ends - self.bounds[:-1]) * is_indexed
        )
        self.postings = prefix_positions[np.argsort(self.tokens[prefix_positions])]
        self.buckets = lengths_to_offsets(
            np.bincount(self.tokens[prefix_positions], minlength=len(vocabulary))
        )

    def matches(
        self, row: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets that match `row` and their intersection sizes, for the pairs this anchor owns."""
        size, percent = self.sizes[row], self.percent
        length_mask = (100 * self.sizes >= percent * size) & (
            100 * size >= percent * self.sizes
        )

        prefix = np.arange(self.bounds[row], self.prefix_ends[row])
        starts = self.buckets[self.tokens[prefix]]
        n_hits = self.buckets[self.tokens[prefix] + 1] - starts
        probe_pos = np.repeat(prefix, n_hits)
        candidate_pos = self.postings[concat_ranges(starts, n_hits)]
        hits = np.flatnonzero((is_eligible & length_mask)[self.holder[candidate_pos]])
        hits = hits[np.argsort(candidate_pos[hits])]
        group_starts = np.flatnonzero(
            mark_group_starts(self.holder[candidate_pos[hits]])
        )
        prefix_overlap = np.diff(group_starts, append=len(hits))
        last_hits = hits[group_starts + prefix_overlap - 1]

        candidates = self.holder[candidate_pos[last_hits]]
        probe_suffix = probe_pos[last_hits] + 1
        candidate_suffix = candidate_pos[last_hits] + 1
        min_suffix_overlap = (
            -(-percent * (size + self.sizes[candidates]) // (100 + percent))
            - prefix_overlap
        )
        positional_bound = np.minimum(
            self.bounds[row + 1] - probe_suffix,
            self.bounds[candidates + 1] - candidate_suffix,
        )
        remaining = np.flatnonzero(
            self.owned[self.tokens[probe_pos[hits[group_starts]]]]
            & (positional_bound >= min_suffix_overlap)
        )
        if len(remaining):
            remaining = remaining[
                self._suffix_bound(
                    row,
                    candidates[remaining],
                    probe_suffix[remaining],
                    candidate_suffix[remaining],
                )
                >= min_suffix_overlap[remaining]
            ]
        suffix_overlap = self._count_common(
            row, candidates[remaining], candidate_suffix[remaining]
        )
        is_match = suffix_overlap >= min_suffix_overlap[remaining]
        return (
            candidates[remaining][is_match],
            (prefix_overlap[remaining] + suffix_overlap)[is_match],
        )

    def _suffix_bound(
        self,
        row: int,
        candidates: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        """Bound the suffix overlap by splitting both at the same pivot tokens and summing each pair's shorter range."""
        pivots = np.linspace(
            self.bounds[row], self.bounds[row + 1], _SUFFIX_PIVOTS + 2
        ).astype(np.int64)[1:-1]
        candidate_pivots = np.searchsorted(
            self.addresses, candidates[:, None] * len(self.owned) + self.tokens[pivots]
        )
        probe_ends = np.full(len(candidates), self.bounds[row + 1])
        probe_splits = np.column_stack(
            [probe_starts, np.maximum(pivots, probe_starts[:, None]), probe_ends]
        )
        candidate_splits = np.column_stack(
            [
                candidate_starts,
                np.maximum(candidate_pivots, candidate_starts[:, None]),
                self.bounds[candidates + 1],
            ]
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def _count_common(
        self, row: int, candidates: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        in_probe = np.zeros(len(self.owned), bool)
        in_probe[self.tokens[self.bounds[row] : self.bounds[row + 1]]] = True
        lengths = self.bounds[candidates + 1] - starts
        return np.diff(
            lengths_to_offsets(in_probe[self.tokens[concat_ranges(starts, lengths)]])[
                lengths_to_offsets(lengths)
            ]
        )
