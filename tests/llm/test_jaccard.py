import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm.jaccard import JaccardJoin, _find_similar_pairs, _PrefixIndex
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    prose,
    min_component_ids,
    with_conflicting_columns,
    words,
)

# Low enough that a few dozen sets are shuffled in many blocks and searched across several partitions and tiles.
LOW_LIMITS = {"part_load": 3000, "tile_load": 8000, "block_bytes": 4000}


def shingles(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]


def expected_groups(rows, width=5, percent=80):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]
    return zip(
        ids,
        map(len, sets),
        min_component_ids(ids, brute_force_similar_pairs(sets, percent)),
    )


def corpus():
    original = prose(120, 1)
    passage = prose(85, 2)
    chain_words = prose(400, 3).split()
    long_text = prose(30_000, 4)
    boundary_words = prose(14, 5).split()
    texts = [
        *(perturb_text(original, seed % 6, seed) for seed in range(70)),
        *(f"{passage} {prose(8 + seed % 12, 100 + seed)}" for seed in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(boundary_words[:n]) for n in (14, 12, 10)),
        *(long_text, perturb_text(long_text, 100, 1), perturb_text(long_text, 2000, 2)),
        *(
            "Two Words",
            "two\twords ",
            "two words more",
            "ÄB cd",
            "äb cd",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ),
        *(prose(50, 200 + seed) for seed in range(20)),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, original)]


@pytest.mark.parametrize("loads", [{}, LOW_LIMITS], ids=["roomy", "cramped"])
def test_groups_match_brute_force(spark, loads):
    rows = corpus()
    groups = JaccardJoin(**loads).groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        collect_tuples(groups.select("doc_id", "n_shingles", "component_id")),
        expected_groups(rows),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_each_similar_pair_is_returned_once(spark, width, percent):
    rows = corpus()[: -len(EDGE_CASE_ROWS) - 1]
    ids_by_set = {}
    for doc_id, text in rows:
        ids_by_set.setdefault(shingles(text, width), []).append(doc_id)
    sets = list(ids_by_set)
    edges, membership = JaccardJoin(width, percent, **LOW_LIMITS).pairs(
        documents(spark, rows)
    )
    pairs = [(sets[i], sets[j]) for i, j in brute_force_similar_pairs(sets, percent)]
    assert_same_rows(
        collect_tuples(edges),
        [
            (ids_by_set[a][0], ids_by_set[b][0], len(a & b), len(a | b))
            for a, b in pairs
        ],
    )
    assert_same_rows(
        collect_tuples(membership),
        [(doc_id, ids[0]) for ids in ids_by_set.values() for doc_id in ids],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=12),
    st.integers(30, 100),
)
def test_filters_keep_all_similar_pairs_and_verify_each_at_most_once(sets, percent):
    token_lists = [sorted(tokens) for tokens in sets]
    table = pa.table(
        {
            "node": range(len(sets)),
            "n_shingles": list(map(len, sets)),
            "shared": token_lists,
            "owned": token_lists,
        }
    )
    verification_counts = Counter()
    original_count_common = _PrefixIndex._count_common

    def count_common_spy(index, row, candidates, starts):
        verification_counts.update(
            frozenset([row, candidate]) for candidate in candidates
        )
        return original_count_common(index, row, candidates, starts)

    with patch.object(_PrefixIndex, "_count_common", count_common_spy):
        edges = _find_similar_pairs(table, percent, every_link=True)
    assert sorted(
        zip(edges["b"].to_pylist(), edges["a"].to_pylist())
    ) == brute_force_similar_pairs(sets, percent)
    assert max(verification_counts.values(), default=1) == 1


def test_edge_count_is_linear_in_near_duplicate_cluster_size(spark):
    original = prose(200, 1)
    join = JaccardJoin()
    _, sets = join._distinct_sets(
        documents(
            spark, [(seed, perturb_text(original, 1, seed)) for seed in range(1500)]
        )
    )
    assert (
        sets.count() - 1
        <= join._links(sets, every_link=False).count()
        < 3 * sets.count()
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    text = prose(100, 1)
    rows = [
        (3, text),
        (2, perturb_text(text, 1, 1)),
        (2, text),
        (None, text),
        (5, prose(100, 2)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 5, *(row[0] for row in set(EDGE_CASE_ROWS))]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    groups = JaccardJoin().groups(documents(spark, rows))
    assert_same_rows(
        collect_tuples(groups.select("doc_id", "n_shingles", "component_id")),
        expected_groups(rows),
    )
