from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starfit.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

ROWS = [(n, f"text {n}", "en", "web", None) for n in range(4000)]


@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    def scalar_jump_hash(key):
        shard, next_shard = -1, 0
        while next_shard < n_shards:
            key = (key * 2862933555777941757 + 1) % 2**64
            shard = next_shard
            next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    assert jump_hash(
        np.array(keys, np.uint64).view(np.int64), n_shards
    ).tolist() == list(map(scalar_jump_hash, keys))


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    move_counts = Counter(
        row.new_shard
        for row in find_shard_moves(documents(spark, ROWS), 8, 10).collect()
    )
    assert move_counts == {
        8: pytest.approx(400, rel=0.15),
        9: pytest.approx(400, rel=0.15),
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark, any_limits):
    rows = [*ROWS, *EDGE_CASE_ROWS, (5000, prose(50_000, 1), "en", "web", None)]
    assigned = assign_shards(with_conflicting_columns(documents(spark, rows)), 8)
    slots_by_shard = defaultdict(list)
    for row in assigned.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) and 420 < len(slots) < 580
        for slots in slots_by_shard.values()
    )
    assert_same_rows([row[:5] for row in assigned.collect()], rows)
    assert_same_rows(
        collect_tuples(assigned),
        collect_tuples(
            assign_shards(with_conflicting_columns(documents(spark, rows[::-1], 1)), 8)
        ),
    )


def test_write_shards_round_trip(spark, tmp_path):
    docs = documents(spark, ROWS[:200] + EDGE_CASE_ROWS)
    path = str(tmp_path / "shards")
    write_shards(docs, 3, path)
    assert_same_rows(
        collect_tuples(spark.read.parquet(path)),
        collect_tuples(assign_shards(docs, 3).drop("slot")),
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
