from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm.packing import DeficitRoundRobin, pack_documents, assemble_sequences
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)

SOURCES = ["web"] * 6 + ["books"] * 3 + [None]
ROWS = [
    (n, prose(20 + 37 * n % 150, n), "en", SOURCES[n % 10], None) for n in range(200)
]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def group_by_window(pieces):
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        windows[piece.sequence_id].append(piece)
    assert list(windows) == list(range(len(windows)))
    return list(windows.values())


def count_tokens_by_source(window):
    return sum((Counter({piece.source: piece.length}) for piece in window), Counter())


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"window": 50, "grain": 1},
        {"window": 40, "grain": 64},
        {"window": 300, "max_queues": 2},
    ],
)
def test_packs_each_token_once_and_fills_windows(
    spark, vocabulary, library_ids, options
):
    rows = [*ROWS[:60], *EDGE_CASE_ROWS, (500, prose(8000, 1))]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, 1, **options
    ).collect()
    packed = Counter(
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate(decode_token_ids(p), p.start)
    )
    encoded = [(row[0], [*library_ids(row[1]), 1]) for row in rows]
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert all(0 < piece.length == len(decode_token_ids(piece)) for piece in pieces)
    *full_sizes, last_size = [
        count_tokens_by_source(window).total() for window in group_by_window(pieces)
    ]
    assert (
        set(full_sizes) == {options.get("window", 2048)} and last_size <= full_sizes[0]
    )


def test_windows_match_target_proportions_until_source_is_exhausted(spark, vocabulary):
    weights = {"web": 1, "books": 2, None: 4}
    pieces = pack_documents(
        documents(spark, ROWS, 5), vocabulary, 1, window=256, weights=weights, grain=1
    ).collect()
    window_counts = [
        count_tokens_by_source(window) for window in group_by_window(pieces)
    ]
    three_source_windows = [counts for counts in window_counts if len(counts) == 3][:-1]
    two_source_windows = [counts for counts in window_counts if len(counts) == 2][:-1]
    assert len(three_source_windows) > 10 and len(two_source_windows) > 10
    assert all(
        abs(counts[source] - 256 * weights[source] / 7) < 3
        for counts in three_source_windows
        for source in weights
    )
    # Deficits carry over, so rounding error does not accumulate across windows.
    assert (
        abs(
            sum(counts["web"] for counts in three_source_windows)
            - len(three_source_windows) * 256 / 7
        )
        < 3
    )
    assert sum(counts["books"] for counts in two_source_windows) == pytest.approx(
        len(two_source_windows) * 256 * 2 / 3, rel=0.02
    )


def test_long_tail_sources_are_scheduled_proportionally(spark, vocabulary):
    rows = [(n, prose(60, 1), "en", f"site{n}") for n in range(400)]
    pieces = pack_documents(documents(spark, rows), vocabulary, 1, grain=2).collect()
    expected_sources = []
    deficit = 0
    remaining = pieces[0].doc_tokens
    while remaining:
        n_blocks, deficit = divmod(deficit + Fraction(2048, 400), 2)
        n_tokens = min(2 * n_blocks, remaining)
        expected_sources += sorted([row[3] for row in rows] * n_tokens)
        remaining -= n_tokens
    assert [
        count_tokens_by_source(window) for window in group_by_window(pieces)
    ] == list(map(Counter, batched(expected_sources, 2048)))


@pytest.mark.parametrize("weights", [None, {"web": 1, "books": 2, None: 40}])
def test_sort_based_and_computed_schedules_produce_same_sequences(
    spark, vocabulary, any_limits, weights
):
    docs = literal_table(spark, ROWS, DOCUMENTS_SCHEMA)
    computed, sort_based = (
        pack_documents(docs, vocabulary, 1, window=256, weights=weights, max_queues=n)
        for n in (3, 1)
    )
    assert_same_rows(
        *(
            collect_tuples(assemble_sequences(p).selectExpr("sequence_id", "md5(ids)"))
            for p in (sort_based, computed)
        )
    )


def test_sequences_are_independent_of_partitioning(spark, vocabulary, any_limits):
    docs = literal_table(spark, ROWS, DOCUMENTS_SCHEMA)
    assert docs.rdd.getNumPartitions() > 1
    pieces = pack_documents(docs, vocabulary, 1, window=512)
    assert_same_rows(
        collect_tuples(pieces),
        collect_tuples(pack_documents(docs.coalesce(1), vocabulary, 1, window=512)),
    )
    expected = [
        [token for piece in window for token in decode_token_ids(piece)]
        for window in group_by_window(pieces.collect())
    ]
    assert [
        decode_token_ids(row)
        for row in assemble_sequences(pieces).orderBy("sequence_id").collect()
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.integers(2**14, 2**20)), min_size=1, max_size=4
    ),
    st.integers(1, 9),
)
def test_schedule_matches_sequential_simulation(queues, block_size):
    totals, quanta = map(np.array, zip(*queues))
    schedule = DeficitRoundRobin(totals, quanta, block_size)
    deficits = [0] * len(queues)
    served = [0] * len(queues)
    position = 0
    while position < totals.sum():
        for queue, (total, quantum) in enumerate(queues):
            n_blocks, deficits[queue] = divmod(
                deficits[queue] + quantum, block_size * 2**16
            )
            for token in range(
                served[queue], min(served[queue] + n_blocks * block_size, total)
            ):
                assert (
                    schedule.served_by_others(queue, schedule.round_of(queue, token))
                    + token
                    == position
                )
                served[queue], position = token + 1, position + 1


def test_accepts_empty_input_and_rejects_missing_source_weight(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).collect() == []
    with pytest.raises(ValueError, match="no weight"):
        pack_documents(documents(spark, ROWS[:10]), vocabulary, 1, weights={"web": 1})
