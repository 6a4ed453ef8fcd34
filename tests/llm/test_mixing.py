from collections import Counter

import pytest

from starfit.llm.mixing import build_cyclic_weights, mix_sources
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

SOURCES = ["a"] * 60 + ["b"] * 26 + ["c"] * 2 + ["d"] * 4 + [None] * 8
ROWS = [(n, prose(10 + n % 21, n), "en", SOURCES[n % 100], None) for n in range(600)]


def make_weights_df(spark, weights):
    return literal_table(spark, weights.items(), "source STRING, weight DOUBLE")


def source_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(words(row[1]))
    return sizes


def redistribute_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sizes.total() - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def test_sources_meet_capped_and_redistributed_targets(
    spark, any_limits, no_python_in_plans
):
    rows = ROWS + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows))
    sizes = source_sizes(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    )
    shares = mix_sources(docs, build_cyclic_weights(docs, [1, 2, 3])).shares().collect()

    expected = [
        (row[0], row[3], len(words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows([share[:5] for share in shares], expected)
    assert targets["c"] == 3 * sizes["c"]
    assert sizes.total() - 30 < sum(share.taken for share in shares) <= sizes.total()
    for source, target in targets.items():
        source_shares = [
            share for share in shares if share.source == source and share.size
        ]
        assert abs(sum(share.taken for share in source_shares) - target) <= 30
        assert max(share.copies for share in source_shares) <= min(
            3, min(share.copies for share in source_shares) + 1
        )


def test_every_prefix_of_mix_matches_target_proportions(spark):
    docs = with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS))
    mix = mix_sources(
        docs, make_weights_df(spark, {"a": 1, "b": 2, None: 1, "c": 0}), share=0.6
    )
    mixed, running_totals = mix.documents(), Counter()
    assert mixed.dtypes == docs.dtypes
    rows = mixed.collect()
    for row in rows:
        running_totals[row.source] += len(words(row.text))
        assert abs(running_totals["b"] - running_totals.total() / 2) <= 30
    assert set(running_totals) == {"a", "b", None}
    assert Counter(row.doc_id for row in rows) == +Counter(
        {row.doc_id: row.copies for row in mix.shares().collect()}
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_sizes(rows, n_partitions, seed):
        mix = mix_sources(
            documents(spark, rows, n_partitions),
            make_weights_df(spark, {"a": 1, "b": 1}),
            0.5,
            seed=seed,
        )
        return sorted(collect_tuples(mix.shares().select("doc_id", "taken")))

    assert (
        sample_sizes(ROWS, 1, 0)
        == sample_sizes(ROWS[::-1], 7, 0)
        != sample_sizes(ROWS, 1, 1)
    )


def test_handles_duplicate_rows_and_document_exceeding_budget(spark, any_limits):
    rows = [(1, "two words", "en", "a")] * 1000 + [(2, prose(98_000, 1), "en", "b")]
    mix = mix_sources(
        documents(spark, rows), make_weights_df(spark, {"a": 1, "b": 1}), share=0.03
    )
    assert Counter(collect_tuples(mix.shares().select("doc_id", "copies"))) == {
        (1, 1): 500,
        (1, 2): 500,
        (2, 0): 1,
    }
    assert mix.documents().count() == 1500


def test_exact_mix_meets_targets_with_long_documents(spark, no_python_in_plans):
    long_rows = [
        (
            1000 + n,
            " " + prose(9000, n).replace("a ", "a \n\t"),
            "en",
            "abe"[n % 3],
            None,
        )
        for n in range(4)
    ]
    rows = ROWS + long_rows + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(
        docs, build_cyclic_weights(docs, [1, 2, 3]), share=0.7, exact=True
    )
    shares = mix.shares().collect()
    mixed = mix.documents().collect()

    targets = {share.source: share.target for share in shares}
    sampled_sizes = Counter()
    for share in shares:
        sampled_sizes[share.source] += share.taken
        assert share.copies * share.size <= share.taken <= 3 * share.size
    assert all(
        -1 < sampled_sizes[source] - target < len(targets)
        for source, target in targets.items()
    )
    assert source_sizes(mixed) == sampled_sizes and sampled_sizes.total() <= round(
        0.7 * source_sizes(rows).total()
    )

    truncated = [row for row in mixed if row[:2] not in {row[:2] for row in rows}]
    assert truncated and len(truncated) == len({row.source for row in truncated})
    assert all(
        any(
            row.doc_id == original[0] and original[1].startswith(row.text)
            for original in rows
        )
        for row in truncated
    )


def test_split_document_is_reassembled_when_both_parts_fit(spark):
    rows = [
        (1, "one two three", "en", "a"),
        (2, "uno dos tres cuatro cinco seis siete", "es", "b"),
    ]
    mix = mix_sources(
        documents(spark, rows),
        make_weights_df(spark, {"a": 1, "b": 1}),
        share=0.5,
        exact=True,
    )
    assert [row.text for row in mix.documents().collect()] == [
        "one two three",
        "uno dos",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    docs = documents(spark, rows)
    shares = mix_sources(docs, build_cyclic_weights(docs, [1])).shares()
    assert_same_rows(
        collect_tuples(shares.select("doc_id", "target", "taken")),
        [(row[0], 0.0, 0) for row in rows],
    )
