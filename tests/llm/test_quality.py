import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from starfit.llm.quality import (
    QualityRule,
    binomial_cdf,
    validate_cutoffs,
    apply_quality_rules,
    compute_quality_signals,
)
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id BIGINT, quality INT")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        tokens
    ) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "ab", "\n", "\r\n", "\t", "😀 ", "<#> ", " "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)] + [
        "a " * 5,
        "a " * 6,
        f"{prose(40_000, 1)}\n" * 2,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signals = compute_quality_signals(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        collect_tuples(signals),
        [(row[0], *reference_counts(row[1] or "")) for row in rows],
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 10), (3, 10), (10, 10), (2, 400), (700, 20_000)]
    df = literal_table(spark, cases, "k BIGINT, n BIGINT")
    for k, n, cdf in df.select(
        "*", binomial_cdf(col("k"), col("n"), lit(0.04))
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 24 ** (n - i) for i in range(k + 1)), 25**n
        )
        assert cdf == pytest.approx(float(expected), rel=1e-9)


def test_binomial_cdf_is_accurate_when_sum_is_truncated(spark):
    n = 100_000_001
    df = literal_table(spark, [(k, n) for k in (0, n // 2, n)], "k BIGINT, n BIGINT")
    cdf_by_k = dict(
        collect_tuples(df.select("k", binomial_cdf(col("k"), col("n"), lit(0.5))))
    )
    assert cdf_by_k == pytest.approx({0: 0, n // 2: 0.5, n: 1}, rel=1e-9)


def test_certified_cutoffs_stay_within_tolerance_across_many_strata(spark):
    # The signal is uniformly distributed, so the true rejection rate of cutoff c is 1 - c.
    signals = spark.range(200 * 500).selectExpr(
        "id AS doc_id",
        "id AS text_key",
        "string(id % 200) AS stratum",
        "false AS base_failed",
        "pmod(xxhash64(id), 1000000) / 1000000 AS noise",
    )
    rule = QualityRule("noise", "noise", (0.99, 0.95, 0.899, 0.8), tolerance=0.1)
    results = validate_cutoffs(
        signals, signals.selectExpr("doc_id", "1 AS quality"), [rule]
    ).collect()
    assert min(result.cutoff for result in results if result.certified) == 0.95
    assert all(result.certified for result in results if result.cutoff == 0.99)
    # Without the multiple-testing correction, at least one stratum would pass by chance.
    assert any(result.p_value < 0.05 for result in results if result.cutoff == 0.899)


def test_cutoffs_are_calibrated_per_stratum_from_labels(
    spark, any_limits, no_python_in_plans
):
    def make_text(seed, separator):
        return prose(30, seed).replace(" ", separator)

    groups = {
        ("en", " ", 1): (300, True),
        ("en", " | ", 0): (20, False),
        ("code", " | ", 1): (300, True),
        ("code", " ######## ", 0): (20, False),
        (None, " ", 1): (300, True),
        (None, " | ", 0): (20, False),
        ("rare", " ", 1): (20, True),
        ("rare", " | ", 0): (20, True),
    }
    group_keys = [key for key, (n, _) in groups.items() for _ in range(n)]
    rows = [
        (n, make_text(n, separator), lang)
        for n, (lang, separator, _) in enumerate(group_keys)
    ]
    # Duplicates do not count as independent samples, so the rare stratum still gets no cutoff.
    duplicates = [(n, make_text(0, " "), "rare") for n in range(2000, 2400)]
    labels = [
        *((n, key[2]) for n, key in enumerate(group_keys) if n % 5),
        *((row[0], 1) for row in duplicates),
    ]
    labels += [(None, 1), (0, None), (1, 1), (2, 0)]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows + duplicates + EDGE_CASE_ROWS)),
        make_labels_df(spark, labels),
    )
    expected = [(n, groups[key][1]) for n, key in enumerate(group_keys)]
    expected += [
        *((row[0], True) for row in duplicates),
        *((row[0], False) for row in EDGE_CASE_ROWS),
    ]
    assert_same_rows(collect_tuples(result.select("doc_id", "kept")), expected)


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels = make_labels_df(spark, [])
    result = apply_quality_rules(
        documents(spark, [(1, prose(30, 1)), (2, "short")]), empty_labels
    )
    assert_same_rows(
        collect_tuples(result.select("doc_id", "kept")), [(1, True), (2, False)]
    )
    assert apply_quality_rules(documents(spark, []), empty_labels).collect() == []
