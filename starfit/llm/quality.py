"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule has a fixed list of candidate cutoffs and a tolerance, the maximum fraction of good documents it may
reject. On labelled holdout data, an exact binomial test checks each cutoff in each stratum against the null
hypothesis that its true rate is higher. A cutoff is *certified* if that hypothesis is rejected, meaning that the
Clopper-Pearson upper bound is within the tolerance (learn-then-test; Angelopoulos et al., 2021).

To correct for multiple testing, the significance level is split evenly over strata and rules (Bonferroni). A rule's
cutoffs need no further correction, because their tests form a fixed sequence from lenient to strict. At the stated
confidence, all certified cutoffs therefore meet their tolerance simultaneously, regardless of which is selected.
Only DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    count_if,
    exp,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starfit.llm.columns import (
    WORD_PATTERN,
    document_id,
    let,
    text_key,
    total,
    text_or_empty,
)
from starfit.llm.tables import get_consistent_labels, join_totals, stored
from starfit.operators.lookup import Lookup, attach

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_NGRAM_SIZE = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
# At or above this value, Stirling's series with one correction term approximates a factorial to eleven digits.
_STIRLING_THRESHOLD = 1000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if `measure`, a SQL expression over its signals, exceeds the value selected from `cutoffs`."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]
    tolerance: float


# Together these rules reject at most 10% of the good documents in a stratum.
QUALITY_RULES = (
    QualityRule(
        "symbols",
        "n_symbols / n_words",
        (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
        0.04,
    ),
    QualityRule(
        "duplicate_lines", "n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2), 0.02
    ),
    QualityRule(
        "repeated_passages", "n_repeat_words / n_words", (0.18, 0.15, 0.12, 0.1), 0.01
    ),
    QualityRule("stutter", "n_stutters / n_words", (0.7, 0.5, 0.3, 0.2, 0.1), 0.01),
    QualityRule(
        "long_words",
        "word_chars / n_words",
        (30.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
        0.01,
    ),
    QualityRule(
        "short_words", "n_words / word_chars", (0.8, 0.5, 0.4, 0.33, 0.28), 0.01
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per input row: the signals from `compute_quality_signals`, `failed_rules` and a `kept` flag.

    A document marked `base_failed` is always rejected, and the rules are not applied to it. Each rule uses the
    certified cutoff with the highest net gain on the labels: bad documents rejected minus good ones rejected. Ties
    go to the more lenient cutoff. A rule with no positive gain is disabled in that stratum, so a stratum with too
    few labels is filtered by the base rules only.
    """
    signals = stored(compute_quality_signals(docs, stratum_col))
    candidates = validate_cutoffs(signals, labels, rules, confidence).filter(
        "certified AND bad_rejected > good_rejected"
    )
    best_cutoffs = candidates.groupBy("stratum", "rule").agg(
        expr("max((bad_rejected - good_rejected, cutoff)).cutoff AS cutoff")
    )
    cutoff_array = array(
        *(F.max(when(col("rule") == rule.name, col("cutoff"))) for rule in rules)
    )
    cutoff_lookup = Lookup.of(
        best_cutoffs.groupBy("stratum").agg(cutoff_array.alias("cutoffs")), "stratum"
    )

    failures = (
        when(_rule_metric(rule) > col("cutoffs")[i], rule.name)
        for i, rule in enumerate(rules)
    )
    evaluated = attach(signals, cutoff_lookup).withColumn(
        "failed_rules", array_compact(array(*failures))
    )
    return evaluated.drop("cutoffs", "text_key").selectExpr(
        "*", "NOT base_failed AND size(failed_rules) = 0 AS kept"
    )


def compute_quality_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute quality signals for each row without a shuffle. A null text is treated as empty, with all counts 0.

    Returns `doc_id`, `stratum`, `text_key`, `n_words`, `word_chars`, `n_symbols`, `n_lines` (lines containing a
    word), `n_dup_lines` (duplicates of an earlier line), `n_stutters` (words equal to the previous word),
    `n_repeat_words` (words in repeated 5-grams) and `base_failed` (too few words, or too many repeated words).
    """
    text = text_or_empty()

    def compute_word_stats(words: Column) -> Column:
        return _counts_struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_stutters=size(F.filter(words, lambda word, i: word == get(words, i - 1))),
            n_repeat_words=when(
                size(words) > _NGRAM_SIZE,
                let(_hash_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
        )

    def compute_line_stats(lines: Column) -> Column:
        return _counts_struct(
            n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
        )

    signals = docs.select(
        document_id(),
        col(stratum_col).cast("string").alias("stratum"),
        text_key(),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_word_stats).alias(
            "words"
        ),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ).alias("lines"),
    ).select("doc_id", "stratum", "text_key", "n_symbols", "words.*", "lines.*")
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return signals.selectExpr("*", f"{base_failed_expr} AS base_failed")


def validate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Test every cutoff in every stratum against `labels` (`doc_id`, and `quality`: 1 for good, 0 for bad).

    Returns `stratum`, `rule`, `cutoff`, `tolerance`, `n_good`, `good_rejected`, `bad_rejected`, `p_value` and
    `certified`. Only documents that pass the base rules are counted, and duplicate texts count once because they are
    not independent samples. Null and conflicting labels are ignored. A null stratum is treated as a separate stratum.
    """
    if not 0 < confidence < 1 or not all(0 < rule.tolerance < 1 for rule in rules):
        raise ValueError("The confidence and the tolerances must lie between 0 and 1.")
    labelled = join_totals(
        signals.filter("NOT base_failed"),
        get_consistent_labels(labels, "quality"),
        "doc_id",
    )
    metrics = array(*(first(_rule_metric(rule)) for rule in rules))
    unique_texts = labelled.groupBy("stratum", "text_key").agg(
        F.max("label").alias("good"), metrics.alias("measures")
    )

    def count_rejections(rule_idx: int, rule: QualityRule, cutoff: float) -> Column:
        is_rejected = col("measures")[rule_idx] > cutoff
        return struct(
            lit(rule.name).alias("rule"),
            lit(float(cutoff)).alias("cutoff"),
            lit(rule.tolerance).alias("tolerance"),
            count_if(is_rejected & col("good")).alias("good_rejected"),
            count_if(is_rejected & ~col("good")).alias("bad_rejected"),
        )

    cutoff_stats = array(
        *(
            count_rejections(i, rule, cutoff)
            for i, rule in enumerate(rules)
            for cutoff in rule.cutoffs
        )
    )
    strata = stored(
        unique_texts.groupBy("stratum").agg(
            count_if("good").alias("n_good"), cutoff_stats.alias("trials")
        )
    )
    alpha = (1 - confidence) / max(strata.count() * len(rules), 1)
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), col("tolerance"))
    results = strata.select("stratum", "n_good", inline("trials")).withColumn(
        "p_value", p_value
    )
    return results.withColumn("certified", col("p_value") <= alpha)


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the exact probability of at most `k` successes in `n` trials, summed in log space to avoid underflow.

    By Bernstein's inequality, outcomes more than `radius` from the mean have less total probability than the
    smallest double. They are skipped, so time and memory are O(sqrt(n)).
    """
    radius = 40 * sqrt(n * p * (1 - p)) + 550
    lower_bound = greatest(
        floor((n * p - radius) / _STIRLING_THRESHOLD) * _STIRLING_THRESHOLD, lit(0)
    )
    outcomes = sequence(lower_bound, least(k, ceil(n * p + radius)))

    def add_term(acc: Column, i: Column) -> Column:
        log_sum = greatest(acc["sum"], acc["term"]) + log1p(
            exp(-F.abs(acc["sum"] - acc["term"]))
        )
        next_term = acc["term"] + log((n - i) / (i + 1) * p / (1 - p))
        return struct(next_term.alias("term"), log_sum.alias("sum"))

    initial = struct(
        _binomial_log_pmf(lower_bound, n, p).alias("term"), lit(-math.inf).alias("sum")
    )
    return when(k < lower_bound, 0.0).otherwise(
        least(exp(aggregate(outcomes, initial, add_term)["sum"]), lit(1.0))
    )


def _binomial_log_pmf(k: Column, n: Column, p: Column) -> Column:
    """Return the log probability of exactly `k` successes. `k` must be 0 or far from both 0 and `n`."""
    residual = k - n * p
    deviance = k * log1p(residual / (n * p)) + (n - k) * log1p(
        -residual / (n * (1 - p))
    )
    stirling_term = (
        log(n / (2 * math.pi * k * (n - k))) / 2 + (1 / n - 1 / k - 1 / (n - k)) / 12
    )
    return when(k == 0, n * log1p(-p)).otherwise(stirling_term - deviance)


def _rule_metric(rule: QualityRule) -> Column:
    return when(~col("base_failed"), expr(rule.measure).cast("double"))


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _hash_ngrams(words: Column) -> Column:
    """Return a 64-bit hash of each word 5-gram."""
    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    return transform(
        starts,
        lambda i: xxhash64(*(get(words, i + offset) for offset in range(_NGRAM_SIZE))),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the hashes in `windows` makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(_NGRAM_SIZE)),
            )
        )

    sorted_ngrams = sort_array(
        transform(
            windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
