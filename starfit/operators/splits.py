"""Seeded splits for evaluation. None of them depends on row order, file layout or partitioning."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import ceil, isclose
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from starfit.functions.formulas import double, element_at_sql
from starfit.operators.copies import number_duplicates
from starfit.operators.lookup import Lookup, attach
from starfit.operators.quantiles import Histogram
from starfit.operators.ranking import number_rows
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint

# A sample key (`ticket`) is a pseudo-random integer of this many bits; sampling selects the rows with the lowest keys.
SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 8


def quartile_breaks(histogram: Histogram) -> list[float]:
    """Return the distinct values among the minimum, the three quartiles and the maximum."""
    return sorted(set(histogram.quantiles([0, 0.25, 0.5, 0.75, 1])))


def stratum_sql(target_col: str, breaks: Sequence[float]) -> str:
    """Build SQL for a value's 0-based stratum. Strata are right-closed; the lowest includes the minimum."""
    return " + ".join(
        ["0", *(f"int({target_col} > {double(value)})" for value in breaks[1:-1])]
    )


def exact_share(share: float) -> Fraction:
    """Convert `share` to an exact fraction, so that 7% of 100 rows is 7 rather than 7.000000000000001."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}.")
    return Fraction(str(share))


def summarize_strata(
    df: DataFrame, shares: Mapping[str, float], target_col: str = "rating"
) -> DataFrame:
    """Return the non-empty quartile strata with their bounds, row counts and sample size for each named share."""
    histogram = Histogram(df, target_col)
    breaks = quartile_breaks(histogram) or [0.0]
    by_stratum = histogram.counts.selectExpr(
        f"{stratum_sql(target_col, breaks)} AS stratum", "n"
    ).groupBy("stratum")
    fractions = {name: exact_share(share) for name, share in shares.items()}
    return by_stratum.agg(expr("sum(n) AS n_ratings")).selectExpr(
        "stratum",
        f"{element_at_sql(breaks, 'stratum')} AS lower_break",
        f"{element_at_sql(breaks[1:] or breaks, 'stratum')} AS upper_break",
        "n_ratings",
        *(
            f"(n_ratings * {s.numerator} + {s.denominator - 1}) DIV {s.denominator} AS {n}"
            for n, s in fractions.items()
        ),
    )


def coarse_sample_key(sample_key: str) -> str:
    """Build SQL that rounds a sample key down to its bucket's start. In Parquet this takes one byte instead of eight."""
    return f"shiftleft({_bucket_sql(sample_key)}, {SAMPLE_KEY_BITS - _BUCKET_BITS})"


def count_sample_key_buckets(
    df: DataFrame, sample_keys: Sequence[str], target_col: str = "rating"
) -> DataFrame:
    """Count rows (`n`) by sample key column name (`ticket`), `bucket` and target value in a single pass."""
    stack_args = ", ".join(
        f"'{sample_key}', {_bucket_sql(sample_key)}" for sample_key in sample_keys
    )
    stacked = df.selectExpr(
        f"stack({len(sample_keys)}, {stack_args}) AS (ticket, bucket)", target_col
    )
    return stacked.groupBy(*stacked.columns).agg(expr("count(*) AS n"))


def mark_stratified_sample(
    df: DataFrame,
    share: float,
    sample_key: str,
    tie_breakers: Sequence[str] = (),
    target_col: str = "rating",
    counts: DataFrame | None = None,
    whole_ticket: str | None = None,
) -> DataFrame:
    """Add `stratum` and `drawn`, which is true for exactly ceil(share * size) rows of each stratum.

    The sample is each stratum's first rows by the `sample_key` column, then the SQL `tie_breakers`. To avoid a full
    sort, per-bucket counts identify the bucket in which each sample size is reached, and only that bucket is
    searched for the cutoff key. `df` is scanned several times, so it should be materialized.
    Passing `counts` that sum to the result of `count_sample_key_buckets` on `df` saves one scan.

    If `whole_ticket` gives SQL for the full sample key, the column only needs to hold its `coarse_sample_key`.
    The same rows are sampled, and that SQL is evaluated only in the cutoff bucket.
    """
    fraction = exact_share(share)
    counts = (
        count_sample_key_buckets(df, [sample_key], target_col)
        if counts is None
        else counts
    )
    histogram = Histogram(
        counts.filter(f"ticket = '{sample_key}'"), target_col, "bucket", weight="n"
    )
    projection = (
        "*",
        f"{stratum_sql(target_col, quartile_breaks(histogram))} AS stratum",
    )
    df = df.selectExpr(*projection)
    cutoffs = _find_stratum_cutoffs(
        df,
        histogram.counts.selectExpr(*projection),
        fraction,
        sample_key,
        whole_ticket or sample_key,
    )
    cutoff_key = _stratum_value_sql(
        {stratum: cutoff.ticket for stratum, cutoff in cutoffs.items()}
    )
    if whole_ticket:
        sample_key = f"IF({_bucket_sql(sample_key)} = {_bucket_sql(cutoff_key)}, {whole_ticket}, {sample_key})"
    marked = df.selectExpr("*", f"{sample_key} <= {cutoff_key} AS drawn")

    # Ties at the cutoff key can overshoot the sample size; only those rows need row numbers.
    ties = {
        stratum: cutoff
        for stratum, cutoff in sorted(cutoffs.items())
        if cutoff.n_drawn < cutoff.n_holders
    }
    if not ties:
        return marked
    is_tied = f"{sample_key} = {_stratum_value_sql({stratum: cutoff.ticket for stratum, cutoff in ties.items()})}"
    offsets = accumulate((cutoff.n_holders for cutoff in ties.values()), initial=0)
    max_ranks = {
        stratum: offset + cutoff.n_drawn
        for offset, (stratum, cutoff) in zip(offsets, ties.items())
    }
    ranked_ties = number_rows(
        df.filter(is_tied), ["stratum", *map(expr, tie_breakers)], "_place"
    )
    marked_ties = ranked_ties.selectExpr(
        *df.columns, f"_place <= {_stratum_value_sql(max_ranks)} AS drawn"
    )
    return marked.filter(f"NOT ({is_tied})").unionByName(marked_ties)


def stratified_split(
    df: DataFrame, share: float, seed: int, target_col: str = "rating"
) -> DataFrame:
    """Add `stratum` and `set_name`: 'test' for a simple random sample of each stratum, else 'train'.

    Duplicate rows each get their own sample key, so a large group of duplicates is split like any other rows.
    """
    sample_key = f"shiftrightunsigned(xxhash64({seed}L, _copy, {', '.join(df.columns)}), {64 - SAMPLE_KEY_BITS})"
    keyed = number_duplicates(df, "_copy").selectExpr(
        *df.columns, f"{sample_key} AS _ticket"
    )
    marked = mark_stratified_sample(keyed, share, "_ticket", df.columns, target_col)
    return marked.selectExpr(
        *df.columns, "stratum", "IF(drawn, 'test', 'train') AS set_name"
    )


def hash_split(
    df: DataFrame, shares: Mapping[str, float], seed: int, keys: Sequence[str]
) -> DataFrame:
    """Add `set_name` from a hash of the keys alone. Sizes are approximate, but each row's assignment is stable."""
    if not isclose(sum(map(exact_share, shares.values())), 1):
        raise ValueError("The shares must add up to 1.")
    sample_key = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), {64 - SAMPLE_KEY_BITS})"
    upper_bounds = [
        int(bound * 2**SAMPLE_KEY_BITS)
        for bound in accumulate(map(exact_share, shares.values()))
    ]
    index_sql = " + ".join(
        ["0", *(f"int({sample_key} >= {bound}L)" for bound in upper_bounds[:-1])]
    )
    return df.selectExpr("*", f"{element_at_sql(shares, index_sql)} AS set_name")


def group_by_each_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by each key separately in one scan. `_key` is the index of the grouping key; the other keys are null."""
    exploded = df.selectExpr("*", f"explode(sequence(0, {len(keys) - 1})) AS _key")
    return exploded.groupBy(
        "_key",
        *(expr(f"IF(_key = {i}, {key}, NULL) AS {key}") for i, key in enumerate(keys)),
    )


def mark_covered(df: DataFrame, flag_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the candidate rows (where `flag_col` is true), replacing that column with `covered`: whether each of
    their key values occurs in a non-candidate row, not necessarily the same one. Key matching is null-safe.

    Candidates are joined to the keys missing from the other rows, which are far fewer than the keys present.
    """
    missing = checkpoint(
        group_by_each_key(df, keys)
        .agg(expr(f"bool_and({flag_col}) AS _unknown"))
        .filter("_unknown")
    )

    def build_missing_lookup(index: int, key: str) -> Lookup:
        return Lookup.of_stored(
            missing.filter(f"_key = {index}").selectExpr(
                key, f"_unknown AS _unknown_{key}"
            ),
            key,
        )

    lookups = run_concurrently(
        df.sparkSession,
        *(partial(build_missing_lookup, *args) for args in enumerate(keys)),
    )
    candidates = df.filter(flag_col).drop(flag_col)
    is_covered = " AND ".join(f"_unknown_{k} IS NULL" for k in keys)
    return attach(candidates, *lookups).selectExpr(
        *candidates.columns, f"{is_covered} AS covered"
    )


def build_covered_holdout(
    training: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both tables and add `set_name`. Candidates a model could not score go to training, flagged as `moved`."""
    combined = candidates.selectExpr("*", "true AS _offered").unionByName(
        training.selectExpr("*", "false AS _offered")
    )
    assigned = mark_covered(combined, "_offered", keys).selectExpr(
        *candidates.columns,
        "IF(covered, 'holdout', 'train') AS set_name",
        "NOT covered AS moved",
    )
    return training.selectExpr(
        "*", "'train' AS set_name", "false AS moved"
    ).unionByName(assigned)


class _StratumCutoff(NamedTuple):
    """A stratum's highest sampled key, the number of rows with that key, and how many of them are sampled."""

    ticket: int
    n_holders: int
    n_drawn: int


def _find_stratum_cutoffs(
    df: DataFrame,
    bucket_counts: DataFrame,
    share: Fraction,
    sample_key: str,
    whole_ticket: str,
) -> dict[int, _StratumCutoff]:
    """Find the cutoff for each stratum with a non-empty sample."""
    bucket_sizes: dict[int, list[int]] = defaultdict(lambda: [0] * 2**_BUCKET_BITS)
    for stratum, bucket, size in (
        bucket_counts.groupBy("stratum", "bucket").sum("n").collect()
    ):
        bucket_sizes[stratum][bucket] = size

    cutoff_buckets, ranks, rank_offset = {}, {}, 0
    for stratum, counts in sorted(bucket_sizes.items()):
        sample_size = ceil(sum(counts) * share)
        if sample_size:
            bucket = next(
                i
                for i, cumulative in enumerate(accumulate(counts))
                if cumulative >= sample_size
            )
            cutoff_buckets[stratum] = bucket
            ranks[stratum] = rank_offset + sample_size - sum(counts[:bucket])
            rank_offset += counts[bucket]

    cutoff_bucket_rows = df.filter(
        f"{_bucket_sql(sample_key)} = {_stratum_value_sql(cutoff_buckets)}"
    )
    candidates = cutoff_bucket_rows.selectExpr("stratum", f"{whole_ticket} AS ticket")
    by_rank = Histogram(candidates, "stratum", "ticket").at_ranks(ranks.values())
    return {
        row.stratum: _StratumCutoff(row.ticket, row.n, row.n - (row.last_rank - rank))
        for rank, row in by_rank.items()
    }


def _bucket_sql(sample_key: str) -> str:
    return f"shiftright({sample_key}, {SAMPLE_KEY_BITS - _BUCKET_BITS})"


def _stratum_value_sql(values: Mapping[int, int]) -> str:
    """Build SQL that maps a row's stratum to its entry in `values`, defaulting to -1."""
    cases = " ".join(
        f"WHEN {stratum} THEN {value}L" for stratum, value in values.items()
    )
    return f"CASE stratum {cases} ELSE -1L END" if cases else "-1L"
