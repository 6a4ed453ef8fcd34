"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for several epochs if needed. A document's
virtual finish time is the source's cumulative word count up to and including it, divided by the source's target.
Sorting all documents by finish time interleaves the sources so that every contiguous range has the target
proportions. The mixture is that ordering truncated at the word budget.

A long document that would finish just past the budget blocks its whole queue. To avoid this, the document at which a
source reaches its target can be split there into two separately queued parts. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from starfit.llm.columns import WORD_PATTERN, document_id, text_or_empty
from starfit.llm.tables import join_totals, stored
from starfit.operators.lookup import Lookup, attach, find_skewed_keys
from starfit.operators.ranking import number_rows, running_total

# The parts of a scheduled document, each with its word count (`words`) and end offset in the document (`through`).
_WHOLE_DOCUMENT_SQL = "array(struct(size AS words, size AS through))"
_SPLIT_AT_TARGET_SQL = f"""
    IF(floor(target) - before BETWEEN 1 AND size - 1,
       array(struct(floor(target) - before AS words, floor(target) - before AS through),
             struct(size + before - floor(target) AS words, size AS through)),
       {_WHOLE_DOCUMENT_SQL})"""


@dataclass(frozen=True)
class SourceMixture:
    """A weighted mixture of `docs`. `turns` has a row per epoch for each document or split part, in budget or not."""

    docs: DataFrame
    turns: DataFrame
    idle: DataFrame
    exact: bool

    def shares(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, full `copies` and words `taken` per input row."""
        columns = ("doc_id", "source", "size", "source_size", "target")
        scheduled_docs = self.turns.groupBy(*columns, "queued").agg(
            expr("sum(IF(in_budget, words, 0)) AS taken")
        )
        all_docs = scheduled_docs.drop("queued").union(
            self.idle.selectExpr(*columns, "0L")
        )
        return all_docs.selectExpr(
            *columns, "taken DIV greatest(size, 1) AS copies", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in mixture order, once for each time they are sampled.

        Rows with the same id, source and text are represented by an arbitrary one of them. If only the first part of
        a split document fits the budget, `text` is truncated after that part's last word; other columns are unchanged.
        """
        keyed_docs = self.docs.select(
            coalesce(document_id(), lit(0)), _row_key(), struct("*")
        )
        unique_docs = keyed_docs.toDF("id", "row_key", "row").dropDuplicates(
            ["id", "row_key"]
        )
        in_budget = self.turns.filter("in_budget")
        join_fn = (
            DataFrame.join
            if find_skewed_keys(in_budget, ["row_key"]).isEmpty()
            else join_totals
        )
        if not self.exact:
            sampled = in_budget.selectExpr("nvl(doc_id, 0) AS id", "row_key", "mixed")
            return (
                join_fn(sampled, unique_docs, ["id", "row_key"])
                .orderBy("mixed")
                .select("row.*")
            )

        split_parts = in_budget.filter("words < size").groupBy(
            "doc_id", "row_key", "size", "queued", "epoch"
        )
        merged_parts = split_parts.agg(
            F.sum("words").alias("words"), F.min("mixed").alias("mixed")
        )
        columns = (
            "nvl(doc_id, 0) AS id",
            "row_key",
            "mixed",
            "nullif(words, size) AS cut",
        )
        sampled = (
            in_budget.filter("words = size")
            .selectExpr(*columns)
            .union(merged_parts.selectExpr(*columns))
        )
        text = when(isnull("cut"), col("row.text")).otherwise(
            _truncate_to_words(col("row.text"), col("cut"))
        )
        ordered = join_fn(sampled, unique_docs, ["id", "row_key"]).orderBy("mixed")
        return ordered.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    exact: bool = False,
) -> SourceMixture:
    """Sample `docs` to a budget of `share` times their word count, using each `source`'s `weight` in `weights`.

    Each target is capped at `max_repeats` times the source's word count; the excess is redistributed by weight.
    Documents are sampled whole, so a source meets its target to within about one document. With `exact`, each
    source's last document may be truncated to meet the target to within rounding. The result depends on the rows
    and the seed, not on row order or partitioning.

    A null source is treated as a separate source, and a source without a positive weight is not sampled. A null or
    blank text has size 0 and is never sampled. Duplicate rows and rows with a null id are treated as normal documents.
    Ties in finish time are broken by source.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "The share must not be negative, and a document must be allowed at least once."
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stored(
        docs.select(
            document_id(),
            col("source").cast("string"),
            _row_key(),
            word_count.alias("size"),
        )
    )
    queued_docs = running_total(
        doc_sizes,
        ["source", xxhash64(lit(seed), "row_key"), "doc_id"],
        "size",
        "queued",
    )

    source_sizes = queued_docs.groupBy("source").agg(
        expr("sum(size) AS source_size"), expr("min(queued - size) AS ahead")
    )
    weights_by_source = weights.filter("weight > 0").groupBy(
        col("source").cast("string").alias("source")
    )
    weighted_sources = attach(
        source_sizes,
        Lookup.of(
            weights_by_source.agg(expr("double(sum(weight)) AS weight")), "source"
        ).one_to_one(),
    )
    source_lookup = Lookup.of(
        weighted_sources.fillna({"weight": 0.0}),
        "source",
        words="nvl(sum(source_size), 0)",
    )
    budget = round(share * source_lookup.totals["words"])
    words_per_weight = _solve_words_per_weight(source_lookup.table, budget, max_repeats)
    target_expr = (
        f"least({words_per_weight!r}D * weight, {max_repeats} * source_size) AS target"
    )
    docs_with_targets = attach(
        queued_docs, source_lookup.select("source_size", "ahead", target_expr)
    )

    turns = (
        docs_with_targets.filter("size > 0 AND target > 0")
        .selectExpr("*", f"explode(sequence(0, {max_repeats - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + queued - ahead - size AS before")
        .selectExpr(
            "*", f"inline({_SPLIT_AT_TARGET_SQL if exact else _WHOLE_DOCUMENT_SQL})"
        )
        .selectExpr("*", "(before + through) / target AS finish")
        .drop("ahead", "before", "through")
    )
    ordered = running_total(
        turns, ["finish", "source", "epoch", "queued"], "words", "mixed"
    )
    unscheduled_docs = docs_with_targets.filter("size = 0 OR target = 0")
    return SourceMixture(
        docs,
        ordered.selectExpr("*", f"mixed <= {budget} AS in_budget"),
        unscheduled_docs,
        exact,
    )


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights by repeating `cycle` over the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string").alias("source")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")])
    weight = lit([float(value) for value in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _row_key() -> Column:
    source = col("source").cast("string")
    return xxhash64(
        isnull("doc_id"), document_id(), source.isNull(), source, text_or_empty()
    ).alias("row_key")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` after its first `n_words` words, preserving whitespace."""
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")


def _solve_words_per_weight(sources: DataFrame, budget: int, max_repeats: int) -> float:
    """Find the words per unit of weight by water-filling: redistribute the excess until no new source hits its cap."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"{max_repeats} * source_size <= {words_per_weight!r}D * weight"
        stats = (
            sources.filter("weight > 0")
            .selectExpr(
                f"count_if({is_capped}) AS n_full",
                f"sum(IF({is_capped}, {max_repeats} * source_size, 0)) AS placed",
                f"sum(IF({is_capped}, 0, weight)) AS open_weight",
            )
            .first()
        )
        if stats.n_full <= n_capped or not stats.open_weight:
            return words_per_weight
        words_per_weight = (budget - stats.placed) / stats.open_weight
        n_capped = stats.n_full
