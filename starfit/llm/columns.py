"""Column expressions for document text and text spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PAGE_SIZE = 4096


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Merge adjacent or overlapping spans and replace each merged span in `text` with `replacement`.

    Spans are structs with a `start` and an exclusive `end`, in code points. Text with no spans is unchanged.
    """
    gaps = zip_with(
        array_prepend(sort_array(spans["end"]), 0),
        array_append(sort_array(spans["start"]), length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )

    # Locating a code point requires a scan from the start of the string, so split long texts into fixed-size pages.
    def extract_gap_text(pages: Column, gap: Column) -> Column:
        page_indices = sequence(
            (gap["start"] / _PAGE_SIZE).cast("int"),
            (gap["end"] / _PAGE_SIZE).cast("int"),
        )
        page_text = array_join(
            transform(page_indices, lambda page_index: get(pages, page_index)), ""
        )
        return page_text.substr(
            gap["start"] % _PAGE_SIZE + 1, gap["end"] - gap["start"]
        )

    replaced_text = let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0),
        lambda pages: array_join(
            transform(retained_gaps, lambda gap: extract_gap_text(pages, gap)),
            replacement,
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
