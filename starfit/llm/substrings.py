"""Substring deduplication using content-defined chunking.

Each text is split at the local minima of a rolling gear hash (the local-extremum rule of Bjørner, Blass and
Gurevich, 2010). A chunk boundary depends only on the surrounding bytes, so a passage produces the same chunks
wherever it occurs, and an insertion affects only nearby boundaries. Chunks are then deduplicated across the corpus
by digest.

Boundaries near the ends of a passage depend on its context, so copies of a passage of short words may share too few
complete chunks to be detected. Each such passage is hashed separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    zip_with,
)

from starfit.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_group_starts,
    hash_strings,
    concat_ranges,
    slice_batches_by_bytes,
)
from starfit.llm.columns import (
    replace_spans,
    document_id,
    let,
    text_key,
    total,
    text_or_empty,
)
from starfit.llm.tables import join_totals, stored, materialize_with_cleanup

_GEAR_BITS = 16
_FORBIDDEN_CUT_COST = 2 << _GEAR_BITS
_SLICE_BYTES = 1 << 20
_SEGMENTS_SCHEMA = "owner BIGINT, text_key BIGINT, start INT, end INT, digest BIGINT, again BOOLEAN, passage BOOLEAN"
_EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)"


def deduplicate_substrings(
    docs: DataFrame, min_chars: int = 120, radius: int = 20, min_words: int = 51
) -> DataFrame:
    """Remove runs of previously seen chunks spanning at least `min_chars` characters from `text`, keeping all rows.

    Adds `removed_spans` (`start` and exclusive `end` in code points of the original text), `removed_chars`, and
    `repeated_chars`, which also counts the first occurrence of such runs. Chunks are about twice `radius` bytes long
    and start at a word boundary where possible. About one chunk of duplicate text remains at each end of a removed run.

    A duplicate of `min_words` words is removed regardless of word length: if its chunks might not reach `min_chars`,
    it is matched and removed as a whole. Only text that has an earlier occurrence is removed.

    Occurrences are ordered by document id, then by position in the text. Rows with a null id come last, ordered by a
    hash of their text. Rows with the same id are not deduplicated against each other, so duplicate rows get the same
    result. Null and empty texts are unchanged.
    """
    if min_chars < 1 or radius < 1 or min_words < 1:
        raise ValueError("The least lengths and the radius must be positive.")

    def find_duplicate_spans() -> DataFrame:
        segments = stored(_extract_segments(docs, radius, min_chars, min_words))
        digest_stats = segments.groupBy("digest").agg(
            F.min("owner").alias("first"),
            expr("max(owner) > min(owner) OR max(again) AS repeated"),
        )
        duplicates = join_totals(
            segments, digest_stats.filter("repeated").drop("repeated"), "digest"
        )
        duplicates_by_doc = duplicates.groupBy("owner", "text_key").agg(
            expr(
                "sort_array(collect_set(struct(start, end, again OR owner > first AS later, passage))) AS found"
            )
        )
        return duplicates_by_doc.select(
            "owner",
            "text_key",
            let(
                F.filter("found", lambda segment: segment["later"]),
                lambda repeats: _build_removal_spans(repeats, min_chars),
            ).alias("spans"),
            _total_span_length(_build_removal_spans(col("found"), min_chars)).alias(
                "repeated_chars"
            ),
        )

    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_spans
    ).filter("repeated_chars > 0")
    joined = docs.select(_owner_id(), text_key(), struct("*").alias("row")).join(
        duplicate_spans, ["owner", "text_key"], "left"
    )
    spans = coalesce("spans", expr(_EMPTY_SPANS_SQL))
    result = (
        col("row")
        .withField("text", replace_spans(col("row.text"), col("spans")))
        .withField("removed_spans", spans)
        .withField("removed_chars", _total_span_length(spans))
        .withField("repeated_chars", coalesce("repeated_chars", lit(0)))
    )
    return joined.select(result.alias("row")).select("row.*")


def chunk_documents(docs: DataFrame, radius: int = 20) -> DataFrame:
    """Return one row per chunk with its document key (`owner`, `text_key`), `start`, `end`, 64-bit `digest`, and
    whether the same chunk occurs earlier in that text (`again`)."""
    return _extract_segments(docs, radius, min_chars=0, min_words=1).drop("passage")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash `hash = (hash << 1) + gear[byte]` after each byte.

    A byte is shifted out after 16 steps, so doubling the window four times gives all values without a per-byte loop.
    """
    gear = hash_strings(pa.array([bytes([byte]) for byte in range(256)])).astype(
        np.uint16
    )
    hashes = gear[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _owner_id() -> Column:
    return coalesce(document_id(), shiftrightunsigned(text_key(), 2) + 2**62).alias(
        "owner"
    )


def _extract_segments(
    docs: DataFrame, radius: int, min_chars: int, min_words: int
) -> DataFrame:
    """Return all chunks, plus each `passage` of `min_words` words whose chunks may not span `min_chars` characters."""
    texts = docs.select(
        _owner_id(), text_key(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _chunk_batches(batches, radius, min_chars, min_words),
        _SEGMENTS_SCHEMA,
    )


def _build_removal_spans(sorted_segments: Column, min_chars: int) -> Column:
    """Return the merged spans covered by passages and by chunk runs of at least `min_chars` characters."""
    chunk_runs = let(
        F.filter(sorted_segments, lambda segment: ~segment["passage"]),
        lambda chunks: _merge_spans(chunks, min_chars),
    )
    passages = F.filter(sorted_segments, lambda segment: segment["passage"])

    def add_passage_spans(spans: Column) -> Column:
        starts, ends = (
            sort_array(concat(spans[field], passages[field]))
            for field in ("start", "end")
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(let(chunk_runs, add_passage_spans), lambda spans: _merge_spans(spans, 1))


def _merge_spans(sorted_spans: Column, min_chars: int) -> Column:
    """Merge adjacent or overlapping spans and keep the results with at least `min_chars` characters."""
    run_starts = F.filter(
        sorted_spans,
        lambda span, i: ~(get(sorted_spans, i - 1)["end"] >= span["start"]).eqNullSafe(
            True
        ),
    )
    run_ends = F.filter(
        sorted_spans,
        lambda span, i: ~(get(sorted_spans, i + 1)["start"] <= span["end"]).eqNullSafe(
            True
        ),
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )
    return F.filter(runs, lambda run: run["end"] - run["start"] >= min_chars)


def _total_span_length(spans: Column) -> Column:
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int, min_chars: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    # Concatenate the texts with enough padding that they cannot affect each other's chunk boundaries.
    padding = max(radius, _GEAR_BITS)
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        data = np.frombuffer((b" " * padding).join([b"", *texts, b""]), np.uint8)
        padding_offsets = lengths_to_offsets(
            np.array([len(text) + padding for text in texts])
        )
        text_starts = padding_offsets[:-1] + padding
        text_ends = padding_offsets[1:]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        forbidden_offsets = np.concatenate(
            [
                continuation_offsets,
                concat_ranges(padding_offsets, np.full(len(padding_offsets), padding)),
            ]
        )
        minima, anchors = _find_local_minima(data, forbidden_offsets, radius)
        boundaries = np.unique(np.concatenate([text_starts, text_ends, minima]))
        in_text = (
            boundaries[:-1]
            < text_ends[np.searchsorted(text_starts, boundaries[:-1], "right") - 1]
        )
        chunks = (
            boundaries[:-1][in_text],
            boundaries[1:][in_text],
            hash_strings(to_binary_array(data, boundaries))[in_text],
        )
        starts, ends = _find_short_passages(
            data, anchors, continuation_offsets, radius, min_chars, min_words
        )
        in_text = ends <= text_ends[np.searchsorted(text_starts, starts, "right") - 1]
        passage_bytes = pa.array(
            (data[a:b].tobytes() for a, b in zip(starts[in_text], ends[in_text])),
            pa.large_binary(),
        )
        passages = starts[in_text], ends[in_text], hash_strings(passage_bytes, seed=1)

        for is_passage, (starts, ends, digests) in ((False, chunks), (True, passages)):
            doc_indices = np.searchsorted(text_starts, starts, "right") - 1
            order = np.lexsort([digests, doc_indices])
            is_first = mark_group_starts(doc_indices[order], digests[order])
            is_repeat = np.empty(len(doc_indices), bool)
            is_repeat[order] = (
                starts[order] >= ends[order[is_first]][np.cumsum(is_first) - 1]
            )

            base_offsets = _to_code_point_offsets(text_starts, continuation_offsets)[
                doc_indices
            ]
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(doc_indices),
                    "text_key": batch["text_key"].take(doc_indices),
                    "start": (
                        _to_code_point_offsets(starts, continuation_offsets)
                        - base_offsets
                    ).astype(np.int32),
                    "end": (
                        _to_code_point_offsets(ends, continuation_offsets)
                        - base_offsets
                    ).astype(np.int32),
                    "digest": digests.view(np.int64),
                    "again": is_repeat,
                    "passage": np.full(len(doc_indices), is_passage),
                }
            )


def _to_code_point_offsets(
    byte_offsets: np.ndarray, continuation_offsets: np.ndarray
) -> np.ndarray:
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def _find_short_passages(
    data: np.ndarray,
    anchors: np.ndarray,
    continuation_offsets: np.ndarray,
    radius: int,
    min_chars: int,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of passages whose interior `anchors` span fewer than `min_chars` characters.

    An interior anchor depends only on bytes within the passage, so all copies have the same chunks between two of them.
    """
    word_starts, word_ends = (
        (np.flatnonzero(np.diff(_is_word_byte(data))) + 1).reshape(-1, 2).T
    )
    ends = word_ends[min_words - 1 :]
    starts = word_starts[: len(ends)]
    anchor_char_offsets = _to_code_point_offsets(
        np.concatenate([[0], anchors, [len(data)]]), continuation_offsets
    )
    first_anchors = anchor_char_offsets[
        np.searchsorted(anchors, starts + radius + _GEAR_BITS) + 1
    ]
    last_anchors = anchor_char_offsets[np.searchsorted(anchors, ends - radius)]
    is_short = np.maximum(last_anchors - first_anchors, 0) < min_chars
    return starts[is_short], ends[is_short]


def _find_local_minima(
    data: np.ndarray, forbidden_offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets with the lowest cost within `radius`, and the strict minima (*anchors*) among them.

    The cost of a boundary is the gear hash of the preceding bytes, plus a penalty if it does not follow whitespace.
    """
    cost = np.zeros(len(data), np.int32)
    cost[1:] = (
        gear_hashes(data) + (_is_word_byte(data).astype(np.int32) << _GEAR_BITS)
    )[:-1]
    cost[forbidden_offsets] = _FORBIDDEN_CUT_COST

    window_min, window_size = cost, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    centre_cost = cost[radius : len(cost) - radius]
    neighbour_min = np.minimum(window_min[: len(centre_cost)], window_min[radius + 1 :])
    minima = radius + np.flatnonzero(
        centre_cost <= np.minimum(neighbour_min, _FORBIDDEN_CUT_COST - 1)
    )

    # A short repeating pattern produces tied minima. Keep evenly spaced ones so that its chunks are identical.
    gaps = np.diff(minima, prepend=-radius)
    indices = np.arange(len(minima))
    tie_rank = indices - np.maximum.accumulate(indices * (gaps > radius))
    return minima[tie_rank % (radius // gaps + 1) == 0], radius + np.flatnonzero(
        centre_cost < neighbour_min
    )
