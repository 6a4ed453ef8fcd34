"""Helpers for the numpy and Arrow work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_SLICE_ROWS = 2**15 - 1


class TokenizedTexts(NamedTuple):
    """The words of some texts: text `i` is `distinct[index[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows again in slices with at most `max_bytes` of `text`. A longer text is a slice of its own."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                int(np.searchsorted(before, before[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(fitting, 1), MAX_SLICE_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    index = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty piece there.
    empty = np.flatnonzero(index == pc.index(coded.dictionary, "").as_py())
    bounds = lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    return TokenizedTexts(
        coded.dictionary,
        np.delete(index, empty),
        bounds - np.searchsorted(empty, bounds),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (digest(value, seed) for value in values), np.uint64, len(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by the end of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `[start, start + length)`, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    result = np.repeat(starts - bounds[:-1], lengths)
    result += np.arange(bounds[-1])
    return result


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs from the one before it in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of lists, none of them null."""
    whole = lists.combine_chunks()
    return whole.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(whole).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of `values`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
