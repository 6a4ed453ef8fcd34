"""Per-document word shingle sets, ordered by ascending document frequency.

A corpus has about as many shingles as words, too many to shuffle as rows, so they are shuffled as arrays:

1. Each task splits its documents into *blocks*. A block sends each distinct shingle once, with a count, to the
   *slot* (hash-range bucket) it belongs to. This pre-aggregation limits skew: even a shingle that occurs in every
   document produces only one entry per block.
2. Each slot sums the counts and responds to each block with the block's shingles that occur in multiple documents.
3. The responses are grouped by block and mapped back to its documents.

A shingle that occurs in only one document cannot be in any intersection, so it only counts toward the set size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from starfit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_group_starts,
    flatten_list_array,
    hash_strings,
    lengths_to_parent_indices,
    concat_ranges,
    split_words,
    slice_batches_by_bytes,
)
from starfit.llm.columns import document_id, text_key, text_or_empty

# A token is a shingle hash with its frequency class in the high bits, so the rarest tokens sort first.
HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each slot handles this many blocks' worth of shingles.
_BLOCKS_PER_SLOT = 2

_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64())]
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "block": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "owners": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int16()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    [*_DOCUMENT_TYPE, ("digest", pa.binary()), ("shared", pa.list_(pa.int64()))]
)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_shingles`, `digest` and `shared` for each input row.

    `shared` lists the tokens of shingles that also occur in other documents, rarest first. Identical sets have the
    same `digest`. A document that shares less than `threshold_pct` percent of its shingles cannot reach that
    similarity with any other document, so it gets a null digest and an empty list.
    """
    texts = docs.select(document_id(), text_key(), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slots = max(n_bytes // (_BLOCKS_PER_SLOT * block_bytes), 4 * n_partitions)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    return (
        texts.sortWithinPartitions("text_key", "doc_id")
        .mapInArrow(
            lambda batches: _emit_shingle_requests(
                batches, shingle_size, block_bytes, n_slots
            ),
            message_schema,
        )
        .groupBy("slot")
        .applyInArrow(_resolve_shingle_requests, message_schema)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _assemble_shingle_sets(responses, threshold_pct),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        )
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, document index) pairs as two parallel arrays."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `shingle_size` words still yields a single shingle.
    offsets = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = hash_strings(words.distinct)[
        words.index
    ]
    n_windows = np.maximum(n_words - shingle_size + 1, n_words > 0)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    hashes = np.zeros(len(window_starts), np.uint64)
    for step in range(shingle_size):
        hashes = (hashes + padded[step:][window_starts]) * _HASH_MULTIPLIER
    keys = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_indices = lengths_to_parent_indices(n_windows).astype(np.int16)[order]
    is_first = mark_group_starts(keys, doc_indices)
    return keys[is_first], doc_indices[is_first]


def _emit_shingle_requests(
    batches: Iterator[pa.RecordBatch], shingle_size: int, block_bytes: int, n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's requests, which carry only the first document index of each shingle. The remaining indices
    and the document list go in a metadata message that is routed back to the block through a negative slot.
    """
    for block_index, batch in enumerate(slice_batches_by_bytes(batches, block_bytes)):
        block_id = TaskContext.get().partitionId() << 24 | block_index
        keys, doc_indices = _hash_shingles(batch["text"], shingle_size)
        is_first = mark_group_starts(keys)
        counts = np.diff(np.flatnonzero(is_first), append=len(keys)).astype(np.int16)
        slots, starts = np.unique(
            keys[is_first] // (2**HASH_BITS // n_slots + 1), return_index=True
        )
        offsets = np.append(starts, len(counts))
        list_arrays = [
            to_list_array(values, offsets)
            for values in (keys[is_first], doc_indices[is_first], counts)
        ]
        null_documents = pa.nulls(len(slots), pa.list_(_DOCUMENT_TYPE))
        yield pa.record_batch(
            [slots, np.full(len(slots), block_id), *list_arrays, null_documents],
            _MESSAGE_SCHEMA,
        )

        n_shingles = pa.array(np.bincount(doc_indices, minlength=len(batch)))
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["text_key"], n_shingles],
            fields=list(_DOCUMENT_TYPE),
        )
        metadata = (keys[~is_first], doc_indices[~is_first], counts[:0], documents)
        list_arrays = [
            to_list_array(values, np.array([0, len(values)])) for values in metadata
        ]
        yield pa.record_batch(
            [[-1 - block_id], [block_id], *list_arrays], _MESSAGE_SCHEMA
        )


def _resolve_shingle_requests(messages: pa.Table) -> pa.Table:
    if messages["slot"][0].as_py() < 0:
        return messages
    keys, offsets = flatten_list_array(messages["keys"])
    doc_indices = flatten_list_array(messages["owners"])[0]
    counts = flatten_list_array(messages["counts"])[0]
    shingle_ids = np.unique(keys, return_inverse=True)[1]
    doc_freqs = np.bincount(shingle_ids, counts)[shingle_ids]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    freq_classes = np.ceil(
        _CLASSES_PER_DOUBLING * np.log2(doc_freqs[shared_indices])
    ).astype(np.int64)
    offsets = np.searchsorted(shared_indices, offsets)
    list_arrays = [
        to_list_array(freq_classes << HASH_BITS | keys[shared_indices], offsets),
        to_list_array(doc_indices[shared_indices], offsets),
    ]
    empty_counts = to_list_array(counts[:0], np.zeros_like(offsets))
    return pa.table(
        [
            messages["slot"],
            messages["block"],
            *list_arrays,
            empty_counts,
            messages["documents"],
        ],
        _MESSAGE_SCHEMA.names,
    )


def _assemble_shingle_sets(messages: pa.Table, threshold_pct: int) -> pa.Table:
    metadata = messages.filter(pc.less(messages["slot"], 0))
    responses = messages.filter(pc.greater(messages["slot"], -1))
    documents = metadata["documents"][0].values
    tokens = flatten_list_array(responses["keys"])[0]
    keys = tokens & (2**HASH_BITS - 1)
    key_order = np.argsort(keys)
    remaining_tokens = tokens[
        key_order[
            np.searchsorted(keys[key_order], flatten_list_array(metadata["keys"])[0])
        ]
    ]
    tokens = np.concatenate([tokens, remaining_tokens])
    doc_indices = np.concatenate(
        [
            flatten_list_array(responses["owners"])[0],
            flatten_list_array(metadata["owners"])[0],
        ]
    )

    n_shingles = documents.field("n_shingles").to_numpy()
    n_shared = np.bincount(doc_indices, minlength=len(documents))
    is_candidate = (n_shingles > 0) & (100 * n_shared >= threshold_pct * n_shingles)
    tokens = tokens[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    tokens = tokens[np.lexsort([tokens, doc_indices])]
    offsets = lengths_to_offsets(n_shared * is_candidate)

    digests: list[bytes | None] = [None] * len(documents)
    block_id = metadata["block"][0].as_py()
    for row in np.flatnonzero(is_candidate).tolist():
        # A set with unshared shingles cannot equal any other set, so give it a unique seed.
        seed = 0 if n_shared[row] == n_shingles[row] else (block_id << 15) + row + 1
        digests[row] = xxhash.xxh3_128_digest(
            tokens[offsets[row] : offsets[row + 1]], seed
        )
    return pa.table(
        [*documents.flatten(), digests, to_list_array(tokens, offsets)],
        schema=_SHINGLE_SET_SCHEMA,
    )
