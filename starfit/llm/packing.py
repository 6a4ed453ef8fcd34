"""Pack documents into training sequences that each hold the target mixture of sources.

Each source is a queue of tokens, and the queues are scheduled by deficit round-robin (Shreedhar and Varghese,
1995). In each round a queue is credited its quantum, a share of the window, and emits as many whole chunks of
`grain` tokens as its credit covers. The remaining credit is its deficit, which carries over to the next round.
The rounds are concatenated and split into windows.

A queue's credit and emitted token count depend only on the round number. Each task therefore starts with exactly
the deficits a sequential packer would have at that point, which avoids shuffling the tokens.

This requires a sum over all queues for each turn. With many sources, the turns are sorted by round instead, and a
running total assigns every token the same position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from starfit.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_group_starts,
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches_by_bytes,
)
from starfit.llm.columns import document_id, text_or_empty
from starfit.llm.tables import stored
from starfit.llm.tokens import SLICE_BYTES, Encoder, Vocabulary
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ranking import running_total
from starfit.sources.scratch import literal_table

# Fixed-point scale: credit is tracked in integer units, this many per token.
_UNITS_PER_TOKEN = 2**16
_ID_SLICE_BYTES = 2 << 20
_ENCODED_SCHEMA = "doc_id BIGINT, source STRING, block INT, before BIGINT, doc_tokens BIGINT, ids BINARY"
_TURNS_SCHEMA = (
    "doc_id BIGINT, source STRING, doc_tokens BIGINT, start BIGINT, length BIGINT,"
    " round BIGINT, ahead BIGINT, text BINARY"
)
_SEGMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, doc_tokens BIGINT, start BIGINT, length BIGINT,"
    " sequence_id BIGINT, offset BIGINT, ids BINARY"
)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin schedule for queues of `totals` tokens that are credited `quanta` units per round."""

    totals: np.ndarray
    quanta: np.ndarray
    grain: int

    def round_of(self, queue: np.ndarray | int, token_offset: np.ndarray) -> np.ndarray:
        """Return the first round (zero-based) in which the queue's credit covers the chunk containing this token."""
        required_credit = (
            (token_offset // self.grain + 1) * self.grain * _UNITS_PER_TOKEN
        )
        return (required_credit - 1) // self.quanta[queue]

    def served(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens the queue has emitted after the given number of rounds."""
        credit = (
            np.minimum(rounds, self.round_of(queue, self.totals[queue]) + 1)
            * self.quanta[queue]
        )
        deficit = credit % (self.grain * _UNITS_PER_TOKEN)
        return np.minimum((credit - deficit) // _UNITS_PER_TOKEN, self.totals[queue])

    def served_by_others(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens all other queues have emitted before this queue's turn in the given round."""
        all_queues = range(len(self.totals))
        return sum(
            self.served(other, rounds + (other < queue)) * (other != queue)
            for other in all_queues
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    grain: int = 16,
    max_queues: int = 128,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack it as segments into sequences of `window` tokens.

    A segment has `doc_id`, `source`, `doc_tokens`, its `start` and `length` in the document, its `sequence_id` and
    `offset`, and its `ids` as little-endian 32-bit integers. Only the last sequence may be shorter than `window`.

    `weights` are the target proportions by source and must cover every source. An exhausted queue's share goes to
    the others. Without weights, each sequence follows the corpus proportions. A larger `grain` gives longer segments
    and a less precise mixture. Every source has its own queue and deficit. With more than `max_queues` sources, the
    tokens go through a shuffle and each turn becomes a separate segment; the resulting sequences are the same.

    Queues preserve input order. Every row is packed, including duplicates and rows with a null id. A null
    text is treated as empty and yields only `eos_id`, and a null source is treated as a separate source.
    """
    if window < 1 or grain < 1 or (weights and min(weights.values()) <= 0):
        raise ValueError("The window, the grain and the weights must be positive.")
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vars(vocabulary))
    id_dtype = "<u2" if max(vocabulary.size, eos_id + 1) <= 2**16 else "<u4"
    texts = docs.select(
        document_id(),
        col("source").cast("string").alias("source"),
        text_or_empty().alias("text"),
    )
    encoded = stored(
        texts.mapInArrow(
            lambda batches: _encode_documents(
                batches, Vocabulary(**broadcast_vocab.value), eos_id, id_dtype
            ),
            _ENCODED_SCHEMA,
        )
    )

    block_sizes = stored(
        encoded.groupBy("block", "source").agg(F.sum("doc_tokens").alias("n"))
    )
    sources = _build_source_queues(block_sizes, weights, window)
    cumulative = running_total(
        attach(block_sizes, sources), ["front", "block"], "n", "through"
    )
    block_offsets = Lookup.of(
        cumulative.selectExpr("block", *sources.table.columns, "through - n AS ahead"),
        "block",
        "source",
    )
    queued_docs = attach(encoded, block_offsets).selectExpr(
        "doc_id",
        *sources.table.columns,
        "doc_tokens",
        "ahead + before AS ahead",
        "ids AS text",
    )
    if sources.n_rows > max_queues:
        turns = queued_docs.mapInArrow(
            lambda batches: _split_by_round(batches, grain, id_dtype), _TURNS_SCHEMA
        )
        ordered_turns = running_total(turns, ["round", "ahead"], "length", "through")
        return ordered_turns.mapInArrow(
            lambda batches: _segment_turns(batches, window, id_dtype), _SEGMENTS_SCHEMA
        )

    queues = sorted(sources.table.select("front", "tokens", "quantum").collect())
    _, totals, quanta = np.array(queues, np.int64).reshape(-1, 3).T
    schedule = DeficitRoundRobin(totals, quanta, grain)
    return queued_docs.mapInArrow(
        lambda batches: _segment_documents(batches, schedule, window, id_dtype),
        _SEGMENTS_SCHEMA,
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate segments into sequences: `sequence_id`, `length` and `ids` as little-endian 32-bit integers."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))
    return segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids.alias("ids")
    )


def _build_source_queues(
    block_sizes: DataFrame, weights: Mapping[str | None, float] | None, window: int
) -> Lookup:
    """Return each source's `tokens`, `quantum` and offset (`front`) in the concatenated queues, largest first."""
    source_sizes = block_sizes.groupBy("source").agg(F.sum("n").alias("tokens"))
    sources = running_total(
        source_sizes, [desc("tokens"), "source"], "tokens", "through"
    )
    if weights is None:
        sources = sources.selectExpr("*", "double(tokens) AS weight")
    else:
        weights_df = literal_table(
            block_sizes.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        sources = attach(sources, Lookup.of(weights_df, "source"))
    source_lookup = Lookup.of(sources, "source", lacking="count_if(weight IS NULL)")
    if source_lookup.totals["lacking"]:
        raise ValueError(
            f"{source_lookup.totals['lacking']} of the sources have no weight."
        )
    total_weight = source_lookup.table.agg(F.sum("weight")).first()[0] or 1.0
    quantum_expr = (
        f"ceil(weight / {total_weight!r}D * {window * _UNITS_PER_TOKEN}) AS quantum"
    )
    return source_lookup.select("tokens", quantum_expr, "through - tokens AS front")


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    eos_id: int,
    id_dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and the number of preceding tokens from its source in this partition."""
    encoder = Encoder(vocabulary)
    tokens_by_source = Counter()
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        lengths, source_offsets = np.diff(offsets) + 1, []
        for source, length in zip(batch["source"].to_pylist(), lengths.tolist()):
            source_offsets.append(tokens_by_source[source])
            tokens_by_source[source] += length
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "block": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "before": source_offsets,
                "doc_tokens": lengths,
                "ids": to_binary_array(
                    np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
                    lengths_to_offsets(lengths),
                ),
            }
        )


def _segment_documents(
    batches: Iterator[pa.RecordBatch],
    schedule: DeficitRoundRobin,
    window: int,
    id_dtype: str,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, _ID_SLICE_BYTES):
        queue_starts = batch["front"].to_numpy()
        lengths = batch["doc_tokens"].to_numpy()
        queues = np.searchsorted(lengths_to_offsets(schedule.totals), queue_starts)
        doc_offsets = batch["ahead"].to_numpy() - queue_starts

        # Compute one run for each round that serves a document, with its `position` in the global token stream.
        row_idx, rounds, start = _schedule_turns(schedule, queues, doc_offsets, lengths)
        other_tokens = schedule.served_by_others(queues[row_idx], rounds)
        is_run_start = mark_group_starts(row_idx, other_tokens)
        row_idx, start, position = (
            row_idx[is_run_start],
            start[is_run_start],
            (other_tokens + doc_offsets[row_idx] + start)[is_run_start],
        )
        length = np.diff(
            lengths_to_offsets(lengths)[row_idx] + start, append=lengths.sum()
        )
        yield _build_segments(batch, row_idx, start, length, position, window, id_dtype)


def _split_by_round(
    batches: Iterator[pa.RecordBatch], grain: int, id_dtype: str
) -> Iterator[pa.RecordBatch]:
    """Split each document into one row per round that serves it. This depends only on the document's own queue."""
    for batch in slice_batches_by_bytes(batches, _ID_SLICE_BYTES):
        global_offsets = batch["ahead"].to_numpy()
        lengths = batch["doc_tokens"].to_numpy()
        schedule = DeficitRoundRobin(
            batch["tokens"].to_numpy(), batch["quantum"].to_numpy(), grain
        )
        row_idx, rounds, start = _schedule_turns(
            schedule,
            np.arange(len(batch)),
            global_offsets - batch["front"].to_numpy(),
            lengths,
        )
        turn_offsets = np.append(
            lengths_to_offsets(lengths)[row_idx] + start, lengths.sum()
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_idx)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": start,
                "length": np.diff(turn_offsets),
                "round": rounds,
                "ahead": global_offsets[row_idx] + start,
                "text": to_binary_array(
                    np.frombuffer(b"".join(batch["text"].to_pylist()), id_dtype),
                    turn_offsets,
                ),
            }
        )


def _segment_turns(
    batches: Iterator[pa.RecordBatch], window: int, id_dtype: str
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, _ID_SLICE_BYTES):
        start, length, end_position = (
            batch[name].to_numpy() for name in ("start", "length", "through")
        )
        yield _build_segments(
            batch,
            np.arange(len(batch)),
            start,
            length,
            end_position - length,
            window,
            id_dtype,
        )


def _schedule_turns(
    schedule: DeficitRoundRobin,
    queues: np.ndarray,
    doc_offsets: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, round and start offset within the document for each scheduled turn."""
    first_round = schedule.round_of(queues, doc_offsets)
    n_rounds = schedule.round_of(queues, doc_offsets + lengths - 1) - first_round + 1
    n_chunks = (
        (doc_offsets + lengths - 1) // schedule.grain
        - doc_offsets // schedule.grain
        + 1
    )
    n_turns = np.minimum(n_rounds, n_chunks)
    row_idx = lengths_to_parent_indices(n_turns)
    turn_idx = concat_ranges(np.zeros_like(n_turns), n_turns)
    # A queue whose quantum is less than one chunk skips some rounds.
    chunk_rounds = schedule.round_of(
        queues[row_idx], doc_offsets[row_idx] + turn_idx * schedule.grain
    )
    rounds = np.maximum(first_round[row_idx] + turn_idx, chunk_rounds)
    return (
        row_idx,
        rounds,
        np.maximum(schedule.served(queues[row_idx], rounds) - doc_offsets[row_idx], 0),
    )


def _build_segments(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    position: np.ndarray,
    window: int,
    id_dtype: str,
) -> pa.RecordBatch:
    """Split token runs into segments at window boundaries. The runs must cover the ids of `batch` in order."""
    n_windows = (position + length - 1) // window - position // window + 1
    run_idx = lengths_to_parent_indices(n_windows)
    sequence_ids = concat_ranges(position // window, n_windows)
    segment_starts = np.maximum(position[run_idx], sequence_ids * window)
    segment_lengths = (
        np.minimum((position + length)[run_idx], (sequence_ids + 1) * window)
        - segment_starts
    )
    ids = np.frombuffer(b"".join(batch["text"].to_pylist()), id_dtype).astype("<u4")
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_idx[run_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": start[run_idx] + segment_starts - position[run_idx],
            "length": segment_lengths,
            "sequence_id": sequence_ids,
            "offset": segment_starts % window,
            "ids": to_binary_array(ids, lengths_to_offsets(segment_lengths)),
        }
    )
