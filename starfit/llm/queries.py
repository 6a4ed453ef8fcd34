"""Predefined corpus queries with production settings.

Each query takes a session and `sf_dir`, a directory with the Parquet tables `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic) and `embeddings` (vec_id, embedding), and processes its entire input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starfit.llm.columns import text_or_empty
from starfit.llm.credentials import CREDENTIAL_PATTERNS, find_secrets
from starfit.llm.embeddings import RandomProjectionSearch
from starfit.llm.jaccard import JaccardJoin
from starfit.llm.mixing import build_cyclic_weights, mix_sources
from starfit.llm.packing import pack_documents
from starfit.llm.quality import apply_quality_rules
from starfit.llm.sharding import assign_shards, compute_shard_id
from starfit.llm.substrings import deduplicate_substrings
from starfit.llm.tables import read_table
from starfit.llm.tokens import Vocabulary, count_tokens
from starfit.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
N_SHARDS = 8

# Hold out a third of the labels to evaluate the toxicity model's accuracy.
_HELD_OUT = "nvl(crc32(binary(string(doc_id))) % 3 = 1, false)"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    allocations = mix_sources(
        docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), exact=True
    ).shares()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label, if any, was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        fit_toxicity(docs, training_labels(spark, sf_dir))
        .score(docs)
        .selectExpr(
            "doc_id",
            f"{_HELD_OUT} AS held_out",
            "score",
            f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        )
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return (
        JaccardJoin()
        .groups(read_table(spark, sf_dir, "documents"))
        .select("doc_id", "n_shingles", "component_id")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity threshold of 0.9."""
    return RandomProjectionSearch().groups(read_table(spark, sf_dir, "embeddings"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document segment in packed sequences that each match the corpus's source mix."""
    docs = read_table(spark, sf_dir, "documents")
    return build_segment_manifest(
        pack_documents(docs, Vocabulary.load(TOKENIZER), END_ID, CONTEXT_TOKENS)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(TOKENIZER)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the strong (standalone) matches."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    strong_kinds = [pattern.name for pattern in CREDENTIAL_PATTERNS if not pattern.weak]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result under the thresholds certified for its language."""
    results = apply_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.selectExpr(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def shard_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added."""
    text_bytes = text_or_empty().cast("binary")
    checksums = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(checksums, N_SHARDS).select(
        *checksums.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard_id(N_SHARDS + 1).alias("grown_shard"),
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings that occur earlier in the corpus and list each document's removed spans as start:end."""
    spans_expr = "array_join(transform(removed_spans, span -> concat_ws(':', span.start, span.end)), ',') AS removed_spans"
    deduplicated = deduplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "removed_chars", "repeated_chars", spans_expr, "text"
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, sf_dir, "labels").filter(f"NOT {_HELD_OUT}")


def build_segment_manifest(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed segment's document and sequence positions, token id checksum, and any `extra_cols`."""
    metadata_cols = ("doc_tokens", "sequence_id", "offset", "source")
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        *metadata_cols,
        *extra_cols,
    )
