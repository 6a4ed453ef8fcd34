"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Extra columns
pass through to the last stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starfit.llm.credentials import redact_secrets
from starfit.llm.jaccard import JaccardJoin
from starfit.llm.mixing import build_cyclic_weights, mix_sources
from starfit.llm.packing import pack_documents, assemble_sequences
from starfit.llm.queries import (
    CONTEXT_TOKENS,
    END_ID,
    SOURCE_WEIGHTS,
    TOKENIZER,
    build_segment_manifest,
    training_labels,
)
from starfit.llm.tables import read_table, materialize_with_cleanup
from starfit.llm.tokens import Vocabulary
from starfit.llm.toxicity import fit_toxicity
from starfit.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null text is scored as an empty string."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).remove_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ID in each near-duplicate cluster. Documents with no words are kept."""
    return JaccardJoin().deduplicate(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. No rows are dropped; null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights 1, 2, 3, ... Documents with no words are dropped."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences that each reflect the source mix. Every copy of a document is packed."""
    return build_segment_manifest(
        pack_documents(docs, Vocabulary.load(TOKENIZER), END_ID, CONTEXT_TOKENS), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)


def main() -> None:
    """Run the pipeline and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
