"""Tests for the built-in queries and the pipeline on sample, edge-case and empty corpora."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from starfit.llm import queries, queries_sql
from starfit.llm.credentials import find_secrets
from starfit.llm.tables import read_table, stored
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

# The token is a dummy value, not a real credential.
ROW_WITH_SECRET = (1, f"é token={'ab' * 12} user=x", "en", "web", None)


def write_corpus(spark, data_dir, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(row[0], 1, 0) for row in rows]
    literal_table(spark, labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [("jaccard_groups", "documents"), ("embedding_groups", "embeddings")],
)
def test_query_matches_reference_sql(spark, small_dir, name, table):
    connection = duckdb.connect().execute(
        f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
    )
    expected = connection.sql(getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, small_dir)
    assert result.columns == expected.columns
    assert_same_rows(collect_tuples(result), expected.fetchall())


def test_toxicity_and_quality_predictions_match_labels(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    flag_rates = dict(collect_tuples(held_out.groupBy("toxic").avg("predicted")))
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
    quality_results = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        collect_tuples(
            quality_results.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_query_digests_match_operator_results(spark, tmp_path, library_ids):
    data_dir = write_corpus(spark, tmp_path, [ROW_WITH_SECRET, (2, None)])
    text = ROW_WITH_SECRET[1]

    def run_query(query):
        return sorted(collect_tuples(query(spark, data_dir)))

    strong_spans = "assign:2:32,hex:8:32"
    assert run_query(queries.secret_spans) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            f"{strong_spans},user:33:39",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    ids = library_ids(text)
    assert run_query(queries.token_counts) == [
        (1, 40, len(ids), False),
        (2, 0, 0, False),
    ]
    assert [row[:4] for row in run_query(queries.packed_pieces) if row[0] == 1] == [
        (1, 0, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
    ]
    slots = run_query(queries.shard_slots)
    assert [row[:4] for row in slots] == [
        (1, 41, zlib.crc32(text.encode()), "key"),
        (2, 1, 0, "key"),
    ]
    assert all(row[6] in (row[4], 8) for row in slots)
    assert [row[:5] for row in run_query(queries.source_mix)] == [
        (1, 3, 3, 3.0, 3),
        (2, 0, 3, 3.0, 0),
    ]
    assert run_query(queries.deduplicated_texts) == [
        (1, 0, 0, "", text),
        (2, 0, 0, "", None),
    ]


def test_each_pipeline_stage_transforms_its_input(spark, small_dir, library_ids):
    tables = [read_table(spark, small_dir.replace("sf0.001", "sf0.01"), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(
            stored(stage(spark, tables[-1], small_dir.replace("sf0.001", "sf0.01")))
        )
    raw, non_toxic, deduplicated, redacted, mixed, pieces = tables
    assert all(table.dtypes == raw.dtypes for table in tables[:-1])
    assert (
        raw.count()
        > non_toxic.count()
        > deduplicated.count()
        == redacted.count()
        > 0.7 * raw.count()
    )
    assert deduplicated.select("text").distinct().count() == deduplicated.count()
    assert not find_secrets(deduplicated).filter("size(spans) > 0").isEmpty()
    assert find_secrets(mixed).filter("size(spans) > 0").isEmpty()
    assert (
        mixed.subtract(redacted).isEmpty()
        and mixed.filter("n_chars != length(text)").isEmpty()
    )
    token_counts = sum(
        (
            Counter({row.doc_id: len(library_ids(row.text)) + 1})
            for row in mixed.collect()
        ),
        Counter(),
    )
    assert dict(collect_tuples(pieces.groupBy("doc_id").sum("length"))) == token_counts


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        (row[0], row[1], row[2], None)
        for row in [*EDGE_CASE_ROWS, ROW_WITH_SECRET, (2, prose(30_000, 1), "en")]
    ]
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path / "odd", rows)
    ).filter("start = 0")
    assert_same_rows(
        collect_tuples(packed.select("doc_id")),
        [row[:1] for row in set(rows) if (row[1] or "").strip()],
    )
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path / "empty", [])).count()
        == 0
    )
