import random
from collections import defaultdict

import numpy as np

from starfit.llm.substrings import chunk_documents, gear_hashes, deduplicate_substrings
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns


def chunk_texts(spark, texts, n_partitions=3):
    chunks_by_doc = defaultdict(list)
    for chunk in (
        chunk_documents(documents(spark, enumerate(texts), n_partitions))
        .orderBy("start")
        .collect()
    ):
        chunks_by_doc[chunk.owner].append(texts[chunk.owner][chunk.start : chunk.end])
    return [chunks_by_doc[doc_id] for doc_id in range(len(texts))]


def random_unspaced_text(n_chars, seed):
    return "".join(
        map(
            chr,
            random.Random(seed).choices([*range(0x4E00, 0x5000), 0x1F600], k=n_chars),
        )
    )


def test_vectorized_gear_hashes_match_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 500, np.uint8)
    gear_table = [
        int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
    ]
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(((rolling_hashes[-1] << 1) + gear_table[byte]) % 2**16)
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunks_cover_each_text_and_are_stable_under_insertions(spark):
    text = prose(3000, 1)
    texts = [
        text,
        f"new start {text[:9000]}INSERTED{text[9000:]}",
        random_unspaced_text(2000, 1),
        "a" * 5000,
        "ab " * 999,
        "",
        "é",
    ]
    chunks_by_doc = chunk_texts(spark, texts)
    assert ["".join(chunks) for chunks in chunks_by_doc] == texts
    assert chunks_by_doc == chunk_texts(spark, texts[::-1], 1)[::-1]
    assert (
        len(chunks_by_doc[0]) > 300
        and len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 6
    )
    assert len(chunks_by_doc[2]) > 100
    assert all(
        len(set(chunks)) < 6 < len(chunks) < len(text) / 20
        for chunks, text in zip(chunks_by_doc[3:5], texts[3:5])
    )


def test_removes_later_duplicate_passages_and_preserves_clean_texts(spark):
    passages = [prose(51, seed) for seed in range(300)] + [random_unspaced_text(300, 1)]
    first_texts, later_texts = (
        [
            f"{prose(n % 40, seed + n)} {passage} {prose(30, 2 * seed + n)}"
            for n, passage in enumerate(passages)
        ]
        for seed in (1000, 3000)
    )
    clean_texts = [
        f"{prose(100, 9000 + n)} a short phrase that many texts share"
        for n in range(100)
    ]
    texts = first_texts + later_texts + clean_texts
    rows = (
        deduplicate_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.text == text and row.repeated_chars >= 120
        for row, text in zip(rows, first_texts)
    )
    assert all(
        row.text == text and row.repeated_chars == 0
        for row, text in zip(rows[-100:], clean_texts)
    )
    for row, text, passage in zip(rows[len(first_texts) :], later_texts, passages):
        ((start, end),) = row.removed_spans
        assert (
            row.text == text[:start] + text[end:] and row.removed_chars == end - start
        )
        assert text[start:end].strip() in passage


def test_removes_duplicate_passages_of_many_short_words(spark):
    rng = random.Random(1)
    passages = [
        " ".join("".join(rng.choices("0123456789é", k=width)) for _ in range(51))
        for width in [1, 2, 3, 4] * 50
    ]
    first_texts, later_texts = (
        [
            f"{prose(30, seed + n)}{marker} {passage} {marker}{prose(30, 2 * seed + n)}"
            for n, passage in enumerate(passages)
        ]
        for seed, marker in ((1000, "<"), (3000, ">"))
    )
    repeated, too_short = (" ".join(rng.choices("0123456789", k=n)) for n in (51, 50))
    texts = [
        *first_texts,
        *later_texts,
        f"{repeated} and {repeated}",
        too_short,
        too_short,
    ]
    rows = (
        deduplicate_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.removed_chars > 0 for row in rows[200:400]) == 200
    assert all(
        row.text == text and row.repeated_chars > 0
        for row, text in zip(rows, first_texts)
    )
    for row, text, passage in zip(rows[200:], later_texts, passages):
        ((start, end),) = row.removed_spans
        assert (
            row.text == text[:start] + text[end:] and row.removed_chars == end - start
        )
        assert text[start:end].strip() in passage and end - start >= min(
            len(passage), 120
        )
    assert [row.text for row in rows[400:]] == [
        f"{repeated} and ",
        too_short,
        too_short,
    ]


def test_deduplication_matches_sequential_chunk_scan(spark):
    rng = random.Random(0)
    passages = [prose(n, n) for n in range(10, 120, 10)]
    texts = [
        " 😀 ".join(rng.choices([*passages, prose(40, 500 + n)], k=5))
        for n in range(80)
    ] + [prose(30_000, 1)] * 2
    seen, expected = set(), []
    for chunks in chunk_texts(spark, texts):
        output_parts, duplicate_run = [], ""
        for chunk in [*chunks, None]:
            if chunk is not None and chunk in seen:
                duplicate_run += chunk
            else:
                output_parts += [
                    duplicate_run if len(duplicate_run) < 120 else "",
                    chunk or "",
                ]
                duplicate_run = ""
            seen.add(chunk)
        expected.append("".join(output_parts))
    deduplicated = deduplicate_substrings(documents(spark, enumerate(texts)))
    assert_same_rows(
        collect_tuples(deduplicated.select("doc_id", "text")), enumerate(expected)
    )
    assert expected[-1] == ""


def test_handles_edge_case_rows_and_empty_input(spark):
    text = prose(100, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, text),
        (1, text),
        (None, text),
        *((n, text) for n in range(2, 300)),
    ]
    deduplicated = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        (row[0], "" if row[1] == text and row[0] != 1 else row[1], "mine")
        for row in rows
    ]
    assert_same_rows(
        collect_tuples(deduplicated.select("doc_id", "text", "owner")), expected
    )
    assert deduplicated.columns.count("removed_chars") == 1
    assert deduplicate_substrings(documents(spark, [])).collect() == []
