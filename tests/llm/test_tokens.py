import os
import string
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starfit.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "'",
        "...",
        "?!",
        ",",
        "2024",
        "the",
        "The",
    ),
    *(
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        " ",
        "́",
        "\x00",
        "İ",
        "ΟΔΟΣ",
        "Å",
        "ß",
        "ǅ",
        "Ёж",
        "😀",
    ),
]
EUROPEAN_CHARS = st.characters(max_codepoint=0x520)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=4)
    | st.text(EUROPEAN_CHARS, max_size=4)
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder(Vocabulary.load(name))
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS.map("".join), min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))

    assert_matches_reference()


def test_letters_punctuation_and_single_token_words_match_reference(
    vocabulary, library_ids
):
    letter_text = " ".join(
        f"{letter} x{letter}{letter}." for letter in map(chr, vocabulary.letters)
    )
    printable_text = " ".join(
        f"word{a}{b}" for a in string.printable for b in string.printable
    )
    text = f"{letter_text} {printable_text} {' '.join(vocabulary.whole)}"
    assert Encoder(vocabulary).encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_bpe_runs_only_for_multi_token_words_and_is_cached(vocabulary):
    encoder = Encoder(vocabulary)
    tokenize_spy = Mock(wraps=encoder.tokenizer.model.tokenize)
    encoder.tokenizer = Mock(model=Mock(tokenize=tokenize_spy))
    encoder.count(pa.array(["The house, the zrkqvw house.", "Zrkqvw!"]))
    encoder.count(pa.array(["zrkqvw again"]))
    assert [call.args[0] for call in tokenize_spy.call_args_list if call.args[0]] == [
        "zrkqvw"
    ]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    token_to_id = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.load("tiny.json", str(tmp_path))
    assert set(token_to_id) - set(vocabulary.whole) == {"abc"}
    assert Encoder(vocabulary).count(pa.array(["abc ab"])).tolist() == [3]


def test_count_tokens_handles_edge_case_rows_and_long_documents(
    spark, vocabulary, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(60_000, 1)),
        (2, "x" * 50_000),
        (3, "a<|endoftext|>b it's 42"),
    ]
    result = count_tokens(with_conflicting_columns(documents(spark, rows)), vocabulary)
    expected = [(row[0], len(library_ids(row[1])), "mine") for row in rows]
    assert_same_rows(
        collect_tuples(result.select("doc_id", "n_tokens", "size")), expected
    )


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark, vocabulary):
    assert "Exchange" not in get_executed_plan(
        count_tokens(spark.range(3).selectExpr("string(id) AS text"), vocabulary)
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
