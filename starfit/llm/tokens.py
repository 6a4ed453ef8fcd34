"""Token counts and ids of a BPE tokenizer, with a shortcut for pre-tokens that are whole tokens.

Being in the vocabulary does not make a string encode as one token: the merges may take another way. So every
vocabulary string is encoded once beforehand, and those that come out whole are listed. On the corpus, a listed
pre-token counts as one token straight away. Only the others are merged, and a task remembers the outcomes.

Results equal the library's `encode(text, add_special_tokens=False)` without truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from starfit.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_batches_by_bytes,
)
from starfit.llm.columns import text_or_empty

SLICE_BYTES = 6 << 20
_MAX_CACHE_ENTRIES = 500_000

# A tokenizer with these steps drops white space and looks no further than a word, so words can be encoded alone.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For such a tokenizer, a plain word is two pre-tokens: Latin, Greek or Cyrillic letters, then any of these marks.
_LETTER_RANGE = range(0x41, 0x500)
_PUNCTUATION = string.punctuation.replace("<", "")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and what was proved about it. Its size depends on the tokenizer file alone.

    `whole` gives the id of each pre-token that encodes as one token. `letters` gives the pre-tokenized form of
    each letter of plain words, and is empty unless the tokenizer treats words alone.
    """

    definition: str
    size: int
    whole: dict[str, int]
    letters: dict[int, str]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read and prove a `tokenizers` BPE file. `folder` defaults to the environment's TOKENIZER_DIR."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        steps = json.loads(definition)
        if steps["model"]["type"] != "BPE" or steps["model"]["dropout"]:
            raise ValueError(f"{name} is not a BPE tokenizer without dropout.")

        model = tokenizer.model
        suffix = steps["model"]["end_of_word_suffix"] or ""
        strings = {entry.removesuffix(suffix) for entry in steps["model"]["vocab"]}
        whole = {
            entry: tokens[0].id
            for entry in strings
            if len(tokens := model.tokenize(entry)) == 1
        }
        wordwise = (
            (steps["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (steps["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+>", added["content"])
                for added in steps["added_tokens"]
            )
        )
        size = max(tokenizer.get_vocab().values()) + 1
        return cls(
            definition, size, whole, _build_letter_map(tokenizer) if wordwise else {}
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens` to every row, in one pass without a shuffle. A null or empty text has none."""
    shipped = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(**shipped.value))
        for texts in batches:
            parts = slice_batches_by_bytes(
                [pa.record_batch([texts], ["text"])], SLICE_BYTES
            )
            yield pa.array(
                np.concatenate([encoder.count(part["text"]) for part in parts])
            )

    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))


class Encoder:
    """Encodes slices of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        # The pre-tokens that need no merging, with their ids end to end: the whole ones, then those merged before.
        self.known = pa.array(list(vocabulary.whole), pa.string())
        self.ids = np.array(list(vocabulary.whole.values()), np.int32)
        self.lengths = np.ones(len(self.known), np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text."""
        units = self._units(texts)
        lengths = self._encode_units(units.distinct)[2]
        return np.diff(lengths_to_offsets(lengths[units.index])[units.bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's ids."""
        units = self._units(texts)
        ids, starts, lengths = self._encode_units(units.distinct)
        lengths = lengths[units.index]
        return (
            ids[concat_ranges(starts[units.index], lengths)],
            lengths_to_offsets(lengths)[units.bounds],
        )

    def _units(self, texts: pa.Array) -> TokenizedTexts:
        """The smallest pieces known to encode alone: words, or else whole texts."""
        if self.vocabulary.letters:
            return split_words(texts)
        return TokenizedTexts(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def _encode_units(
        self, units: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where each unit's ids start in it and how many they are."""
        plain = np.zeros(len(units), bool)
        if self.vocabulary.letters:
            pattern = f"^[{''.join(map(chr, self.vocabulary.letters))}]+[{re.escape(_PUNCTUATION)}]*$"
            plain = pc.match_substring_regex(units, pattern).to_numpy(
                zero_copy_only=False
            )
        plain_ids, plain_bounds = self._encode_plain(units.filter(plain))
        other_ids, other_bounds = self._encode_any(units.filter(~plain).to_pylist())
        starts, lengths = np.empty((2, len(units)), np.int64)
        starts[plain], lengths[plain] = plain_bounds[:-1], np.diff(plain_bounds)
        starts[~plain], lengths[~plain] = other_bounds[:-1] + len(plain_ids), np.diff(
            other_bounds
        )
        return np.concatenate([plain_ids, other_ids]), starts, lengths

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stems = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        marks = pc.utf8_ltrim(words, "".join(map(chr, self.vocabulary.letters)))
        coded = pa.concat_arrays([stems, marks]).dictionary_encode()
        foreign = pc.invert(pc.string_is_ascii(coded.dictionary))
        rewritten = (
            " ".join(coded.dictionary.filter(foreign).to_pylist())
            .translate(self.vocabulary.letters)
            .split()
        )
        pre_tokens = pc.replace_with_mask(
            coded.dictionary.cast(pa.string()),
            foreign,
            pa.array(rewritten, pa.string()),
        )
        ids, bounds = self._encode_pre_tokens(
            pre_tokens, coded.indices.to_numpy().reshape(2, len(words)).T.ravel()
        )
        return ids, bounds[::2]

    def _encode_any(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Have the library pre-tokenize. A unit that may hold an added token is left to it altogether."""
        numbers: dict[str, int] = {}
        index = []
        counts = np.zeros(len(units), np.int64)
        special = {}
        for row, unit in enumerate(units):
            normal = _normalize(self.tokenizer, unit)
            if any(
                added.content in unit or (added.normalized and added.content in normal)
                for added in self.added
            ):
                special[row] = self.tokenizer.encode(unit, add_special_tokens=False).ids
            else:
                found = _pre_tokenize(self.tokenizer, normal)
                index += [
                    numbers.setdefault(pre_token, len(numbers)) for pre_token in found
                ]
                counts[row] = len(found)
        ids, bounds = self._encode_pre_tokens(
            pa.array(list(numbers), pa.string()), np.array(index, np.int64)
        )
        bounds = bounds[lengths_to_offsets(counts)]
        extra = np.zeros(len(units), np.int64)
        extra[list(special)] = list(map(len, special.values()))
        ids = np.insert(
            ids,
            np.repeat(bounds[:-1], extra),
            list(chain.from_iterable(special.values())),
        )
        return ids, bounds + lengths_to_offsets(extra)

    def _encode_pre_tokens(
        self, distinct: pa.Array, index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and bounds of the pre-tokens `distinct[index]`: looked up if known, merged if not."""
        entries = pc.index_in(distinct, self.known).fill_null(-1).to_numpy().copy()
        rest = distinct.filter(entries < 0)
        merge = self.tokenizer.model.tokenize
        merged = []
        n_merged = []
        for pre_token in rest.to_numpy(zero_copy_only=False):
            tokens = merge(pre_token)
            merged += [token.id for token in tokens]
            n_merged.append(len(tokens))
        entries[entries < 0] = len(self.known) + np.arange(len(rest))
        ids = np.concatenate([self.ids, np.array(merged, np.int32)])
        lengths = np.concatenate([self.lengths, np.array(n_merged, np.int64)])
        if len(self.known) < len(self.vocabulary.whole) + _MAX_CACHE_ENTRIES:
            self.known, self.ids, self.lengths = (
                pa.concat_arrays([self.known, rest]),
                ids,
                lengths,
            )
        wanted = entries[index]
        return ids[
            concat_ranges(lengths_to_offsets(lengths)[wanted], lengths[wanted])
        ], lengths_to_offsets(lengths[wanted])


def _normalize(tokenizer: Tokenizer, text: str) -> str:
    normalizer = tokenizer.normalizer
    return text if normalizer is None else normalizer.normalize_str(text)


def _pre_tokenize(tokenizer: Tokenizer, normalized: str) -> list[str]:
    splitter = tokenizer.pre_tokenizer
    return (
        [normalized]
        if splitter is None
        else [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """The letters that the tokenizer keeps within a run of letters and rewrites one by one."""
    letters = {}
    for letter in filter(str.isalpha, map(chr, _LETTER_RANGE)):
        alone, inside = (
            _pre_tokenize(tokenizer, _normalize(tokenizer, text))
            for text in (letter, f"a{letter}a")
        )
        if unicodedata.is_normalized("NFC", letter) and inside == [f"a{alone[0]}a"]:
            letters[ord(letter)] = alone[0]
    return letters
