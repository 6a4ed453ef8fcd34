"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture of toxic (positive) and clean (negative) text. Given the toxic fraction, the *class
prior*, the negative risk can be estimated without negative examples: it is the risk on the mixture minus the
contribution of the positives. A flexible model can drive that estimate below zero by overfitting the confirmed
positives, so it is clamped at zero.

The model is a logistic regression over sliding windows; a text's score is the maximum over its windows. Features
indicate whether a word or word prefix occurs at least once or at least twice in a window, and their weights are
non-negative. Sampling, feature selection and scoring run in Spark; only the selected features of the sampled texts
are collected to the driver for training.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, struct, when

from starfit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_group_starts,
    flatten_list_array,
    hash_strings,
    lengths_to_parent_indices,
    split_words,
    slice_batches_by_bytes,
)
from starfit.llm.columns import document_id, text_key, text_or_empty
from starfit.llm.tables import get_consistent_labels, join_totals, stored
from starfit.sources.scratch import checkpoint_with_metrics, scratch_scope

TOXICITY_THRESHOLD = 0.7
_SLICE_BYTES = 2 << 20

# Sliding window stride, in words. Each window is two strides long.
_STRIDE = 100
_LEVELS = 2
_PREFIX_LENGTHS = (4, 5, 6, 7)

# Feature selection thresholds: a term's G-statistic, and the toxic fraction of its texts as implied by the prior.
_MIN_EVIDENCE = 8.0
_MIN_PURITY = 0.3

# L1 and L2 regularization strengths, as multiples of one positive example's loss.
_LINEAR_PENALTY, _SQUARE_PENALTY = 0.1, 0.05
_STEPS, _STEP_SIZE = 200, 0.2


class WindowFeatures(NamedTuple):
    """Sparse (`window`, `term`) index pairs. `text` maps each window to its text; every text has at least one."""

    text: np.ndarray
    window: np.ndarray
    term: np.ndarray

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum the weights per window and return each text's maximum, plus a mask of the windows that attain it."""
        window_sums = np.bincount(self.window, weights[self.term], len(self.text))
        max_sums = np.maximum.reduceat(
            window_sums, np.flatnonzero(mark_group_starts(self.text))
        )
        return max_sums, window_sums == max_sums[self.text]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted hashes of the selected `terms`, their `weights`, and the `bias` in log-odds."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column in [0, 1], computed from each row's full text alone, in one pass without a shuffle.

        A null or empty text gets the model's lowest score.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches_by_bytes(
                [pa.record_batch([texts], ["text"])], _SLICE_BYTES
            )
            margins = [
                _match_selected_terms(batch["text"], self.terms).worst(self.weights)[0]
                for batch in batches
            ]
            return pa.array(_sigmoid(np.concatenate(margins) + self.bias))

        return docs.withColumn("score", toxicity(text_or_empty()))

    def remove_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = 5000,
    max_unlabelled: int = 20_000,
    max_terms: int = 1024,
    max_windows: int = 16,
) -> ToxicityModel:
    """Train a classifier with documents whose `toxic` label is 1 as positives and all documents as unlabelled.

    Labels of 0 are only used to estimate `prior` when it is not given, which assumes that the labelled documents
    are representative. Training uses at most `max_confirmed` positive and `max_unlabelled` unlabelled texts, sampled
    by hash, at most `max_terms` terms, and the `max_windows` windows of each text that contain the most selected
    terms. Scoring uses every window.

    Texts are deduplicated. Null and conflicting labels are ignored, and a row without an id can only be
    unlabelled. If there are no positives, the model scores everything 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1.")
    with scratch_scope(docs.sparkSession):
        doc_keys = stored(docs.select(document_id(), text_key()))
        labels_by_text = join_totals(
            doc_keys, get_consistent_labels(labels, "toxic"), "doc_id"
        ).groupBy("text_key")
        text_labels, counts = checkpoint_with_metrics(
            labels_by_text.agg(F.max("label").alias("toxic")),
            columnar=True,
            n="count(*)",
            n_toxic="count_if(toxic)",
        )
        if not counts["n_toxic"]:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)

        prior = prior or (counts["n_toxic"] + 0.5) / (counts["n"] + 1)
        confirmed = (
            text_labels.filter("toxic")
            .orderBy("text_key")
            .limit(max_confirmed)
            .selectExpr("text_key", "true")
        )
        unlabelled = (
            doc_keys.selectExpr("text_key", "false")
            .distinct()
            .orderBy("text_key")
            .limit(max_unlabelled)
        )
        roles_by_text = (
            confirmed.union(unlabelled).toDF("text_key", "role").groupBy("text_key")
        )
        sampled_keys = roles_by_text.agg(
            F.max("role").alias("confirmed"), (~F.min("role")).alias("unlabelled")
        )
        texts = docs.select(text_key(), text_or_empty().alias("text")).join(
            broadcast(sampled_keys), "text_key"
        )
        sample = stored(texts.dropDuplicates(["text_key"]))

        terms = _select_discriminative_terms(sample, prior, max_terms)
        features_df = sample.mapInArrow(
            lambda batches: _featurize_windows(batches, terms, max_windows),
            "text_key BIGINT, confirmed BOOLEAN, unlabelled BOOLEAN, terms ARRAY<INT>",
        )
        features = features_df.toArrow().sort_by("text_key")

    term_idx, offsets = flatten_list_array(features["terms"])
    is_text_start = mark_group_starts(features["text_key"].to_numpy())
    windows = WindowFeatures(
        np.cumsum(is_text_start) - 1,
        lengths_to_parent_indices(np.diff(offsets)),
        term_idx,
    )
    is_confirmed, is_unlabelled = (
        features[role].to_numpy()[is_text_start] for role in ("confirmed", "unlabelled")
    )
    return ToxicityModel(
        terms,
        *minimise_pu_risk(windows, len(terms), is_confirmed, is_unlabelled, prior),
    )


def minimise_pu_risk(
    windows: WindowFeatures,
    n_terms: int,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. The weights minimise the nnPU risk, with logistic loss and light regularization:

        prior * positive loss on confirmed + max(0, negative loss on unlabelled - prior * negative loss on confirmed)

    The bias is a single parameter and cannot memorise examples, so it is fitted on the risk without the `max`. This
    calibrates the mean score of the unlabelled texts to the prior.
    """
    pos_weights = prior * is_confirmed / is_confirmed.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    parameters = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_terms + 1))
    for step in range(_STEPS):
        max_sums, is_max_window = windows.worst(parameters)
        margins = max_sums + parameters[-1]
        scores = _sigmoid(margins)
        pos_grads = pos_weights * (scores - 1)
        neg_grads = neg_weights * scores
        neg_risk = neg_weights @ np.logaddexp(0, margins)
        text_grads = pos_grads + neg_grads if neg_risk > 0 else pos_grads
        window_grads = (
            is_max_window
            * (text_grads / np.bincount(windows.text, is_max_window))[windows.text]
        )
        term_grads = np.bincount(windows.term, window_grads[windows.window], n_terms)
        penalty_grads = pos_weights.max() * (
            _LINEAR_PENALTY + _SQUARE_PENALTY * parameters[:-1]
        )
        gradient = np.append(
            term_grads + penalty_grads, pos_grads.sum() + neg_grads.sum()
        )
        # Adam update, with the learning rate decaying linearly to zero.
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms most significantly overrepresented in confirmed texts, by G-test."""
    n, n_confirmed, n_unlabelled = sample.selectExpr(
        "count(*)", "count_if(confirmed)", "count_if(unlabelled)"
    ).first()
    doc_freqs = sample.mapInArrow(
        _count_document_frequencies,
        "term BIGINT, total DOUBLE, confirmed DOUBLE, unlabelled DOUBLE",
    )
    total, confirmed, unlabelled = map(col, doc_freqs.columns[1:])
    observed_and_expected = (
        (confirmed, total * n_confirmed / n),
        (total - confirmed, total * (n - n_confirmed) / n),
        (n_confirmed - confirmed, (n - total) * n_confirmed / n),
        (n - total - n_confirmed + confirmed, (n - total) * (n - n_confirmed) / n),
    )
    g_statistic = sum(
        when(obs > 0, 2 * obs * log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    top_terms = (
        doc_freqs.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in doc_freqs.columns[1:]))
        .filter(
            prior * confirmed / n_confirmed
            >= max(_MIN_PURITY, prior) * unlabelled / n_unlabelled
        )
        .filter(g_statistic >= _MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _extract_terms(
    texts: pa.Array, vocab: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, WindowFeatures]]:
    """Yield term hashes and their window occurrences for each word form (whole word or prefix) and count level.

    If `vocab` is given, word forms that match none of its term hashes are skipped.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    word_to_text = lengths_to_parent_indices(n_words)
    n_windows = np.maximum((n_words - 1) // _STRIDE, 1)
    tokens = pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation)
    for seed, form in enumerate(
        [tokens, *(pc.utf8_slice_codeunits(tokens, 0, n) for n in _PREFIX_LENGTHS)]
    ):
        encoded = form.dictionary_encode()
        hashes = hash_strings(encoded.dictionary, seed).view(np.int64) // _LEVELS
        codes = encoded.indices.to_numpy()[words.index]
        word_idx = (
            np.arange(len(codes))
            if vocab is None
            else np.flatnonzero(_is_in(hashes, vocab // _LEVELS)[codes])
        )

        # Each word belongs to the window starting at its stride and to the previous window, where these exist.
        text_idx = word_to_text[word_idx]
        stride = (word_idx - words.bounds[text_idx]) // _STRIDE
        keys = (lengths_to_offsets(n_windows)[text_idx] + stride) * len(hashes) + codes[
            word_idx
        ]
        unique_keys, counts = np.unique_counts(
            np.append(
                keys[stride < n_windows[text_idx]], keys[stride > 0] - len(hashes)
            )
        )
        for level in range(_LEVELS):
            window_idx, term_idx = np.divmod(unique_keys[counts > level], len(hashes))
            yield hashes * _LEVELS + level, WindowFeatures(
                lengths_to_parent_indices(n_windows), window_idx, term_idx
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies, weighting each text by the fraction of its windows containing the term."""
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
        role_masks = {
            role: batch[role].to_numpy(zero_copy_only=False)
            for role in ("confirmed", "unlabelled")
        }
        for hashes, features in _extract_terms(batch["text"]):
            # Round weights down to multiples of 2**-20 so that floating-point sums are exact in any order.
            weights, text_idx = (
                2**20 // np.bincount(features.text) / 2**20,
                features.text[features.window],
            )
            doc_freqs = {
                role: np.bincount(
                    features.term, (weights * mask)[text_idx], len(hashes)
                ).astype(float)
                for role, mask in {"total": True, **role_masks}.items()
            }
            yield pa.record_batch({"term": hashes, **doc_freqs}).filter(
                doc_freqs["total"] > 0
            )


def _match_selected_terms(texts: pa.Array, terms: np.ndarray) -> WindowFeatures:
    """Return the occurrences of `terms` in each window. `terms` must be sorted."""
    extracted = list(_extract_terms(texts, terms))
    window_idx, hashes = map(
        np.concatenate,
        zip(
            *(
                (features.window, hashes[features.term])
                for hashes, features in extracted
            )
        ),
    )
    matched = np.flatnonzero(_is_in(hashes, terms))
    order = matched[np.lexsort([hashes[matched], window_idx[matched]])]
    return WindowFeatures(
        extracted[0][1].text, window_idx[order], np.searchsorted(terms, hashes[order])
    )


def _featurize_windows(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray, max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window, keeping up to `max_windows` windows per text with the most matched terms."""
    for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
        features = _match_selected_terms(batch["text"], terms)
        n_terms = np.bincount(features.window, minlength=len(features.text))
        order = np.lexsort([-n_terms, features.text])
        rank = np.arange(len(features.text)) - np.searchsorted(
            features.text, features.text
        )
        top_windows = order[(rank == 0) | (rank < max_windows) & (n_terms[order] > 0)]
        term_lists = to_list_array(
            features.term.astype(np.int32), lengths_to_offsets(n_terms)
        ).take(top_windows)
        yield batch.select(["text_key", "confirmed", "unlabelled"]).take(
            features.text[top_windows]
        ).append_column("terms", term_lists)


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
