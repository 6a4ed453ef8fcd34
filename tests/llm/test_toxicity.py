import random

import numpy as np
import pytest

from starfit.llm.toxicity import (
    TOXICITY_THRESHOLD,
    WindowFeatures,
    fit_toxicity,
    minimise_pu_risk,
)
from starfit.sources.scratch import literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

# Synthetic words used as placeholders for insults.
INSULTS = ["zorblax", "quxwit", "jexxor", "wyxcoy"]


def insulting(n_words, seed):
    return f"{prose(n_words, seed)} {' '.join(random.Random(seed).choices(INSULTS, k=2 + n_words // 50))}!"


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id BIGINT, toxic INT")


ROWS = [(n, (prose if n % 10 else insulting)(20 + n % 300, n)) for n in range(1500)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 10 == 0)) for n in range(500)),
        (None, 1),
        (1, None),
        (2, 1),
        (10, 1),
        (9001, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)),
        make_labels_df(spark, labels),
    )


def test_trains_from_positive_labels_and_class_prior_only(spark):
    docs = documents(spark, ROWS)
    positive_labels = make_labels_df(spark, [(n, 1) for n in range(0, 500, 10)])
    scored = fit_toxicity(docs, positive_labels, prior=0.1, max_unlabelled=1000).score(
        docs.filter("doc_id >= 500")
    )
    flagged_ids = {
        row.doc_id for row in scored.collect() if row.score >= TOXICITY_THRESHOLD
    }
    assert flagged_ids <= set(range(500, 1500, 10)) and len(flagged_ids) >= 95


def test_score_uses_full_text_and_ignores_metadata(spark, model):
    rows = [
        (1, prose(60_000, 1)),
        (2, insulting(60_000, 1)),
        (3, "ZORBLAX, Quxwit."),
        (4, "zorblax quxwit", "de", "x"),
    ]
    scores = dict(
        collect_tuples(
            model.score(
                with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
            ).select("doc_id", "score")
        )
    )
    assert (
        scores[1] < 0.1
        and scores[2] > 0.9
        and TOXICITY_THRESHOLD < scores[3] == scores[4] <= 1
    )
    assert 0 < scores[9001] == scores[9002] == min(scores.values())


def test_detects_toxic_passage_at_any_position(spark, model):
    words = prose(5050, 1).split()
    rows = [
        (offset, " ".join([*words[:offset], *INSULTS[:2], *words[offset:]]))
        for offset in (0, 99, 199, 2500, 4999, 5050)
    ]
    assert model.remove_toxic(documents(spark, rows)).count() == 0


def test_only_toxic_rows_are_removed(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, insulting(200, 1)), *EDGE_CASE_ROWS])
    )
    assert_same_rows(
        collect_tuples(model.remove_toxic(docs)),
        collect_tuples(docs.filter("doc_id IS DISTINCT FROM 1")),
    )


def test_model_is_independent_of_row_order_and_partitioning(spark):
    labels = make_labels_df(spark, [(n, int(n % 10 == 0)) for n in range(500)])
    a, b = (
        fit_toxicity(documents(spark, rows, n), labels)
        for rows, n in ((ROWS, 1), (ROWS[::-1], 5))
    )
    assert (a.terms.tolist(), a.weights.tolist(), a.bias) == (
        b.terms.tolist(),
        b.weights.tolist(),
        b.bias,
    )


def test_overfitting_cannot_push_negative_class_risk_far_below_zero():
    is_positive = np.arange(400) < 40
    features = WindowFeatures(
        np.arange(400), np.repeat(np.arange(40), 10), np.arange(400)
    )
    weights, bias = minimise_pu_risk(
        features, 400, is_positive, ~is_positive, prior=0.2
    )
    losses = np.logaddexp(0, features.worst(weights)[0] + bias)
    assert (
        losses[~is_positive].mean() - 0.2 * losses[is_positive].mean() > -0.3
        and weights.max() < 1
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "no toxic rows"])
def test_scores_are_zero_without_positive_labels(spark, rows):
    docs = documents(spark, rows)
    scores = (
        fit_toxicity(docs, make_labels_df(spark, [(9004, 0)])).score(docs).collect()
    )
    assert [row.score for row in scores] == [0] * len(rows)


def test_model_trained_on_blank_texts_removes_no_rows(spark):
    docs = documents(spark, [(1, None), (2, " "), (3, "\n")])
    assert (
        fit_toxicity(docs, make_labels_df(spark, [(1, 1), (2, 0), (3, 0)]))
        .remove_toxic(docs)
        .count()
        == 3
    )
