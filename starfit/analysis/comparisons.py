"""Measure how each effect and the fitting order change model error. Each comparison uses a single shared fit."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame

from starfit.models.evaluation import compare
from starfit.models.recipes import DEFAULT_PENALTY, FOUR_TERMS, build_sequential_recipe


def compare_nested_models(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Evaluate models with zero to four effects on the same rows, so dropped rows cannot bias the comparison."""
    candidates = [
        ({"n_effects": n}, build_sequential_recipe(FOUR_TERMS[:n], penalty))
        for n in range(len(FOUR_TERMS) + 1)
    ]
    results = compare(train, test, candidates, movies, common_rows=True, with_mae=True)
    return results.select("n_effects", "n_scored", "rmse", "mae")


def run_ablation(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Evaluate the four-effect model and refits that each omit one effect, all on the same rows."""
    candidates = [
        (
            {"left_out": omitted_term},
            build_sequential_recipe(
                [term for term in FOUR_TERMS if term != omitted_term], penalty
            ),
        )
        for omitted_term in ("none", *FOUR_TERMS)
    ]
    return compare(train, test, candidates, movies, common_rows=True).select(
        "left_out", "n_scored", "rmse"
    )


def compare_fitting_orders(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Evaluate all 24 fitting orders of the four effects."""
    candidates = [
        ({"effect_order": ">".join(order)}, build_sequential_recipe(order, penalty))
        for order in permutations(FOUR_TERMS)
    ]
    return compare(train, test, candidates, movies).select(
        "effect_order", "n_scored", "rmse"
    )
