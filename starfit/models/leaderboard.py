"""The standard benchmark: seven models of increasing complexity, four of them with a tuned penalty.

The last model is tuned and evaluated on the same holdout set, so its error is slightly optimistic.
Use `starfit.models.search.tune_and_evaluate_holdout` for an estimate without this leakage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.models.additive import GlobalMean
from starfit.models.evaluation import compare, mark_best
from starfit.models.recipes import (
    FOUR_TERMS,
    MOVIE_USER,
    build_final_recipe,
    penalty_grid,
    build_sequential_recipe,
)
from starfit.models.search import search_movie_user
from starfit.operators.ratings import usable
from starfit.session import run_concurrently

# Model names as recorded in the results ledger, in step order.
MODEL_NAMES = (
    "mu",
    "mu + movie",
    "mu + movie + user",
    "mu + movie_reg + user_reg",
    "mu + movie_reg + user_reg + genre_reg",
    "mu + movie_reg + user_reg + genre_reg + years_reg",
    "final hold out test",
)


@dataclass(frozen=True)
class PenaltySearch:
    """Configuration of the penalty grid search for one step's model."""

    step: int
    terms: tuple[str, ...]
    grid: Sequence[float]
    scored_on: str = "test"


SEARCHES = {
    "movie_user": PenaltySearch(4, MOVIE_USER, penalty_grid(0, 10, 0.1)),
    "genre": PenaltySearch(5, FOUR_TERMS[:3], penalty_grid(0, 10)),
    "year": PenaltySearch(6, FOUR_TERMS, penalty_grid(0, 10)),
    "holdout": PenaltySearch(7, FOUR_TERMS, penalty_grid(0, 10), scored_on="holdout"),
}
DEFAULT_GRIDS = {name: search.grid for name, search in SEARCHES.items()}
_SHARED_FITS = (("movie_user",), ("genre", "year"), ("holdout",))

Grids = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class RatingSets:
    """The train, test and holdout splits, and the training mean that every step uses as mu.

    `movies` is required unless the ratings already have genres and release year columns.
    """

    train: DataFrame
    test: DataFrame
    holdout: DataFrame
    mean: GlobalMean
    movies: DataFrame | None = None

    @property
    def development(self) -> DataFrame:
        """The union of the train and test splits."""
        return self.train.unionByName(self.test)


def baseline_results(train: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate steps 1 to 3: the global mean alone, then with unregularized movie and user effects."""
    candidates = [
        (
            {"step": n + 1, "model": MODEL_NAMES[n], "penalty": 0.0 if n else None},
            build_sequential_recipe(MOVIE_USER[:n], 0),
        )
        for n in range(3)
    ]
    return compare(train, test, candidates).selectExpr(
        "*", "string(NULL) AS penalty_tuned_on"
    )


def group_searches_by_fit(grids: Grids) -> list[Grids]:
    """Group the searches so that each group needs only one fit."""
    if unknown := set(grids) - set(SEARCHES):
        raise ValueError(f"Unknown searches: {', '.join(sorted(unknown))}.")
    groups = (
        {name: [float(p) for p in grids[name]] for name in names if name in grids}
        for names in _SHARED_FITS
    )
    return [group for group in groups if group]


def search_curves(sets: RatingSets, grids: Grids) -> DataFrame:
    """Compute the validation curves (RMSE by penalty) for one group from `group_searches_by_fit`.

    A four-effect model is tuned with the sequential recipe but refitted with `build_final_recipe`. Both recipes are
    evaluated at every grid point, the latter as `refit_rmse`, so that the best penalty needs no extra pass.
    """
    if "movie_user" in grids:
        curve = search_movie_user(sets.train, sets.test, grids["movie_user"], sets.mean)
        n_total = usable(sets.test).count()
        return curve.selectExpr(
            "'movie_user' AS search_name",
            "*",
            "rmse AS refit_rmse",
            f"{n_total}L AS n_total",
        )

    candidates = []
    for name, grid in grids.items():
        for index, penalty in enumerate(grid):
            tuning_recipe = build_sequential_recipe(SEARCHES[name].terms, penalty)
            refit_recipe = (
                build_final_recipe(penalty)
                if SEARCHES[name].terms == FOUR_TERMS
                else tuning_recipe
            )
            labels = {"search_name": name, "grid_index": index, "penalty": penalty}
            candidates += [
                ({**labels, "form": "tuned"}, tuning_recipe),
                ({**labels, "form": "refit"}, refit_recipe),
            ]
    use_holdout = any(SEARCHES[name].scored_on == "holdout" for name in grids)
    train, test = (
        (sets.development, sets.holdout) if use_holdout else (sets.train, sets.test)
    )
    curves = (
        compare(train, test, candidates, sets.movies, sets.mean)
        .groupBy("search_name", "grid_index", "penalty", "n_scored", "n_total")
        .agg(
            expr("max(IF(form = 'tuned', rmse, NULL)) AS rmse"),
            expr("max(IF(form = 'refit', rmse, NULL)) AS refit_rmse"),
        )
    )
    return mark_best(curves, "grid_index", within="search_name")


def tuned_results(curves: DataFrame) -> DataFrame:
    """Return each search's result at its best penalty. Penalty and RMSE are null if no rows were scored."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN struct({search.step} AS step, '{MODEL_NAMES[search.step - 1]}' AS model,"
        f" '{search.scored_on}' AS penalty_tuned_on)"
        for name, search in SEARCHES.items()
    )
    results = curves.groupBy("search_name").agg(
        expr(f"CASE search_name {when_clauses} END AS labels"),
        expr("max(IF(is_best, penalty, NULL)) AS penalty"),
        expr("max(IF(is_best, refit_rmse, NULL)) AS rmse"),
        expr("max(n_scored) AS n_scored"),
        expr("max(n_total) AS n_total"),
    )
    return results.select("labels.*", "penalty", "rmse", "n_scored", "n_total")


def build_leaderboard(sets: RatingSets, grids: Grids = DEFAULT_GRIDS) -> DataFrame:
    """Evaluate all steps and return the results without saving them."""
    baseline, *curves = run_concurrently(
        sets.train.sparkSession,
        partial(baseline_results, sets.train, sets.test),
        *(
            partial(search_curves, sets, group)
            for group in group_searches_by_fit(grids)
        ),
    )
    return union_all([baseline, *map(tuned_results, curves)])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
