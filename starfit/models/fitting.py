"""Fit any number of additive models in at most three passes over the ratings.

Every term except the user is shared by the many ratings of a movie or a week, so the passes are:

1. Aggregate the ratings by those keys, and fit the effects that precede the user effect on the aggregates.
2. Aggregate the resulting residuals by user.
3. Subtract the user effects, aggregate the residuals by the other keys, and fit the remaining effects on them.

Large inputs are repartitioned by user once, and the last two passes reuse that partitioning.

Each distinct residual is one column of a pass. Tables store sums rather than effects, since the penalty only
applies in the final division; recipes that differ only in that penalty share a column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starfit.functions.formulas import double, regularized_mean
from starfit.models.additive import AdditiveModel, GlobalMean, join_term_tables
from starfit.models.recipes import (
    DEFAULT_PENALTY,
    MOVIE_USER,
    TERM_KEYS,
    Effect,
    Recipe,
    build_sequential_recipe,
)
from starfit.operators.lookup import (
    Lookup,
    attach,
    repartition_by_size,
    estimate_num_partitions,
    split_by_skew,
)
from starfit.operators.ratings import MOVIE_ATTRIBUTES, catalogue_of, usable
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint


class Fit:
    """Per-group sums for a set of recipes, with SQL expressions that derive effects and predictions from them.

    `movies` is required when a recipe groups by genres or year and `train` lacks that column. `mean`
    overrides the training mean, so that a refit on more data can keep an earlier mu.
    """

    def __init__(
        self,
        train: DataFrame,
        recipes: Iterable[Recipe],
        movies: DataFrame | None = None,
        mean: GlobalMean | None = None,
    ):
        self.spark = train.sparkSession
        self.mean = mean
        self.tables: dict[str, Lookup] = {}
        self._columns: dict[tuple[str, Recipe], str] = {}

        train = usable(train)
        effects = _with_ancestors(effect for recipe in recipes for effect in recipe)
        missing_keys = {TERM_KEYS[effect.term] for effect in effects} - set(
            train.columns
        )
        if missing_keys - set(MOVIE_ATTRIBUTES if movies is not None else ()):
            raise ValueError(
                f"Neither the ratings nor a catalogue supply all of: {', '.join(sorted(missing_keys))}."
            )
        self.catalogue = (
            catalogue_of(movies, *sorted(missing_keys)) if missing_keys else None
        )

        self._make_pass(train, [e for e in effects if not e.involves("user")])
        user_effects = [e for e in effects if e.term == "user"]
        downstream = [e for e in effects if e.involves("user") and e.term != "user"]
        n_ratings = max(
            (table.totals["n_ratings"] for table in self.tables.values()), default=0
        )
        if (
            user_effects
            and estimate_num_partitions(self.spark, n_ratings) > 1
            and not self._catalogue_repeats()
        ):
            self._pass_by_user(train, n_ratings, user_effects, downstream)
        else:
            self._make_pass(train, user_effects)
            self._make_pass(train, downstream)
        self.mean = self.mean or GlobalMean.of(train)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the columns referenced by `effect` and `prediction`; they are null for unseen groups."""
        return join_term_tables(df, self.tables.values(), self.catalogue)

    def effect(self, effect: Effect) -> str:
        return regularized_mean(
            self._columns[effect.term, effect.after],
            f"{effect.term}_n",
            effect.penalty,
            self.mean.mu,
        )

    def prediction(self, recipe: Recipe) -> str:
        return f"({' + '.join([double(self.mean.mu), *map(self.effect, recipe)])})"

    def knows(self, terms: Iterable[str]) -> str:
        """Return a SQL predicate for whether a model with these terms can score a row returned by `attach`."""
        return " AND ".join(
            [
                str(self.mean.mu is not None),
                *(f"{term}_n IS NOT NULL" for term in sorted(terms)),
            ]
        )

    def model(self, recipe: Recipe) -> AdditiveModel:
        effects = {
            e.term: self.tables[e.term].select(
                f"{e.term}_n", f"{self.effect(e)} AS {e.term}_effect"
            )
            for e in recipe
        }
        return AdditiveModel(
            self.spark,
            self.mean,
            {e.term: e.penalty for e in recipe},
            effects,
            self.catalogue,
        )

    def _catalogue_repeats(self) -> bool:
        """Return whether the catalogue has duplicate movies, which would fan out their ratings in an early join."""
        return (
            bool(self.catalogue)
            and self.catalogue.select().table.distinct().count() < self.catalogue.n_rows
        )

    def _pass_by_user(
        self,
        train: DataFrame,
        n_ratings: int,
        effects: list[Effect],
        downstream: list[Effect],
    ) -> None:
        """Fit the user `effects` and their `downstream` effects with a single shuffle of the ratings.

        Rows with skewed user keys skip the shuffle. They are aggregated separately, and the small result is broadcast.
        """
        fitted_terms = [
            t
            for t in _distinct_terms(
                e for effect in (*effects, *downstream) for e in effect.after
            )
            if t in self.tables
        ]
        effect_groups = _split_by_movie_dependency(downstream)
        keys = [
            "user_id",
            *dict.fromkeys(
                key
                for group in effect_groups
                for key in _get_grouping_keys(train, _distinct_terms(group))
            ),
        ]
        lookups = [self._expected(term) for term in fitted_terms]
        agg_sql = {"user_n": "count(*)"} | {
            self._column(effect): self._residual_sum(effect.after) for effect in effects
        }
        agg_exprs = [expr(f"{sql} AS {name}") for name, sql in agg_sql.items()]
        columns = [
            *keys,
            "rating",
            *(column for lookup in lookups for column in lookup.values),
        ]

        non_skewed, skewed = split_by_skew(train, "user_id")
        partitioned = join_term_tables(
            non_skewed,
            lookups,
            self.catalogue,
            keys,
            lambda df: repartition_by_size(df, n_ratings, "user_id"),
        )
        partitioned = partitioned.select(*columns)
        if downstream:
            partitioned.persist()
        try:
            user_totals = partitioned.groupBy("user_id").agg(*agg_exprs)
            enriched = partitioned.selectExpr(
                "*",
                *(
                    f"{sql} OVER (PARTITION BY user_id) AS {name}"
                    for name, sql in agg_sql.items()
                ),
            )
            if skewed is not None:
                skewed = join_term_tables(skewed, lookups, self.catalogue, keys).select(
                    *columns
                )
                skewed_totals = Lookup.of(
                    skewed.groupBy("user_id").agg(*agg_exprs), "user_id"
                ).expecting("user_n")
                user_totals, enriched = user_totals.union(
                    skewed_totals.table
                ), enriched.union(attach(skewed, skewed_totals))
            self.tables["user"] = Lookup.of(user_totals, "user_id")
            for group in effect_groups:
                unused_keys = set(keys) - {
                    "user_id",
                    *_get_grouping_keys(train, _distinct_terms(group)),
                }
                self._make_pass(
                    enriched.drop(*unused_keys), group, attached=["user", *fitted_terms]
                )
        finally:
            partitioned.unpersist()

    def _make_pass(
        self, train: DataFrame, effects: list[Effect], attached: Sequence[str] = ()
    ) -> None:
        """Aggregate the ratings once, then fit all `effects` on the aggregate in dependency order.

        `attached` lists the terms whose lookup columns are already present in `train`.
        """
        if not effects:
            return
        pending = dict.fromkeys(effects)
        fitted_deps = {
            effect: tuple(e for e in effect.after if e not in pending)
            for effect in effects
        }
        residuals = {
            deps: f"_residual_{i}"
            for i, deps in enumerate(dict.fromkeys(fitted_deps.values()))
        }
        totals = self._cells(train, _distinct_terms(effects), residuals, attached)
        while pending:
            ready = [
                effect
                for effect in pending
                if not any(e in pending for e in effect.after)
            ]
            sum_specs = {term: {} for term in _distinct_terms(ready)}
            for effect in ready:
                in_pass_deps = [e for e in effect.after if e not in fitted_deps[effect]]
                sum_specs[effect.term][self._column(effect)] = (
                    residuals[fitted_deps[effect]],
                    in_pass_deps,
                )
            lookups = run_concurrently(
                self.spark,
                *(partial(self._sum_by, totals, *item) for item in sum_specs.items()),
            )
            self.tables.update(zip(sum_specs, lookups))
            self.mean = self.mean or GlobalMean(
                lookups[0].totals["mu"], lookups[0].totals["n_ratings"]
            )
            pending = {effect: None for effect in pending if effect not in ready}

    def _column(self, effect: Effect) -> str:
        return self._columns.setdefault(
            (effect.term, effect.after), f"{effect.term}_sum_{len(self._columns)}"
        )

    def _residual_sum(self, deps: Recipe) -> str:
        return f"sum({' - '.join(['rating', *map(self.effect, deps)])})"

    def _expected(self, term: str) -> Lookup:
        return self.tables[term].expecting(f"{term}_n")

    def _cells(
        self,
        train: DataFrame,
        terms: list[str],
        residuals: dict[Recipe, str],
        attached: Sequence[str],
    ) -> DataFrame:
        """Group by the terms' keys and compute the row count `_n` and the sum of each residual."""
        lookups = [
            self._expected(t)
            for t in _distinct_terms(e for deps in residuals for e in deps)
            if t not in attached
        ]
        group_keys = _get_grouping_keys(train, terms)
        deferred_keys = [
            TERM_KEYS[term] for term in terms if TERM_KEYS[term] not in group_keys
        ]
        sum_exprs = (
            f"{self._residual_sum(deps)} AS {name}" for deps, name in residuals.items()
        )
        joined = join_term_tables(train, lookups, self.catalogue, group_keys)
        totals = joined.groupBy(*group_keys).agg(
            expr("count(*) AS _n"), *map(expr, sum_exprs)
        )
        if deferred_keys:
            totals = attach(
                totals,
                _lookup_for_totals(self.catalogue.select(*deferred_keys), totals),
            )
        return checkpoint(totals) if len(terms) > 1 else totals

    def _sum_by(
        self, totals: DataFrame, term: str, columns: dict[str, tuple[str, list[Effect]]]
    ) -> Lookup:
        """Return the term's lookup with `columns` added, each summing a residual of `totals` minus further effects."""
        key = TERM_KEYS[term]
        upstream_terms = _distinct_terms(
            e for _, in_pass_deps in columns.values() for e in in_pass_deps
        )
        lookups = [_lookup_for_totals(self.tables[t], totals) for t in upstream_terms]
        sum_exprs = (
            f"sum({' - '.join([residual, *(f'_n * {self.effect(e)}' for e in in_pass_deps)])}) AS {name}"
            for name, (residual, in_pass_deps) in columns.items()
        )
        table = (
            attach(totals, *lookups)
            .groupBy(key)
            .agg(expr(f"sum(_n) AS {term}_n"), *map(expr, sum_exprs))
        )
        if term in self.tables:
            table = attach(table.drop(f"{term}_n"), self.tables[term].one_to_one())
        n_ratings_sql = f"coalesce(sum({term}_n), 0)"
        if self.mean is not None:
            return Lookup.of(table, key, n_ratings=n_ratings_sql)
        (rating_sum_column,) = columns
        return Lookup.of(
            table,
            key,
            mu=f"sum({rating_sum_column}) / sum({term}_n)",
            n_ratings=n_ratings_sql,
        )


def fit_model(
    train: DataFrame,
    recipe: Recipe,
    movies: DataFrame | None = None,
    mu: float | GlobalMean | None = None,
) -> AdditiveModel:
    """Fit one recipe on the usable rows of `train`. `mu` defaults to their mean."""
    mean = mu if mu is None or isinstance(mu, GlobalMean) else GlobalMean(float(mu))
    return Fit(train, [recipe], movies, mean).model(recipe)


def fit_movie_user(train: DataFrame, penalty: float = DEFAULT_PENALTY) -> AdditiveModel:
    """Fit the movie + user model that most reports and more complex models build on."""
    return fit_model(train, build_sequential_recipe(MOVIE_USER, penalty))


def compare_regularized_effects(
    train: DataFrame, terms: Sequence[str], penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the last term's effects from an unregularized fit and from a fit with every term regularized."""
    unregularized = build_sequential_recipe(terms, 0)
    regularized = build_sequential_recipe(terms, penalty)
    fit = Fit(train, [unregularized, regularized])
    return fit.tables[terms[-1]].table.selectExpr(
        TERM_KEYS[terms[-1]],
        f"{terms[-1]}_n AS n_ratings",
        f"{fit.effect(unregularized[-1])} AS raw_effect",
        f"{fit.effect(regularized[-1])} AS shrunken_effect",
    )


def _split_by_movie_dependency(effects: list[Effect]) -> list[list[Effect]]:
    """Split off the effects that are neither upstream nor downstream of any movie effect in `effects`.

    The movie key has high cardinality and every task shuffles its own partial aggregates, so the per-movie
    aggregation should exclude columns that can be computed at a coarser grain.
    """
    movie_effects = {effect for effect in effects if effect.term == "movie"}
    linked = set(
        _with_ancestors(
            e for e in effects if movie_effects.intersection(_with_ancestors([e]))
        )
    )
    fine_grained = [e for e in effects if e in linked]
    coarse_grained = [e for e in effects if e not in linked]
    return (
        [fine_grained, coarse_grained]
        if set(fine_grained).isdisjoint(_with_ancestors(coarse_grained))
        else [effects]
    )


def _get_grouping_keys(train: DataFrame, terms: list[str]) -> list[str]:
    """Return the grouping keys for `terms`. When grouping by movie, its attributes are joined after aggregation."""
    return [
        TERM_KEYS[term]
        for term in terms
        if TERM_KEYS[term] in train.columns or "movie" not in terms
    ]


def _lookup_for_totals(lookup: Lookup, totals: DataFrame) -> Lookup:
    """Skip skew handling for a movie lookup if `totals` has one row per movie, i.e. is not also grouped by week."""
    is_one_to_one = (
        lookup.keys == ("movie_id",) and TERM_KEYS["week"] not in totals.columns
    )
    return lookup.one_to_one() if is_one_to_one else lookup


def _distinct_terms(effects: Iterable[Effect]) -> list[str]:
    return list(dict.fromkeys(effect.term for effect in effects))


def _with_ancestors(effects: Iterable[Effect]) -> list[Effect]:
    """Return the effects and their transitive dependencies, deduplicated and in dependency order."""
    return list(
        dict.fromkeys(
            e for effect in effects for e in (*_with_ancestors(effect.after), effect)
        )
    )
