"""Fitted additive model: prediction, parameter export and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.formulas import double
from starfit.models.recipes import TERM_KEYS
from starfit.operators.lookup import (
    Lookup,
    attach,
    join_around_shuffle,
    find_skewed_keys_two_pass,
)
from starfit.operators.ratings import usable
from starfit.sources.scratch import literal_table
from starfit.sources.store import VersionedStore, Version


@dataclass(frozen=True)
class GlobalMean:
    """The global mean rating `mu` (None if there are no ratings) and the number of ratings it was computed from."""

    mu: float | None
    n_ratings: int | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> GlobalMean:
        return cls(*usable(ratings).selectExpr("avg(rating)", "count(*)").first())


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model that predicts the global mean plus one effect per term.

    `effects` holds one lookup table per term, with its join key, training row count `<term>_n` and `<term>_effect`.
    `catalogue` supplies genres and release year when the input lacks those columns.
    """

    spark: SparkSession
    mean: GlobalMean
    penalties: Mapping[str, float]
    effects: Mapping[str, Lookup]
    catalogue: Lookup | None = None

    def explain(
        self, df: DataFrame, move: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Add each term's count and effect columns, and `prediction` as mu plus the sum of the effects.

        Predictions are not clipped to the rating scale. They are null if any of the row's groups was unseen
        in training: missing effects do not default to zero. `move` is passed to `join_term_tables`.
        """
        prediction_sql = " + ".join(
            [double(self.mean.mu), *(f"{term}_effect" for term in self.effects)]
        )
        joined = join_term_tables(df, self.effects.values(), self.catalogue, move=move)
        return joined.selectExpr("*", f"{prediction_sql} AS prediction")

    def predict(self, df: DataFrame) -> DataFrame:
        """Return all input rows with a `prediction` column appended."""
        return self.explain(df).select(*df.columns, "prediction")

    def scored(self, test: DataFrame) -> DataFrame:
        """Return the `explain` output for the usable rows that have a non-null prediction."""
        return self.explain(usable(test)).filter("prediction IS NOT NULL")

    def for_streams(self) -> AdditiveModel:
        """Return a copy that can score streams. Stream keys cannot be counted, so skew is inferred from training."""
        effects = {
            term: lookup.expecting(f"{term}_n") for term, lookup in self.effects.items()
        }
        catalogue = self.catalogue and self.catalogue.one_to_one()
        if self.catalogue and "movie" in effects:
            skewed_keys = find_skewed_keys_two_pass(
                effects["movie"].table, ["movie_id"], "movie_n"
            )
            catalogue = replace(self.catalogue, crowded=skewed_keys)
        return replace(self, effects=effects, catalogue=catalogue)

    def parameters(self) -> DataFrame:
        """Return the model parameters: one row per term and group, plus one for mu."""
        mean_df = literal_table(
            self.spark,
            [("mu", None, self.mean.n_ratings, None, self.mean.mu)],
            "term STRING, group_key STRING, n_ratings BIGINT, penalty DOUBLE, effect DOUBLE",
        )
        term_dfs = (
            lookup.table.selectExpr(
                f"'{term}'",
                f"string({TERM_KEYS[term]})",
                f"{term}_n",
                double(self.penalties[term]),
                f"{term}_effect",
            )
            for term, lookup in self.effects.items()
        )
        return reduce(DataFrame.union, term_dfs, mean_df)

    def entities(self) -> DataFrame:
        """Return the movie and user effects in one DataFrame, keyed by `term` and `entity_id`."""
        movies, users = (
            self.effects[term].table.selectExpr(
                f"'{term}'", TERM_KEYS[term], f"{term}_n", f"{term}_effect"
            )
            for term in ("movie", "user")
        )
        return movies.union(users).toDF("term", "entity_id", "n_ratings", "effect")

    def write(self, draft: Version, **extra_tables: DataFrame) -> None:
        """Write the model and any `extra_tables` to a draft version."""
        lookups = {
            **self.effects,
            **({"catalogue": self.catalogue} if self.catalogue else {}),
        }
        draft.notes["model"] = {
            "mean": asdict(self.mean),
            "penalties": dict(self.penalties),
            "sizes": {name: dict(lookup.totals) for name, lookup in lookups.items()},
        }
        draft.write_all(
            **{name: lookup.table for name, lookup in lookups.items()}, **extra_tables
        )

    @classmethod
    def read(cls, version: Version) -> AdditiveModel:
        metadata = version.notes["model"]
        lookups = {
            name: Lookup(version.read(name), (TERM_KEYS.get(name, "movie_id"),), stats)
            for name, stats in metadata["sizes"].items()
        }
        catalogue = lookups.pop("catalogue", None)
        return cls(
            version.spark,
            GlobalMean(**metadata["mean"]),
            metadata["penalties"],
            lookups,
            catalogue,
        )

    def save(self, path: str) -> AdditiveModel:
        """Save the model atomically and return a copy loaded from `path`."""
        with VersionedStore(self.spark, path).draft() as draft:
            self.write(draft)
        return self.load(self.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        return cls.read(VersionedStore(spark, path).current())


def join_term_tables(
    df: DataFrame,
    tables: Iterable[Lookup],
    catalogue: Lookup | None,
    extra_keys: Iterable[str] = (),
    move: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left-join per-term lookup tables. Join keys and `extra_keys` missing from `df` come from the catalogue.

    The catalogue and movie joins are arranged around any repartitioning by `move` and the user join, so that most
    rows are shuffled at most once, before the joins widen them.
    """
    key_order = list(TERM_KEYS.values())
    lookups = sorted(tables, key=lambda lookup: key_order.index(lookup.keys[0]))
    missing = sorted(
        {*extra_keys, *(lookup.keys[0] for lookup in lookups)} - set(df.columns)
    )
    if missing and catalogue is None:
        raise ValueError(
            f"The rows lack {', '.join(missing)} and there is no catalogue to supply it."
        )
    lookups = [*([catalogue.select(*missing)] if missing else []), *lookups]
    movie_lookups = [lookup for lookup in lookups if lookup.keys == ("movie_id",)]
    movie_lookups = [
        lookup.popular_by("movie_n") if "movie_n" in lookup.values else lookup
        for lookup in movie_lookups
    ]
    user_lookups = [
        lookup.meeting(df) for lookup in lookups if lookup.keys == ("user_id",)
    ]
    joined = join_around_shuffle(
        df, movie_lookups, lambda df: attach(move(df), *user_lookups)
    )
    joined = attach(joined, *lookups[len(movie_lookups) + len(user_lookups) :])
    added_columns = [column for lookup in lookups for column in lookup.values]
    return (
        joined
        if joined.columns == [*df.columns, *added_columns]
        else _move_columns_to_end(joined, added_columns)
    )


def _move_columns_to_end(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.selectExpr(f"* EXCEPT ({', '.join(columns)})", *columns)
