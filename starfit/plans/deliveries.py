"""Incremental updates to the latest-ratings table and a stored model from a new batch of ratings."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starfit.functions.formulas import regularized_mean
from starfit.models.additive import AdditiveModel, GlobalMean
from starfit.models.recipes import DEFAULT_PENALTY, MOVIE_USER, validate_penalty
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import aggregate_ratings, roll_up, usable
from starfit.sources import schemas
from starfit.sources.keyed import KeyedTable
from starfit.sources.store import VersionedStore

_RATING_KEY = ("user_id", "movie_id")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Null timestamps count as oldest; ties go to the higher rating."""
    latest = (
        usable(ratings)
        .groupBy(*_RATING_KEY)
        .agg(expr("max(struct(rated_at, rating)) AS latest"))
    )
    return latest.select(*_RATING_KEY, "latest.rating", "latest.rated_at")


class LatestRatingsTable:
    """A persisted table of the latest rating per user and movie; see `get_latest_ratings`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, schemas.RATINGS_SCHEMA, _RATING_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch atomically and return the changed rows, with `outcome` 'inserted' or 'updated'.

        Only changed rows are written. A late or replayed row never overwrites a newer one, so the merge is
        idempotent and batches may arrive out of order.
        """
        if self._table.store.latest() is None:
            self._table.upsert(get_latest_ratings(batch))
            return self.read().selectExpr("*", "'inserted' AS outcome")
        incoming = Lookup.of(get_latest_ratings(batch), *_RATING_KEY).one_to_one()
        existing = attach(self.read(), incoming.select(), how="left_semi")
        existing = existing.selectExpr(*_RATING_KEY, "struct(rated_at, rating) AS held")
        upserts = incoming.table.join(existing, list(_RATING_KEY), "left").filter(
            "held IS NULL OR struct(rated_at, rating) > held"
        )
        changes = Lookup.of(
            upserts.selectExpr(
                "* EXCEPT (held)", "nvl2(held, 'updated', 'inserted') AS outcome"
            ),
            *_RATING_KEY,
        )
        if changes.n_rows:
            self._table.upsert(changes.table.drop("outcome"))
        return changes.table

    def outcomes(self, changes: DataFrame) -> DataFrame:
        """Return the full table with each row's merge `outcome`, which is 'kept' for rows not in `changes`."""
        return (
            self.read()
            .join(changes.select(*_RATING_KEY, "outcome"), list(_RATING_KEY), "left")
            .fillna("kept", ["outcome"])
        )


def refresh_model(
    batch: DataFrame, batch_id: str, model_dir: str, penalty: float = DEFAULT_PENALTY
) -> AdditiveModel:
    """Update or create the movie and user model in `model_dir` from a batch. An already applied `batch_id` is skipped.

    The result equals a full refit on all batches. Movie totals are updated incrementally. User effects depend on
    the movie effects, which all change with mu, so recomputing them takes one pass over the stored ratings.
    """
    validate_penalty(penalty)
    store = VersionedStore(batch.sparkSession, model_dir)
    previous = store.latest()
    applied_ids = previous.notes["deliveries"] if previous else []
    if batch_id in applied_ids:
        return AdditiveModel.read(previous)

    with store.draft(deliveries=[*applied_ids, batch_id]) as draft:
        draft.write("ratings", usable(batch).select(*_RATING_KEY, "rating"))
        ratings = draft.read("ratings")
        totals = aggregate_ratings(ratings, "movie_id")
        if previous:
            ratings = ratings.union(store.read_all("ratings"))
            totals = roll_up(totals.union(previous.read("movie_totals")), "movie_id")
        movies = Lookup.of(
            totals,
            "movie_id",
            mu="sum(rating_sum) / sum(n_ratings)",
            n="coalesce(sum(n_ratings), 0)",
        )
        _fit_from_movie_totals(ratings, movies, penalty).write(
            draft, movie_totals=movies.table
        )
    return AdditiveModel.read(draft)


def get_effect_changes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return each effect before and after the latest refresh. `old_effect` is null for new users and movies."""
    store = VersionedStore(spark, model_dir)
    new = AdditiveModel.read(store.current()).entities()
    old = next(
        (
            AdditiveModel.read(version).entities()
            for version in islice(store.versions(), 1, 2)
        ),
        new.limit(0),
    )
    return new.join(
        old.toDF("term", "entity_id", "n_before", "old_effect"),
        ["term", "entity_id"],
        "left",
    ).selectExpr(
        "term",
        "entity_id",
        "n_ratings - coalesce(n_before, 0) AS n_added",
        "old_effect",
        "effect AS new_effect",
    )


def _fit_from_movie_totals(
    ratings: DataFrame, movie_totals: Lookup, penalty: float
) -> AdditiveModel:
    mean = GlobalMean(movie_totals.totals["mu"], movie_totals.totals["n"])
    movies = movie_totals.select(
        "n_ratings AS movie_n",
        f"{regularized_mean('rating_sum', 'n_ratings', penalty, mean.mu)} AS movie_effect",
    )
    users = (
        attach(ratings, movies.expecting("movie_n"))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS user_n"),
            expr(
                f"{regularized_mean('sum(rating - movie_effect)', 'count(*)', penalty, mean.mu)} AS user_effect"
            ),
        )
    )
    effects = {"movie": movies, "user": Lookup.of(users, "user_id")}
    return AdditiveModel(
        ratings.sparkSession, mean, dict.fromkeys(MOVIE_USER, float(penalty)), effects
    )
