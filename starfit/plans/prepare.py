"""Build and persist enriched train, test and holdout sets from the raw ratings and movies files."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starfit.models.additive import GlobalMean
from starfit.models.leaderboard import RatingSets
from starfit.operators.copies import multiset_digest
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import MOVIE_ATTRIBUTES
from starfit.operators.splits import (
    SAMPLE_KEY_BITS,
    group_by_each_key,
    coarse_sample_key,
    exact_share,
    mark_covered,
    mark_stratified_sample,
    count_sample_key_buckets,
)
from starfit.plans.ingest import ingest_movies, ingest_ratings
from starfit.session import run_concurrently
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_scope
from starfit.sources.store import VersionedStore, Version

_COLUMNS = [*RATING_COLUMNS, *MOVIE_ATTRIBUTES]
_COVERED_KEYS = ("user_id", "movie_id")


@dataclass(frozen=True)
class Split:
    """Split settings. `holdout_share` is a fraction of all rows; `test_share` is a fraction of non-holdout rows."""

    holdout_share: float = 0.1
    holdout_seed: int = 1
    test_share: float = 0.2
    test_seed: int = 2

    def __post_init__(self) -> None:
        exact_share(self.holdout_share)
        exact_share(self.test_share)


@dataclass(frozen=True)
class PreparedSets:
    """Persisted splits, partitioned by `set_name` so that reading one split prunes the others."""

    version: Version

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> PreparedSets:
        """Load the latest splits written by `prepare_sets` under `output`."""
        return cls(VersionedStore(spark, f"{output}/sets").current())

    @property
    def rows(self) -> DataFrame:
        return self.version.read("ratings")

    @property
    def sets(self) -> RatingSets:
        df = self.rows
        split_dfs = (
            df.filter(f"set_name = '{name}'").drop("set_name")
            for name in ("train", "test", "holdout")
        )
        return RatingSets(*split_dfs, GlobalMean(**self.version.notes["train_mean"]))


def prepare_sets(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    split: Split = Split(),
) -> PreparedSets:
    """Ingest, join and split the ratings and movies files, writing all results under `output`.

    Stages with unchanged inputs and settings are skipped.
    """
    ratings, movies = run_concurrently(
        spark,
        partial(ingest_ratings, spark, ratings_path, f"{output}/ratings"),
        partial(ingest_movies, spark, movies_path, f"{output}/movies"),
    )
    store = VersionedStore(spark, f"{output}/sets")
    lineage = {
        "ratings": ratings.version.id,
        "movies": movies.version.id,
        "split": asdict(split),
    }
    version = store.reusable(**lineage)
    if version is None:
        joined = attach(ratings.typed, Lookup.of_stored(movies.typed, "movie_id"))
        with scratch_scope(spark), store.draft(**lineage) as version:
            assigned_df, digest = assign_sets(joined, split)
            version.write("ratings", assigned_df, partition_by="set_name")
            version.notes["train_mean"] = asdict(
                _validate_splits(version.read("ratings"), digest)
            )
    return PreparedSets(version)


def assign_sets(joined: DataFrame, split: Split) -> tuple[DataFrame, Decimal]:
    """Return the enriched ratings with a `set_name` column, and a digest of the input rows.

    Holdout candidates are sampled first. Candidates whose user or movie appears only in that sample are
    returned to the pool, and the test set is then sampled from all non-holdout rows.
    """
    seeds = {"_holdout_ticket": split.holdout_seed, "_test_ticket": split.test_seed}
    full_key_exprs = {
        name: f"bigint(conv(left({_row_digest_sql(seed)}, {SAMPLE_KEY_BITS // 4}), 16, 10))"
        for name, seed in seeds.items()
    }
    coarse_key_exprs = (
        f"{coarse_sample_key(sql)} AS {name}" for name, sql in full_key_exprs.items()
    )
    keyed_df, metrics = checkpoint_with_metrics(
        joined.selectExpr(*_COLUMNS, *coarse_key_exprs),
        columnar=True,
        digest=multiset_digest(_COLUMNS),
    )

    def mark_sample(
        df: DataFrame, counts: DataFrame, share: float, sample_key: str
    ) -> DataFrame:
        tie_breakers = (_row_digest_sql(seeds[sample_key]), "rating", "title", "genres")
        marked_df = mark_stratified_sample(
            df,
            share,
            sample_key,
            tie_breakers,
            counts=counts,
            whole_ticket=full_key_exprs[sample_key],
        )
        return marked_df.drop("stratum")

    bucket_counts = checkpoint(count_sample_key_buckets(keyed_df, list(seeds)))
    holdout_marked_df = mark_sample(
        keyed_df, bucket_counts, split.holdout_share, "_holdout_ticket"
    )
    candidates_df = checkpoint(
        mark_covered(holdout_marked_df, "drawn", _COVERED_KEYS), columnar=True
    )
    remaining_df = (
        holdout_marked_df.filter("NOT drawn")
        .drop("drawn")
        .union(candidates_df.filter("NOT covered").drop("covered"))
    )
    negated_holdout_counts = count_sample_key_buckets(
        candidates_df.filter("covered"), ["_test_ticket"]
    ).withColumn("n", -col("n"))
    test_marked_df = mark_sample(
        remaining_df,
        bucket_counts.union(negated_holdout_counts),
        split.test_share,
        "_test_ticket",
    )
    development_df = test_marked_df.selectExpr(
        *_COLUMNS, "IF(drawn, 'test', 'train') AS set_name"
    )
    return (
        development_df.union(
            candidates_df.filter("covered").selectExpr(*_COLUMNS, "'holdout'")
        ),
        metrics["digest"],
    )


def _row_digest_sql(seed: int) -> str:
    """Return SQL for the MD5 of 'seed|user|movie|half stars|time', so other tools can reproduce the split."""
    half_stars = "coalesce(string(try_cast(rating * 2 AS BIGINT)), format_string('%.0f', rating * 2))"
    return f"md5(concat_ws('|', '{int(seed)}', string(user_id), string(movie_id), {half_stars}, string(rated_at)))"


def _validate_splits(stored_df: DataFrame, digest: Decimal) -> GlobalMean:
    """Validate the digest and holdout coverage of the persisted splits, and return the training mean.

    Totals are computed in a separate scan so that only one flag per user and movie is shuffled.
    """
    key_flags_df = group_by_each_key(stored_df, _COVERED_KEYS).agg(
        expr("bool_and(set_name = 'holdout') AS unknown")
    )
    totals_df = stored_df.selectExpr(
        multiset_digest(_COLUMNS),
        "sum(IF(set_name = 'train', rating, 0))",
        "count_if(set_name = 'train')",
    )
    n_unseen_keys, (stored_digest, train_sum, n_train) = run_concurrently(
        stored_df.sparkSession, key_flags_df.filter("unknown").count, totals_df.first
    )
    if stored_digest != digest:
        raise RuntimeError("The three sets together differ from the joined ratings.")
    if n_unseen_keys:
        raise RuntimeError("The hold-out has a user or movie that occurs nowhere else.")
    return GlobalMean(train_sum / n_train if n_train else None, n_train)
