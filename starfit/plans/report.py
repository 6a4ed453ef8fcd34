"""Build exploratory analysis tables from the raw files. Holdout rows are always excluded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr

from starfit.analysis.audit import count_title_patterns, preview
from starfit.analysis.profiles import exclude_peak_year
from starfit.analysis.trends import smooth_yearly_means
from starfit.operators.ratings import aggregate_ratings, with_mean
from starfit.plans.prepare import Split, prepare_sets
from starfit.session import run_concurrently
from starfit.sources.schemas import RATING_COLUMNS
from starfit.sources.store import VersionedStore, Version

_FILE_COLUMNS = (*RATING_COLUMNS, "title", "genres")
_GROUP_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "release_year",
}


def write_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    patterns: DataFrame,
    output: str,
    split: Split = Split(),
) -> Version:
    """Prepare the splits under `output` and write the report tables to `output`/report.

    From train and test: `movie`, `user`, `pattern`, `missing_cells` and `preview`.
    From train only: `genres`, `year`, `year_trend` and `year_volume`.
    """
    prepared = prepare_sets(spark, ratings_path, movies_path, output, split)
    sets = prepared.sets
    development_df = sets.development
    year_stats_df = aggregate_ratings(sets.train, "release_year")
    null_count_expr = " + ".join(
        f"count_if({column} IS NULL)" for column in _FILE_COLUMNS
    )
    table_builders = {
        "year_trend": lambda: smooth_yearly_means(year_stats_df),
        "pattern": lambda: count_title_patterns(
            development_df.groupBy("title").agg(expr("count(*) AS n")), patterns
        ),
        "movie": lambda: _rank_by_mean_rating(development_df, "movie_id"),
        "user": lambda: _rank_by_mean_rating(development_df, "user_id"),
        "genres": lambda: _rank_by_mean_rating(sets.train, "genres"),
        "year": lambda: with_mean(year_stats_df),
        "year_volume": lambda: exclude_peak_year(year_stats_df),
        "missing_cells": lambda: development_df.selectExpr(
            f"{null_count_expr} AS n_missing"
        ),
        "preview": lambda: preview(development_df, order=_FILE_COLUMNS),
    }
    with VersionedStore(spark, f"{output}/report").draft(
        sets=prepared.version.id
    ) as report:

        def write_table(name: str) -> None:
            report.write(name, table_builders[name]())

        run_concurrently(
            spark, *(partial(write_table, name) for name in table_builders)
        )
    return report


def read_profiles(report: Version) -> DataFrame:
    """Union a saved report's profiles into one DataFrame keyed by `profile` and `group_key`."""
    df = report.read("pattern").selectExpr(
        "'pattern'", "pattern_text", "regex_matches", "double(NULL)"
    )
    df = df.union(
        report.read("missing_cells").selectExpr(
            "'missing_cells'", "NULL", "n_missing", "NULL"
        )
    )
    for name, key in _GROUP_KEYS.items():
        df = df.union(
            report.read(name).selectExpr(
                f"'{name}'", f"string({key})", "n_ratings", "mean_rating"
            )
        )
    return df.toDF("profile", "group_key", "n", "mean_rating")


def _rank_by_mean_rating(df: DataFrame, key: str) -> DataFrame:
    return with_mean(aggregate_ratings(df, key)).orderBy(
        desc("mean_rating"), asc_nulls_last(key)
    )
