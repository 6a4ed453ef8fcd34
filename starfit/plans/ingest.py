"""Ingestion of raw text files into typed tables. Invalid lines are quarantined and never fail the job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starfit.sources.scratch import spread
from starfit.sources.store import VersionedStore, Version, fingerprint
from starfit.sources.text import (
    DESTINATION_COLUMN,
    RoutedLines,
    parse_movies,
    parse_ratings,
    read_lines,
    route,
)

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestResult(RoutedLines):
    """The persisted result of an ingestion run. `version.notes` holds `n_lines` and `n_quarantined`."""

    version: Version


def ingest_ratings(spark: SparkSession, path: str, output: str) -> IngestResult:
    """Load `user::movie::rating::time` lines. A rerun on unchanged files returns the stored load."""
    return _ingest(spark, path, output, parse_ratings)


def ingest_movies(spark: SparkSession, path: str, output: str) -> IngestResult:
    """Load `movie::title::genres` lines, and report ids listed more than once in the table `repeated_ids`."""
    return _ingest(spark, path, output, parse_movies, repeated_ids=repeated_ids)


def repeated_ids(movies: DataFrame) -> DataFrame:
    """Find duplicate movie IDs, which would fan out the movie's ratings in a join."""
    id_counts = movies.groupBy("movie_id").agg(
        expr("count(*) AS n_listings"),
        expr(
            "min(xxhash64(title, genres)) != max(xxhash64(title, genres)) AS listings_differ"
        ),
    )
    return id_counts.filter("n_listings > 1")


def _ingest(
    spark: SparkSession, path: str, output: str, parse: Step, **reports: Step
) -> IngestResult:
    store = VersionedStore(spark, output)
    source_fingerprint = fingerprint(spark, path)
    version = store.reusable(source=source_fingerprint)
    if version is None:
        with store.draft(source=source_fingerprint) as version:
            observation = Observation()
            lines = spread(read_lines(spark, path)).observe(
                observation, expr("count(*) AS n_lines")
            )
            version.write("lines", route(parse(lines)), partition_by=DESTINATION_COLUMN)
            stored = RoutedLines(version.read("lines"))
            written_counts = dict(
                stored.rows.groupBy(DESTINATION_COLUMN).count().collect()
            )
            if sum(written_counts.values()) != observation.get["n_lines"]:
                raise RuntimeError(
                    f"Read {observation.get['n_lines']} lines from {path} but stored {written_counts}."
                )
            version.notes.update(
                observation.get, n_quarantined=written_counts.get("quarantine", 0)
            )
            version.write_all(
                **{name: report(stored.typed) for name, report in reports.items()}
            )
    return IngestResult(version.read("lines"), version)
