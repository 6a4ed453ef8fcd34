"""Summary statistics, null counts and data quality checks for a ratings table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from starfit.functions.formulas import literal
from starfit.functions.titles import count_matches, count_occurrences
from starfit.operators.lookup import Lookup, attach
from starfit.operators.ratings import join_movie_attributes, usable
from starfit.sources.schemas import RATING_COLUMNS, IS_USABLE_RATING
from starfit.sources.scratch import checkpoint, literal_table

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
_PATTERNS_PER_PASS = 40


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of usable ratings: exact counts, user-movie matrix density and rating statistics."""
    usable_ratings = usable(ratings)
    pairs = usable_ratings.select("user_id", "movie_id").distinct()
    entities = (
        pairs.selectExpr("posexplode(array(user_id, movie_id)) AS (side, id)")
        .groupBy("side", "id")
        .count()
    )
    counts = entities.selectExpr(
        "count_if(side = 0) AS n_users",
        "count_if(side = 1) AS n_movies",
        "coalesce(sum(count) DIV 2, 0) AS n_pairs",
    )
    stats = usable_ratings.selectExpr(
        "count(*) AS n_ratings",
        "avg(rating) AS mean_rating",
        "stddev_samp(rating) AS sd_rating",
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
    )
    combined = counts.unionByName(stats, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"max({name}) AS {name}" for name in combined.columns)
    ).selectExpr(
        "n_ratings",
        *counts.columns,
        "try_divide(n_pairs, double(n_users) * n_movies) AS density",
        *stats.columns[1:],
    )


def preview(
    ratings: DataFrame, n: int = 6, order: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Return the first `n` rows by `order` (nulls last), numbered in `place`, independent of file layout."""
    top_rows = ratings.orderBy(*map(asc_nulls_last, order)).limit(n)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(f'{c} NULLS LAST' for c in order)}) AS place",
        "*",
    )


def missing_cells(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count nulls per column and in total for ratings enriched with title and genres.

    Ratings are pre-aggregated by movie, so the join only processes one row per movie.
    """
    null_counts = (
        expr(f"count_if({column} IS NULL) AS no_{column}") for column in RATING_COLUMNS
    )
    by_movie = join_movie_attributes(
        ratings.groupBy("movie_id").agg(expr("count(*) AS n"), *null_counts),
        movies,
        "title",
        "genres",
    )
    missing_exprs = {column: f"no_{column}" for column in RATING_COLUMNS}
    missing_exprs |= {
        column: f"IF({column} IS NULL, n, 0)" for column in ("title", "genres")
    }
    row_specs = [(name, count_expr, 1) for name, count_expr in missing_exprs.items()]
    row_specs.append(("total", " + ".join(missing_exprs.values()), len(missing_exprs)))
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, coalesce(sum({count_expr}), 0) AS n_missing,"
        f" coalesce(sum(n), 0) * {n_columns} AS n_cells)"
        for name, count_expr, n_columns in row_specs
    )
    return by_movie.selectExpr(f"inline(array({structs_sql}))")


def run_integrity_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that fail each integrity check. A row can fail multiple checks.

    Duplicates and conflicts can only occur for (user, movie) pairs with more than one row, so those checks
    filter to that small subset before aggregating further.
    """
    is_on_scale = (
        f"rating BETWEEN {LOWEST_RATING}D AND {HIGHEST_RATING}D AND rating % 0.5D = 0"
    )
    by_movie = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n"),
        expr(f"count_if(NOT ({IS_USABLE_RATING})) AS unusable"),
        expr(f"count_if(NOT ({is_on_scale})) AS off_scale"),
    )
    row_checks = by_movie.join(
        movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
    ).selectExpr(
        "n",
        "unusable",
        "IF(movie_id IS NOT NULL AND listed IS NULL, n, 0) AS unlisted_movie",
        "off_scale",
    )
    counts = row_checks.unionByName(
        _check_duplicates(ratings), allowMissingColumns=True
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({name}), 0) AS n_failed, coalesce(sum(n), 0) AS n_total)"
        for name in counts.columns[1:]
    )
    return counts.selectExpr(f"inline(array({structs_sql}))")


def _check_duplicates(ratings: DataFrame) -> DataFrame:
    # Hash collisions are harmless: they only add a few candidate rows to the exact comparison.
    hashed = ratings.selectExpr("*", "xxhash64(user_id, movie_id) AS pair")
    duplicate_hashes = Lookup.of(
        hashed.groupBy("pair").count().filter("count > 1"), "pair"
    ).expecting("count")
    row_counts = (
        attach(hashed, duplicate_hashes, how="left_semi")
        .groupBy(*RATING_COLUMNS)
        .agg(expr("count(*) AS n"))
    )
    by_timestamp = row_counts.groupBy("user_id", "movie_id", "rated_at").agg(
        expr("sum(n) AS n"),
        expr("sum(n - 1) AS repeats"),
        expr(
            "IF(rated_at IS NOT NULL AND count(rating) > 1, sum(nvl2(rating, n, 0)), 0) AS conflicts"
        ),
    )
    has_both_ids = "user_id IS NOT NULL AND movie_id IS NOT NULL"
    by_pair = by_timestamp.groupBy("user_id", "movie_id").agg(
        expr("sum(repeats) AS repeated_row"),
        expr(f"IF({has_both_ids}, sum(n) - 1, 0) AS repeated_pair"),
        expr(f"IF({has_both_ids}, sum(conflicts), 0) AS conflicting_rating"),
    )
    return by_pair.drop("user_id", "movie_id")


def count_title_patterns(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count regex and literal matches of each `pattern_text` in the titles.

    `titles` holds each `title` and its rating count `n`, so a title is searched once and its matches
    are weighted by `n`. Patterns are inlined into the query plan as literals, a few dozen per pass, so they
    are compiled once per task instead of once per title.
    """
    titles = checkpoint(titles.select("title", "n").filter("title IS NOT NULL"))
    schema = "pattern_text STRING, regex_matches BIGINT, literal_matches BIGINT"
    counts = literal_table(titles.sparkSession, [], schema)
    for batch in batched(
        (row.pattern_text for row in patterns.toLocalIterator()), _PATTERNS_PER_PASS
    ):
        structs_sql = ", ".join(
            f"struct({literal(pattern)}, coalesce(sum(n * {count_matches('title', pattern)}), 0),"
            f" coalesce(sum(n * {count_occurrences('title', pattern)}), 0))"
            for pattern in batch
        )
        counts = counts.union(titles.selectExpr(f"inline(array({structs_sql}))"))
    return counts
