"""Readers and parsers for '::'-delimited text files with no header or quoting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starfit.functions.formulas import literal
from starfit.functions.numbers import parse_real, parse_whole
from starfit.functions.titles import release_year
from starfit.sources import schemas

DELIMITER = "::"
DESTINATION_COLUMN = "destination"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory as one row per line, including blank lines."""
    return spark.read.schema(schemas.LINES_SCHEMA).text(path)


def split_fields(
    lines: DataFrame, column_names: Sequence[str], delimiter: str = DELIMITER
) -> DataFrame:
    """Split `raw_line` into columns by position. Missing fields become empty strings; extra fields are ignored."""
    # Avoid `split`, which would compile a regular expression for every line.
    df = lines.selectExpr("raw_line", "raw_line AS _rest")
    for name in column_names:
        df = df.selectExpr(
            "*", f"substring_index(_rest, {literal(delimiter)}, 1) AS {name}"
        )
        df = df.withColumn(
            "_rest", expr(f"substr(_rest, length({name}) + {len(delimiter) + 1})")
        )
    return df.drop("_rest")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Type `user::movie::rating::time` lines, as a batch or a stream. Every line gives one row.

    A field that is not a number becomes null. `usable` says that user, movie and rating are all there.
    """
    typed_df = split_fields(lines, schemas.RATING_COLUMNS).withColumns(
        {
            "user_id": parse_whole("user_id"),
            "movie_id": parse_whole("movie_id"),
            "rating": parse_real("rating"),
            "rated_at": parse_whole("rated_at"),
        }
    )
    return typed_df.withColumn("usable", expr(schemas.IS_USABLE_RATING))


def parse_movies(lines: DataFrame) -> DataFrame:
    """Type `movie::title::genres` lines and add the release year. `usable` says that the id is a number."""
    typed_df = split_fields(lines, ("movie_id", "title", "genres")).withColumns(
        {"movie_id": parse_whole("movie_id"), "release_year": release_year()}
    )
    return typed_df.withColumn("usable", expr("movie_id IS NOT NULL"))


def route(parsed: DataFrame) -> DataFrame:
    """Add a `destination` column, 'typed' or 'quarantine'. Only quarantined rows keep their raw text.

    Partitioning the output by this column writes both tables in a single pass and keeps them consistent.
    """
    return parsed.selectExpr(
        "* EXCEPT (raw_line, usable)",
        "IF(usable, NULL, raw_line) AS raw_line",
        f"IF(usable, 'typed', 'quarantine') AS {DESTINATION_COLUMN}",
    )


@dataclass(frozen=True)
class RoutedLines:
    """Views over the output of `route`."""

    rows: DataFrame

    @property
    def typed(self) -> DataFrame:
        return self.rows.filter(f"{DESTINATION_COLUMN} = 'typed'").drop(
            DESTINATION_COLUMN, "raw_line"
        )

    @property
    def quarantine(self) -> DataFrame:
        """Invalid rows, with their raw text and any fields that could be parsed."""
        return self.rows.filter(f"{DESTINATION_COLUMN} = 'quarantine'").drop(
            DESTINATION_COLUMN
        )

    @property
    def every_line(self) -> DataFrame:
        return self.rows.selectExpr(
            f"* EXCEPT (raw_line, {DESTINATION_COLUMN})",
            f"{DESTINATION_COLUMN} = 'typed' AS usable",
        )
