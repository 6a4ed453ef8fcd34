"""Streaming ingestion and parsing of raw rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starfit.sources import schemas
from starfit.sources.scratch import literal_table
from starfit.sources.text import DESTINATION_COLUMN, RoutedLines, parse_ratings, route
from starfit.streaming.runner import Pace, read_lines_stream, start


def start_ingest(
    spark: SparkSession, input_path: str, output: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Append each line of the text files in `input_path` to the typed or quarantine table, exactly once."""
    routed_df = _parse_and_route(read_lines_stream(spark, input_path, trigger))
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy(DESTINATION_COLUMN)
        .option("path", f"{output}/lines")
    )
    return start(spark, writer, output, trigger)


def read_ingested_lines(spark: SparkSession, output: str) -> RoutedLines:
    """Read the lines committed so far. The file sink's metadata log excludes files from uncommitted batches."""
    schema = _parse_and_route(literal_table(spark, [], schemas.LINES_SCHEMA)).schema
    return RoutedLines(spark.read.schema(schema).parquet(f"{output}/lines"))


def _parse_and_route(lines: DataFrame) -> DataFrame:
    return route(parse_ratings(lines))
