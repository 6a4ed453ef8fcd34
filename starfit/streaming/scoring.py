"""Streaming scoring of ratings with a fixed model, and monitoring of its daily error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.times import SECONDS_PER_DAY, period_index
from starfit.models.additive import AdditiveModel
from starfit.operators.ratings import usable
from starfit.sources import schemas
from starfit.sources.keyed import KeyedTable
from starfit.sources.scratch import literal_table
from starfit.sources.store import exists
from starfit.streaming.runner import Pace, read_ratings_stream, start, upsert_batches

_DAILY_ERRORS_SCHEMA = "day_index BIGINT, n_total BIGINT, n_scored BIGINT, error_sum DOUBLE, squared_sum DOUBLE"


def start_scoring(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Append every input row with its prediction. The model is loaded once, when the query starts."""
    scored_df = (
        AdditiveModel.load(spark, model_path)
        .for_streams()
        .predict(read_ratings_stream(spark, input_path, trigger))
    )
    return start(
        spark,
        scored_df.writeStream.format("parquet").option("path", f"{output}/predictions"),
        output,
        trigger,
    )


def scored_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions committed so far. The file sink's metadata log excludes files from uncommitted batches."""
    path = f"{output}/predictions"
    schema = f"{schemas.RATINGS_SCHEMA}, prediction DOUBLE"
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else literal_table(spark, [], schema)
    )


def start_error_monitor(
    model: AdditiveModel, input_path: str, output: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Maintain the model's error sums per event-time day. Late rows update their own day, with no cutoff."""
    table = _open_daily_errors_table(model.spark, output)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        scored_df = model.predict(usable(batch_df).filter("rated_at IS NOT NULL"))
        batch_totals_df = scored_df.groupBy(
            period_index("rated_at", SECONDS_PER_DAY).alias("day_index")
        ).agg(
            expr("count(*) AS n_total"),
            expr("count(prediction) AS n_scored"),
            expr("sum(prediction - rating) AS error_sum"),
            expr("sum(pow(prediction - rating, 2)) AS squared_sum"),
        )
        combined_df = batch_totals_df.selectExpr("*", "true AS touched").unionByName(
            table.read().selectExpr("*", "false AS touched")
        )
        sum_exprs = (
            expr(f"sum({name}) AS {name}") for name in batch_totals_df.columns[1:]
        )
        daily_totals_df = combined_df.groupBy("day_index").agg(
            *sum_exprs, expr("bool_or(touched) AS touched")
        )
        return daily_totals_df.filter("touched").drop("touched")

    writer = upsert_batches(
        read_ratings_stream(model.spark, input_path, trigger), table, compute_updates
    )
    return start(model.spark, writer, output, trigger)


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return coverage, RMSE and bias per day as of the last batch."""
    return (
        _open_daily_errors_table(spark, output)
        .read()
        .selectExpr(
            "day_index",
            "n_total",
            "n_scored",
            "sqrt(try_divide(squared_sum, n_scored)) AS rmse",
            "try_divide(error_sum, n_scored) AS bias",
        )
    )


def _open_daily_errors_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/days", _DAILY_ERRORS_SCHEMA, ["day_index"])
