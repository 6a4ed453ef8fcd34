"""Shared streaming utilities: file sources and exactly-once micro-batch processing.

Each job stores its checkpoint in `<output>/checkpoint`, alongside its tables. Restarting a job with the
same `output` resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starfit.session import default_setting
from starfit.sources import schemas
from starfit.sources.keyed import KeyedTable
from starfit.sources.store import VersionedStore

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings. Without an `interval`, the query processes all available data and stops.

    Each batch is limited to `max_files` if set, and to `max_bytes` otherwise.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 1024**3


def read_ratings_stream(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Read Parquet files of parsed ratings as a stream."""
    return _build_stream_reader(spark, schemas.RATINGS_SCHEMA, trigger).parquet(path)


def read_lines_stream(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    return _build_stream_reader(spark, schemas.LINES_SCHEMA, trigger).text(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, trigger: Pace
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    Per-movie and per-user state never expires and would outgrow the executor heap, so RocksDB is used unless
    the session configures another state store provider. A resumed query keeps its original provider.
    """
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with (
        default_setting(
            spark, f"{_STATE_STORE_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        default_setting(
            spark,
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def foreach_batch_idempotent(
    stream_df: DataFrame,
    store: VersionedStore,
    commit: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call `commit` for each batch not yet in `store`. It must add a version with `batch_id` in its notes.

    After a restart, Spark may replay the last batch even though its result was committed. A replayed batch is
    written to the noop sink, because a stateful query must consume it to bring its state up to date.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = store.latest()
        committed_batch_id = latest_version.notes["batch_id"] if latest_version else -1
        if committed_batch_id < batch_id:
            commit(batch_df, batch_id)
        elif committed_batch_id == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.path} holds batch {committed_batch_id}, but the stream's checkpoint is at {batch_id}."
            )

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_batches(
    stream_df: DataFrame,
    table: KeyedTable,
    compute_updates: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Upsert the result of `compute_updates` for each batch. Batches of an aggregation hold only updated groups."""
    writer = foreach_batch_idempotent(
        stream_df,
        table.store,
        lambda batch_df, batch_id: table.upsert(
            compute_updates(batch_df), batch_id=batch_id
        ),
    )
    return writer.outputMode("update")


def _build_stream_reader(
    spark: SparkSession, schema: str, trigger: Pace
) -> DataStreamReader:
    rate_limit = (
        ("maxFilesPerTrigger", trigger.max_files)
        if trigger.max_files
        else ("maxBytesPerTrigger", trigger.max_bytes)
    )
    # Raise maxFileAge: by default, Spark ignores files modified over a week before the newest file it has seen.
    return (
        spark.readStream.schema(schema)
        .option(*rate_limit)
        .option("maxFileAge", "36500d")
    )
