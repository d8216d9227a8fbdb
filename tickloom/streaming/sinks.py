"""Streaming sinks and helpers for starting queries."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import to_interval_string
from tickloom.operators.frames import optimizer_barrier
from tickloom.session import is_local, override_settings, get_shuffle_partitions
from tickloom.sources.files import StoragePath
from tickloom.sources.parquet import WRITE_SETTINGS

# Each job takes its trigger interval as ``every``. With ``None`` it processes all available data and stops.
DEFAULT_INTERVAL = timedelta(seconds=30)

# Unless the session overrides these, state is kept on executor disks and each micro-batch checkpoints only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class OutputNotEmptyError(ValueError):
    """Raised when a query with no existing checkpoint targets an output that already contains data."""


def create_stream_writer(
    df: DataFrame, checkpoint_dir: str, every: timedelta | None
) -> DataStreamWriter:
    """Create a writer for the streaming ``df`` that stores its offsets and state in ``checkpoint_dir``."""
    if not df.isStreaming:
        raise ValueError("This job needs a stream, but was given a batch DataFrame.")
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=to_interval_string(every))


def start_parquet_sink(
    df: DataFrame,
    output_path: str,
    partition_by: Sequence[str],
    checkpoint_dir: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet directory exactly once. Readers do not see files from uncommitted micro-batches."""
    _require_checkpoint_or_empty_output(df.sparkSession, output_path, checkpoint_dir)
    with _override_stream_settings(df.sparkSession):
        return (
            create_stream_writer(df, checkpoint_dir, every)
            .format("parquet")
            .partitionBy(*partition_by)
            .start(output_path)
        )


def start_foreach_batch_sink(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_path: str,
    checkpoint_dir: str,
    every: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` to write each micro-batch to ``output_path``.

    A retried micro-batch has the same rows and batch ID.
    """
    # A micro-batch inherits the stream's ordering and partitioning. Spark 4.1 then fails to cache it, or misses the
    # cache and recomputes it when a plan uses it twice. The optimizer barrier hides both properties.
    barrier_df = df.select(optimizer_barrier("*"))
    _require_checkpoint_or_empty_output(df.sparkSession, output_path, checkpoint_dir)
    with _override_stream_settings(df.sparkSession):
        return (
            create_stream_writer(barrier_df, checkpoint_dir, every)
            .outputMode(mode)
            .foreachBatch(write_batch)
            .start()
        )


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    Streaming state is never coalesced, so local mode defaults to one partition per core instead of Spark's 200.
    """
    use_local_default = (
        is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    )
    return (
        spark.sparkContext.defaultParallelism
        if use_local_default
        else get_shuffle_partitions(spark)
    )


def _require_checkpoint_or_empty_output(
    spark: SparkSession, output_path: str, checkpoint_dir: str
) -> None:
    """Raise if the output contains data but no checkpoint exists.

    A new query starts its batch IDs and aggregates from 0, and would skip or overwrite those of an earlier query.
    """
    if (
        not StoragePath(spark, f"{checkpoint_dir}/metadata").exists()
        and StoragePath(spark, output_path).names()
    ):
        raise OutputNotEmptyError(
            f"{output_path} was not written with {checkpoint_dir}; use its own progress, or a new output."
        )


def _override_stream_settings(spark: SparkSession) -> AbstractContextManager:
    state_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(get_state_partitions(spark))
    }
    return override_settings(
        spark, {**WRITE_SETTINGS, **state_settings, **shuffle_settings}
    )
