"""Replay archived rows through a streaming job, in the batches in which they originally arrived."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import timestamp_or_now
from tickloom.sources.parquet import stream_parquet


def split_by_time(
    df: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with ``time_column`` before ``cutoff`` and all other rows, including nulls."""
    is_before_cutoff = F.col(time_column) < timestamp_or_now(cutoff)
    return df.where(is_before_cutoff), df.where(
        ~is_before_cutoff | F.col(time_column).isNull()
    )


def replay(
    batches: Sequence[DataFrame],
    source_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each batch to ``source_dir``, running ``start_query(stream)`` to completion after each one."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(source_dir)
        start_query(
            stream_parquet(batch_df.sparkSession, source_dir, batch_df.schema)
        ).awaitTermination()
