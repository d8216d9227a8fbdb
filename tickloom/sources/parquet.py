"""Shared settings and helpers for writing partitioned Parquet and reading Parquet as a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.session import override_settings
from tickloom.sources.files import StoragePath

# Tasks spend as much time opening files as writing bytes, so preserve parallelism even for small shuffles.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to reduce the file count. Spark splits partitions too large for one task."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns."""
    with override_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory (oldest file first) or a single Parquet file as a stream."""
    if StoragePath(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)
