"""The tick data lake: cleaned ticks stored as Parquet, partitioned by ``date`` and ``coin``.

A lake is written either by the ingest stream or by :func:`write_lake`, never by both: Spark reads a streaming
sink through its metadata log and would ignore other files. Backfill such a lake through the topic instead.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import empty_frame
from tickloom.schemas import LAKE_COLUMNS, LAKE_SCHEMA, TICK_ORDER
from tickloom.session import override_settings, get_unset_defaults
from tickloom.sources.files import StoragePath, list_input_files
from tickloom.sources.parquet import rebalance_for_write, write_partitioned
from tickloom.sources.small_files import (
    SMALL_FILE_BYTES,
    decode_parquet,
    with_partition_dir_creation,
)
from tickloom.sources.stored import ParquetTable

LAKE_PARTITION_COLUMNS = ("date", "coin")

# Takes a predicate on ``date`` and returns the ticks of the matching days.
DayReader = Callable[[Column], DataFrame]

# A coin that is not a valid directory name would fail its batch on every retry and block ingestion. Such
# coins share a fallback partition, with the original name stored in the ``odd_coin`` column.
STORED_COLUMNS = (*LAKE_COLUMNS, "odd_coin")
_STORED_SCHEMA = f"{LAKE_SCHEMA}, odd_coin string"
_FALLBACK_COIN_PARTITION = "__odd__"
_MAX_PARTITION_NAME_BYTES = 250
_PARTITION_ESCAPE_PATTERN = r"[\p{Cntrl}\p{Punct}&&[^-_.]]"

# On a local or mounted disk, Hadoop writes a checksum file per data file and, without its native library, spawns a
# process for each of them. Parquet pages have their own checksums, so the lake verifies those instead.
_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}

# Write time scales with the directory count. AQE coalescing by size saves no files and leaves cores idle at the end.
APPEND_SETTINGS = {
    **_FILE_OPTIONS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Most lake files are only a few kilobytes. By default, Parquet allocates a 1 MB page buffer for each and dictionary-
# encodes sequence numbers and timestamps, which rarely repeat. Prices and metrics can stay constant, so they keep
# dictionary encoding. Timestamps are cheaper to process as integers than in the legacy INT96 encoding.
_ENCODING_DEFAULTS = {
    "parquet.page.size": str(64 << 10),
    "parquet.enable.dictionary#seq": "false",
    "parquet.enable.dictionary#timestamp": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark's default open cost of 4 MB per file would spread the lake's small files over too many short tasks.
SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Only the V2 Parquet source pushes a count down to the footers, which avoids initializing a reader for each file.
_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Partition discovery is single-threaded and quadratic in the directory count. A recursive lookup only lists the files.
_NO_PARTITION_DISCOVERY = {"recursiveFileLookup": "true"}
_COIN_PARTITION_FILE_PATTERN = re.compile(r"/date=[^/]+/coin=[^/]+/[^/]+\Z")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def repartition_for_lake(ticks: DataFrame, folders_at: str | None = None) -> DataFrame:
    """Convert cleaned ticks to the storage schema and rebalance them so a write adds few files per partition.

    A stream writes directly to the lake and can pass ``folders_at`` to pre-create the partition directories there.
    """
    coin = F.col("coin")
    escaped_bytes = F.octet_length(coin) + 2 * F.regexp_count(
        coin, F.lit(_PARTITION_ESCAPE_PATTERN)
    )
    too_long = (F.octet_length(coin) > _MAX_PARTITION_NAME_BYTES // 3) & (
        escaped_bytes > _MAX_PARTITION_NAME_BYTES
    )
    needs_fallback = too_long | coin.startswith("__") | coin.contains("\0")
    coin_columns = {
        "coin": F.when(needs_fallback, _FALLBACK_COIN_PARTITION).otherwise(coin),
        "odd_coin": F.when(needs_fallback, coin),
    }
    stored = ticks.withColumns(coin_columns).select(*STORED_COLUMNS)
    if folders_at is not None:
        partition_dir = F.concat(
            F.lit("date="), F.col("date").cast("string"), F.lit("/coin="), coin
        )
        stored = with_partition_dir_creation(
            stored, folders_at, F.when(~coin.contains("/"), partition_dir)
        )
    return rebalance_for_write(stored, LAKE_PARTITION_COLUMNS)


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """Return whether the lake at ``path`` is a streaming sink, whose files are tracked in a metadata log."""
    return StoragePath(spark, f"{path}/_spark_metadata").exists()


def write_lake(ticks: DataFrame, path: str) -> None:
    """Append cleaned ticks to the lake at ``path``."""
    if is_streaming_sink(ticks.sparkSession, path):
        raise ValueError(
            f"The lake at {path} belongs to a stream; publish these ticks to its topic instead."
        )
    ParquetTable(ticks.sparkSession, path, LAKE_PARTITION_COLUMNS).require_settled()
    sorted_ticks = repartition_for_lake(ticks).sortWithinPartitions(
        *LAKE_PARTITION_COLUMNS, *TICK_ORDER
    )
    encoding_settings = get_unset_defaults(ticks.sparkSession, _ENCODING_DEFAULTS)
    with override_settings(ticks.sparkSession, APPEND_SETTINGS | encoding_settings):
        write_partitioned(sorted_ticks, path, LAKE_PARTITION_COLUMNS, mode="append")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake's ticks, with ``date`` and ``coin`` taken from partition paths. A missing lake reads as empty."""
    return _restore_coin_names(read_stored_ticks(spark, path))


def open_lake(spark: SparkSession, path: str) -> tuple[DataFrame, DayReader]:
    """Return the same ticks as :func:`read_lake`, plus a faster reader for jobs that need all coins for selected days.

    Most coins have few ticks per day. Tasks read these small files whole and decode them with Arrow, in a fraction of
    the time Spark's reader needs to open them. Larger files use Spark's reader.
    """
    stored = read_stored_ticks(spark, path, **_NO_PARTITION_DISCOVERY)
    reader = spark.read.format("binaryFile").options(
        **_FILE_OPTIONS, **_NO_PARTITION_DISCOVERY
    )
    files = reader.load(path) if StoragePath(spark, path).exists() else None
    file_paths = [] if files is None else list_input_files(files)
    if not file_paths or not all(map(_COIN_PARTITION_FILE_PATTERN.search, file_paths)):
        ticks = read_lake(spark, path)
        return ticks, ticks.where
    file_columns = {
        "date": _partition_value_from_path(2).cast("date"),
        "coin": _partition_value_from_path(1),
        "is_small": F.col("_metadata.file_size") <= SMALL_FILE_BYTES,
    }
    small_files = (
        files.withColumns(file_columns)
        .where("is_small")
        .select(*LAKE_PARTITION_COLUMNS, "content")
    )
    stored = stored.withColumns(file_columns)
    large_file_ticks = stored.where("NOT is_small").drop("is_small")
    original_coin = F.when(
        F.col("coin") == _FALLBACK_COIN_PARTITION, F.col("odd_coin")
    ).otherwise(F.col("coin"))

    def read_days(date_filter: Column) -> DataFrame:
        df = large_file_ticks.where(date_filter).unionByName(
            decode_parquet(small_files.where(date_filter), _STORED_SCHEMA)
        )
        return df.withColumn("coin", original_coin).select(*LAKE_COLUMNS)

    return _restore_coin_names(stored), read_days


def count_lake(spark: SparkSession, path: str) -> int:
    """Count the rows in the lake, including those with a null coin or timestamp."""
    with override_settings(spark, SCAN_SETTINGS | _COUNT_SETTINGS):
        return read_stored_ticks(spark, path, **_NO_PARTITION_DISCOVERY).count()


def read_stored_ticks(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the lake as stored, without restoring fallback coin names. ``options`` are passed to the reader."""
    ParquetTable(spark, path, LAKE_PARTITION_COLUMNS).require_settled()
    root = StoragePath(spark, path)
    if not root.exists():
        return empty_frame(spark, _STORED_SCHEMA)
    reader = spark.read.options(**_FILE_OPTIONS, **options)
    if root.uri.startswith("file:"):
        # Vectored reads hide remote storage latency. On a local disk they only start extra threads for every file.
        reader = reader.option("parquet.hadoop.vectored.io.enabled", "false")
    # An explicit schema prevents a coin such as 007 from being inferred as a number.
    return reader.schema(_STORED_SCHEMA).parquet(path)


def _partition_value_from_path(levels_up: int) -> Column:
    """Extract the partition value from the directory ``levels_up`` above each row's file. Filters on it prune files."""
    dir_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -levels_up - 1), "/", 1
    )
    value = F.substring_index(dir_name, "=", -1)
    # The value is escaped twice, for the directory name and for the URI. Neither encodes a space as a plus sign.
    uri_decoded = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    unescaped = F.coalesce(
        F.try_url_decode(F.replace(uri_decoded, F.lit("+"), F.lit("%2B"))), uri_decoded
    )
    return F.when(value.contains("%"), unescaped).when(value != _NULL_PARTITION, value)


def _restore_coin_names(stored: DataFrame) -> DataFrame:
    # Use two scans rather than one expression, so that filters on the coin still prune partitions.
    fallback_ticks = stored.where(F.col("coin") == _FALLBACK_COIN_PARTITION).withColumn(
        "coin", F.col("odd_coin")
    )
    return (
        stored.where(~F.col("coin").eqNullSafe(_FALLBACK_COIN_PARTITION))
        .unionByName(fallback_ticks)
        .select(*LAKE_COLUMNS)
    )
