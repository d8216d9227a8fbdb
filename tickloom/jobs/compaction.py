"""Compaction of the small files created by appends to the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import TICK_ORDER
from tickloom.sources.lake import (
    LAKE_PARTITION_COLUMNS,
    STORED_COLUMNS,
    is_streaming_sink,
    read_stored_ticks,
)
from tickloom.sources.stored import ParquetTable, filter_matching_partitions
from tickloom.workspace import broadcast_if_small


class CompactionError(RuntimeError):
    """Raised when the compacted and source row counts differ. The lake is left unchanged."""


def compact_lake(
    spark: SparkSession,
    lake: str,
    rows_per_file: int = 1_000_000,
    before: date | None = None,
    into: str | None = None,
) -> None:
    """Rewrite the dates that need compaction, with at most ``ceil(rows / rows_per_file)`` files per coin and date.

    Partitions are replaced only after their row counts are validated, and an interrupted run is safe to retry.
    Concurrent appends to the same dates are not allowed; ``before`` excludes that date and all later ones.

    With ``into``, the lake is left unchanged and a compacted copy at that path is refreshed. This is the only way to
    compact a streaming sink, because the sink's metadata log references its files by name.
    """
    if is_streaming_sink(spark, into or lake):
        raise ValueError(
            f"The lake at {into or lake} belongs to a stream; compact it into another location."
        )
    target_table = ParquetTable(spark, into or lake, LAKE_PARTITION_COLUMNS)
    target_table.settle()
    ticks = read_stored_ticks(spark, lake)
    if before is not None:
        ticks = ticks.where(F.col("date") < before)
    stats = broadcast_if_small(_count_rows_and_files(ticks))
    files_needed = F.ceil(F.col("count") / rows_per_file)
    if into:
        to_compact = stats.join(
            _count_rows_and_files(read_stored_ticks(spark, into)),
            ["folder", "count"],
            "left_anti",
        )
    else:
        to_compact = stats.where(F.col("files") > files_needed)
    dates = to_compact.select("folder.date")
    if dates.isEmpty():
        return

    def validate_row_counts(rewritten: DataFrame) -> None:
        # Listing the lake's files again also detects concurrent appends.
        source = filter_matching_partitions(
            ticks if into else read_stored_ticks(spark, lake), dates, "date"
        )
        signed = rewritten.withColumn("sign", F.lit(1)).unionByName(
            source.withColumn("sign", F.lit(-1))
        )
        if (
            mismatch := signed.groupBy(*LAKE_PARTITION_COLUMNS)
            .agg(F.sum("sign").alias("surplus"))
            .where("surplus != 0")
            .first()
        ):
            raise CompactionError(
                f"The row count of {mismatch.coin} on {mismatch.date} is off by {mismatch.surplus}."
            )

    compacted = (
        filter_matching_partitions(ticks, dates, "date")
        .withColumn("folder", F.struct(*LAKE_PARTITION_COLUMNS))
        .join(stats, "folder")
        .repartition("folder", F.pmod(F.xxhash64(*TICK_ORDER), files_needed))
        .select(*STORED_COLUMNS)
        .sortWithinPartitions(*LAKE_PARTITION_COLUMNS, *TICK_ORDER)
    )
    target_table.replace_partitions(compacted, validate_row_counts)


def _count_rows_and_files(df: DataFrame) -> DataFrame:
    row_locations = df.select(
        F.struct(*LAKE_PARTITION_COLUMNS).alias("folder"),
        F.input_file_name().alias("file"),
    )
    counts_by_file = row_locations.groupBy("folder", "file").count()
    return counts_by_file.groupBy("folder").agg(
        F.sum("count").alias("count"), F.count("*").alias("files")
    )
