"""Maintenance of the ``agg_1h`` and ``agg_24h`` rollup tables, and SQL queries over the rollups and the lake.

A warehouse is a directory containing the lake under ``raw`` alongside the two rollup tables.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.cleaning import usable_ticks, with_date
from tickloom.operators.rollups import agg_1h, pooled_mean, roll_up_to_24h
from tickloom.schemas import PRICE_POINT_COLUMNS
from tickloom.sources.lake import read_lake
from tickloom.sources.parquet import rebalance_for_write
from tickloom.sources.stored import ParquetTable
from tickloom.workspace import materialize


def get_lake_path(warehouse: str) -> str:
    """Return the path of the lake within ``warehouse``."""
    return f"{warehouse}/raw"


def get_rollup_table(spark: SparkSession, warehouse: str, period: str) -> ParquetTable:
    """Return the rollup table for ``period`` (``1h`` or ``24h``), partitioned by window start date."""
    return ParquetTable(spark, f"{warehouse}/agg_{period}", ["date"])


def with_window_date(rollup: DataFrame, period: str) -> DataFrame:
    """Add the ``date`` partition column, derived from the window start."""
    return rollup.withColumn("date", utc_date(f"window_start_{period}"))


def write_rollup(rollup: DataFrame, warehouse: str, period: str) -> DataFrame:
    """Overwrite the rollup table with ``rollup`` and return the stored rows."""
    table = get_rollup_table(rollup.sparkSession, warehouse, period)
    table.write(with_window_date(rollup, period))
    return table.read().drop("date")


def build_rollups(spark: SparkSession, warehouse: str) -> None:
    """Rebuild both rollups from the warehouse's lake."""
    hourly = write_rollup(
        agg_1h(usable_ticks(read_lake(spark, get_lake_path(warehouse)))),
        warehouse,
        "1h",
    )
    write_rollup(roll_up_to_24h(hourly), warehouse, "24h")


def refresh_hourly_rollup(new_ticks: DataFrame, warehouse: str) -> DataFrame:
    """Merge valid ticks, however late, into the hourly rollup table, rewriting only the affected date partitions.

    The table tracks messages processed since its last rebuild, so loads are idempotent and may overlap or arrive out of
    order. The daily rollup, if it exists, is refreshed for the same dates. Returns the full hourly rollup with the
    ``action`` this call took on each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    keys = ["coin", "window_start_1h"]

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(*keys, "window_end_1h", "date")
            .agg(
                pooled_mean("rolling_avg_1h", "ticks").alias("rolling_avg_1h"),
                F.sum("ticks").alias("ticks"),
            )
        )

    hourly, daily = (
        get_rollup_table(new_ticks.sparkSession, warehouse, period)
        for period in ("1h", "24h")
    )
    received_at = (
        F.col("received_at")
        if "received_at" in new_ticks.columns
        else F.lit(None).cast("timestamp")
    )
    input_ticks = materialize(
        new_ticks.select(*PRICE_POINT_COLUMNS, received_at.alias("received_at"))
    )
    unprocessed_ticks = materialize(hourly.unapplied(input_ticks, input_ticks.columns))
    hourly_updates = materialize(with_window_date(agg_1h(unprocessed_ticks), "1h"))
    hourly.merge(hourly_updates, merge_aggregates, receipts=unprocessed_ticks)
    if daily.exists:
        # Refresh every input date, in case an earlier run was interrupted between the hourly and daily writes.
        refresh_daily_rollup(hourly, daily, with_date(input_ticks))
    action = (
        F.when(F.col("added").isNull(), "unchanged")
        .when(F.col("added") == F.col("ticks"), "inserted")
        .otherwise("updated")
    )
    new_counts = hourly_updates.select(*keys, F.col("ticks").alias("added"))
    return (
        hourly.read()
        .join(new_counts, keys, "left")
        .select(*keys, "ticks", "rolling_avg_1h", action.alias("action"))
    )


def refresh_daily_rollup(
    hourly: ParquetTable, daily: ParquetTable, dates: DataFrame
) -> None:
    """Recompute the daily rollup from the hourly rollup for each ``date`` in ``dates``."""
    rollup = with_window_date(roll_up_to_24h(hourly.partitions_of(dates)), "24h")
    daily.replace_partitions(rebalance_for_write(rollup, daily.partition_by))


def register_views(ticks: DataFrame, warehouse: str | None = None) -> None:
    """Register cleaned ticks as the temporary view ``raw_crypto``, and their rollups as ``agg_1h`` and ``agg_24h``.

    Each rollup is read from ``warehouse`` if it exists there, and derived otherwise. All three views have a ``date``
    column, and filtering on it prunes partitions in either case.
    """

    def read_or_derive(period: str, derived: DataFrame) -> DataFrame:
        table = (
            get_rollup_table(ticks.sparkSession, warehouse, period)
            if warehouse
            else None
        )
        return (
            table.read().select(*derived.columns) if table and table.exists else derived
        )

    hourly = read_or_derive("1h", agg_1h(usable_ticks(ticks), keep=["date"]))
    ticks.createOrReplaceTempView("raw_crypto")
    hourly.createOrReplaceTempView("agg_1h")
    read_or_derive(
        "24h", roll_up_to_24h(hourly, keep=["date"])
    ).createOrReplaceTempView("agg_24h")


def run_sql(
    ticks: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run ``statement`` against the tick and rollup views. Named parameters (``:name``) are bound as values.

    Spark errors from an invalid statement propagate unchanged.
    """
    register_views(ticks, warehouse)
    return ticks.sparkSession.sql(statement, args=dict(parameters or {}))
