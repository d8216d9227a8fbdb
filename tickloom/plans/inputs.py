"""Reporting period constants and input helpers shared by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.cleaning import clean_ticks, usable_ticks
from tickloom.schemas import PRICE_POINT_COLUMNS
from tickloom.sources.history import restore_directory
from tickloom.sources.lake import write_lake
from tickloom.sources.tables import read_table
from tickloom.workspace import new_workspace_path

PERIOD_START = datetime(2023, 12, 27, tzinfo=UTC)
LAST_WEEK_START = datetime(2024, 1, 24, tzinfo=UTC)
LAST_TWO_DAYS_START = datetime(2024, 1, 29, tzinfo=UTC)
LAST_DAY_START = datetime(2024, 1, 30, tzinfo=UTC)
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


def read_archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ticks from the archive."""
    return usable_ticks(read_table(spark, data_dir, "ticks"))


def read_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ticks from the archive, excluding the metric columns."""
    return read_archived_ticks(spark, data_dir).select(*PRICE_POINT_COLUMNS)


def load_lake(spark: SparkSession, data_dir: str) -> str:
    """Clean the archived ticks, write them to a new lake, and return its path."""
    lake_path = new_workspace_path(spark, "lake")
    write_lake(clean_ticks(read_table(spark, data_dir, "ticks")), lake_path)
    return lake_path


def restore_history(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived history files as a new directory, and return its location."""
    history_dir = new_workspace_path(spark, "history")
    restore_directory(read_table(spark, data_dir, "history_files"), history_dir)
    return history_dir
