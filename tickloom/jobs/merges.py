"""Upserts of corrections and redelivered data into stored tables. Interrupted jobs are safe to retry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.cleaning import usable_ticks, with_date
from tickloom.operators.listings import (
    ARCHIVE_KEY,
    merge_archive_rows,
    flatten_posts,
    parse_listings,
    to_archive_rows,
)
from tickloom.schemas import TICK_FIELDS, TICK_NUMERIC_FIELDS
from tickloom.sources.stored import ParquetTable
from tickloom.workspace import broadcast_if_small, materialize

TICK_KEY = ["coin", "timestamp"]
ARCHIVE_COLUMNS = (
    *ARCHIVE_KEY,
    "title",
    "text",
    "created",
    "first_seen",
    "last_seen",
    "sightings",
)


def write_latest_ticks(ticks: DataFrame, path: str) -> None:
    """Write the last valid tick received for each coin and timestamp, partitioned by date."""
    ParquetTable(ticks.sparkSession, path, ["date"]).write(
        _deduplicate_ticks(ticks, "seq")
    )


def upsert_history(records: DataFrame, path: str) -> DataFrame:
    """Upsert history records into the tick table at ``path``, rewriting only the date partitions that change.

    Records are deduplicated by coin and timestamp, keeping the one from the most recently modified file and breaking
    ties by the greatest values. Returns the full table with the ``action`` this call took on each row:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    table = ParquetTable(records.sparkSession, path, ["date"])
    table.settle()
    updates = broadcast_if_small(_deduplicate_ticks(records, "modified_at"))
    existing = table.read() if table.exists else updates.limit(0)
    old_values = existing.join(updates, TICK_KEY, "left_semi").select(
        *TICK_KEY, _tick_values_struct().alias("before")
    )
    action = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != _tick_values_struct(), "updated"
    )
    with_action = updates.join(old_values, TICK_KEY, "left").select(
        *updates.columns, action.alias("action")
    )
    changed_rows = broadcast_if_small(with_action.where(F.col("action").isNotNull()))
    table.upsert(changed_rows.drop("action"), TICK_KEY)
    merged = table.read().join(
        changed_rows.select(*TICK_KEY, "action"), TICK_KEY, "left"
    )
    return merged.select(*TICK_FIELDS, "action").fillna({"action": "unchanged"})


def upsert_post_archive(responses: DataFrame, path: str) -> DataFrame:
    """Upsert forum responses into the archive at ``path``, which has one current row per coin and link.

    The archive tracks processed responses, so loads are idempotent and may overlap or arrive out of order. A post
    stays in the partition for its ``first_seen`` date at insertion, and a load rewrites only the partitions of the
    posts it contains. Returns the full archive.
    """

    def merge_posts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_archive_rows(existing.unionByName(updates), keep=["filed_on"])

    table = ParquetTable(responses.sparkSession, path, ["filed_on"])
    new_response_ids = materialize(
        table.unapplied(responses.select("response_id"), ["response_id"])
    )
    posts = to_archive_rows(
        flatten_posts(
            parse_listings(responses.join(new_response_ids, "response_id", "left_semi"))
        )
    )
    partition_date = utc_date("first_seen")
    if table.exists:
        posts = posts.join(
            table.read().select(*ARCHIVE_KEY, "filed_on"), list(ARCHIVE_KEY), "left"
        )
        partition_date = F.coalesce("filed_on", partition_date)
    table.merge(
        posts.withColumn("filed_on", partition_date), merge_posts, new_response_ids
    )
    return table.read().select(*ARCHIVE_COLUMNS)


def _tick_values_struct() -> Column:
    return F.struct(*TICK_NUMERIC_FIELDS)


def _deduplicate_ticks(ticks: DataFrame, order_by: str) -> DataFrame:
    latest = (
        usable_ticks(ticks)
        .groupBy(*TICK_KEY)
        .agg(F.max(F.struct(order_by, *TICK_NUMERIC_FIELDS)).alias("best"))
    )
    return with_date(latest.select(*TICK_KEY, "best.*").select(*TICK_FIELDS))
