"""Queries for tick ingestion and data lake maintenance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import compaction, merges, publishing
from tickloom.jobs.flow import run_flow
from tickloom.jobs.report import as_one_table
from tickloom.operators import cleaning, messages, quality
from tickloom.plans.inputs import AS_OF, read_archived_ticks, load_lake, restore_history
from tickloom.schemas import TICK_FIELDS
from tickloom.sources import history
from tickloom.sources.lake import (
    LAKE_PARTITION_COLUMNS,
    count_lake,
    read_lake,
    write_lake,
)
from tickloom.sources.tables import read_table, get_table_path
from tickloom.sources.topics import FolderTopic, read_tick_stream
from tickloom.streaming.ingest import read_quarantine, start_quarantine
from tickloom.streaming.replay import split_by_time
from tickloom.workspace import new_workspace_path

SLICE_COINS = ("vorlith", "quenzar", "007", "no-such-coin")
SLICE_DATES = (date(2024, 1, 10), date(2024, 1, 30))

FLOW_INTERVAL = timedelta(minutes=5)


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored message into the seven tick fields."""
    return messages.parse_ticks(read_table(spark, data_dir, "tick_messages"))


def drop_invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived ticks that have a valid price."""
    return cleaning.drop_invalid_prices(read_table(spark, data_dir, "ticks"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing metrics in the archived ticks with 0."""
    return cleaning.fill_defaults(read_table(spark, data_dir, "ticks"))


def with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the lake's ``date`` partition column to the archived ticks."""
    return cleaning.with_date(read_table(spark, data_dir, "ticks"))


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tick records from the CSV files in the history directory."""
    return history.read_history_csv(spark, restore_history(spark, data_dir)).select(
        *TICK_FIELDS
    )


def read_history_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tick records from the JSON Lines files in the history directory."""
    return history.read_history_jsonl(spark, restore_history(spark, data_dir)).select(
        *TICK_FIELDS
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the history directory, then read back and parse its messages."""
    topic = FolderTopic(new_workspace_path(spark, "topic"))
    publishing.backfill(spark, restore_history(spark, data_dir), topic)
    return messages.parse_ticks(topic.read(spark)).select(*TICK_FIELDS)


def produce_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a tick for each stored poll, then read back and parse the messages."""
    topic = FolderTopic(new_workspace_path(spark, "topic"))
    publishing.produce(spark, data_dir, topic)
    return messages.parse_ticks(topic.read(spark)).select(*TICK_FIELDS)


def scheduled_ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two pipeline runs five minutes apart and return the second report with the lake's row count."""
    history_dir = restore_history(spark, data_dir)
    base_dir = new_workspace_path(spark, "flow")
    topic = FolderTopic(f"{base_dir}/topic")
    lake_path = f"{base_dir}/lake"
    run_times = (AS_OF - FLOW_INTERVAL, AS_OF)
    message_batches = split_by_time(
        read_table(spark, data_dir, "tick_messages"), "received_at", run_times[0]
    )
    for as_of, live_messages in zip(run_times, message_batches):
        topic.publish(live_messages)
        reports = run_flow(
            spark,
            history_dir,
            topic,
            lake_path,
            f"{base_dir}/progress",
            f"{base_dir}/reports",
            as_of,
        )
    row_count_df = spark.range(1).select(
        F.lit("lake_rows").alias("report"),
        F.lit(1).alias("rank"),
        F.lit(float(count_lake(spark, lake_path))).alias("value"),
    )
    return as_one_table(spark, reports).unionByName(
        row_count_df, allowMissingColumns=True
    )


def lake_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a lake, then read back only the selected coin and date partitions."""
    lake_df = read_lake(spark, load_lake(spark, data_dir))
    return cleaning.select_dates(
        cleaning.select_coins(lake_df, SLICE_COINS), *SLICE_DATES
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct cleaned ticks of the live messages and the history files, with each feed's copies."""
    history_df = history.read_archived_history(
        read_table(spark, data_dir, "history_files")
    )
    return cleaning.count_feed_copies(
        *map(cleaning.clean_ticks, (parse_ticks(spark, data_dir), history_df))
    )


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's ticks, merge the history files into them, and show what happened to each row."""
    table_path = new_workspace_path(spark, "current-ticks")
    merges.write_latest_ticks(read_table(spark, data_dir, "ticks"), table_path)
    return merges.upsert_history(
        history.read_archived_history(read_table(spark, data_dir, "history_files")),
        table_path,
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each topic partition to a lake, compact the lake, and return statistics for each lake partition."""
    lake_path = new_workspace_path(spark, "lake")
    ticks = cleaning.with_date(cleaning.usable_ticks(parse_ticks(spark, data_dir)))
    topic_partitions = (
        read_table(spark, data_dir, "tick_messages")
        .agg(F.collect_set("topic_partition"))
        .first()[0]
    )
    for partition in topic_partitions:
        write_lake(ticks.where(F.col("topic_partition") == partition), lake_path)
    compaction.compact_lake(spark, lake_path)
    return (
        read_lake(spark, lake_path)
        .withColumn("file", F.input_file_name())
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("ticks"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.avg("price").alias("avg_price"),
            F.count_distinct("file").alias("files"),
        )
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    base_dir = new_workspace_path(spark, "quarantine")
    stream = read_tick_stream(spark, get_table_path(data_dir, "tick_messages"))
    start_quarantine(
        stream, f"{base_dir}/messages", f"{base_dir}/progress", every=None
    ).awaitTermination()
    return read_quarantine(spark, f"{base_dir}/messages").select(
        "seq", "received_at", "reason", "value_bytes"
    )


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid prices, default-filled rows, duplicate timestamps and out-of-order ticks per day and coin."""
    return quality.tick_quality_report(read_table(spark, data_dir, "ticks"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages longer than one hour, including ongoing ones."""
    return quality.feed_gaps(read_archived_ticks(spark, data_dir), AS_OF)


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the lag from event time to topic arrival, to help choose watermark delays."""
    return quality.ingest_lag_quantiles(parse_ticks(spark, data_dir))
