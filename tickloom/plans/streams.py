"""Queries that replay an archived table through a streaming job and return the job's output.

Stateful jobs receive the table in two batches and are stopped and restarted between them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import at_last_tick
from tickloom.jobs.dashboard import refresh_dashboard
from tickloom.jobs.rollups import get_rollup_table
from tickloom.operators.frames import union_all
from tickloom.operators.quotes import SOURCES
from tickloom.operators.rollups import candles
from tickloom.plans.inputs import LAST_DAY_START
from tickloom.schemas import TICK_FIELDS
from tickloom.sources.lake import LAKE_PARTITION_COLUMNS, read_lake
from tickloom.sources.tables import SCHEMAS, read_table, read_tables, get_table_path
from tickloom.sources.topics import FolderTopic, read_tick_stream
from tickloom.streaming import aggregates, ingest
from tickloom.streaming.candles import CandleStream
from tickloom.streaming.holding import HeldTickJob
from tickloom.streaming.ordered import AlertStream, IndicatorStream
from tickloom.streaming.replay import replay, split_by_time
from tickloom.workspace import new_workspace_path

# Arrival timestamp column for each table.
_ARRIVAL_TIME_COLUMNS = {
    "tick_messages": "received_at",
    "price_responses": "polled_at",
    "posts": "created",
    "trades": "timestamp",
}


def _split_replay_batches(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return split_by_time(
        read_table(spark, data_dir, table), _ARRIVAL_TIME_COLUMNS[table], LAST_DAY_START
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, start: Callable[..., StreamingQuery]
) -> str:
    """Replay the table through ``start(stream_df, output_dir, checkpoint_dir)`` and return the output directory."""
    root = new_workspace_path(spark, "stream")
    output_dir = f"{root}/output"
    checkpoint_dir = f"{root}/progress"
    replay(
        _split_replay_batches(spark, data_dir, table),
        f"{root}/inbox",
        lambda stream_df: start(stream_df, output_dir, checkpoint_dir, every=None),
    )
    return output_dir


def _make_full_replay_job[Job: HeldTickJob](
    spark: SparkSession, data_dir: str, kind: type[Job]
) -> Job:
    root = new_workspace_path(spark, "stream")
    topic = FolderTopic(f"{root}/topic")
    job = kind(spark, f"{root}/output", f"{root}/progress")
    first_batch_df, second_batch_df = _split_replay_batches(
        spark, data_dir, "tick_messages"
    )
    topic.publish(first_batch_df)
    job.start(topic.stream(spark), every=None).awaitTermination()
    topic.publish(second_batch_df)
    job.finish(topic.stream(spark))
    return job


def lake_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages in two batches, refresh the dashboard from the lake after each, and summarize its views."""
    root = new_workspace_path(spark, "dashboard")
    topic = FolderTopic(f"{root}/topic")
    lake_dir = f"{root}/lake"
    summaries = []
    latest_indicators = [
        at_last_tick(indicator).alias(indicator)
        for indicator in ("ma_20", "bb_upper", "bb_lower", "macd")
    ]
    for refresh_number, messages_df in enumerate(
        _split_replay_batches(spark, data_dir, "tick_messages"), 1
    ):
        topic.publish(messages_df)
        ingest.start_ingest(
            topic.stream(spark), lake_dir, f"{root}/progress", every=None
        ).awaitTermination()
        views = refresh_dashboard(spark, lake_dir, f"{root}/refresh-{refresh_number}")
        summaries.append(
            views["coins"]
            .join(views["market_panel"].drop("price_change"), "coin")
            .join(views["charts"].groupBy("coin").agg(*latest_indicators), "coin")
            .join(
                views["alerts"].groupBy("coin").agg(F.count("*").alias("alerts")),
                "coin",
                "left",
            )
            .fillna({"alerts": 0})
            .select(F.lit(refresh_number).alias("refresh"), "*")
        )
    return union_all(summaries)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ticks in the lake after the ingest stream has consumed the whole topic."""
    root = new_workspace_path(spark, "ingest")
    messages_df = read_tick_stream(spark, get_table_path(data_dir, "tick_messages"))
    ingest.start_ingest(
        messages_df, f"{root}/lake", f"{root}/progress", every=None
    ).awaitTermination()
    return read_lake(spark, f"{root}/lake")


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream three times, the last with no new data, and count rows and messages per lake partition."""
    root = new_workspace_path(spark, "ingest")

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        return ingest.start_ingest(
            messages_df, f"{root}/lake", f"{root}/progress", every=None
        )

    replay(
        _split_replay_batches(spark, data_dir, "tick_messages"),
        f"{root}/topic",
        start_query,
    )
    start_query(read_tick_stream(spark, f"{root}/topic")).awaitTermination()
    return (
        read_lake(spark, f"{root}/lake")
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("ticks"),
            F.count_distinct("seq").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def debug_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message decoded by the debug tap, before any cleaning."""
    root = new_workspace_path(spark, "tap")
    messages_df = read_tick_stream(spark, get_table_path(data_dir, "tick_messages"))
    query = ingest.start_debug_tap(
        messages_df,
        f"{root}/progress",
        every=None,
        sink="parquet",
        path=f"{root}/decoded",
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["ticks"]).parquet(f"{root}/decoded")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's cleaned, deduplicated ticks."""
    return read_lake(
        spark, _replay_table(spark, data_dir, "tick_messages", ingest.start_dedupe)
    ).select(*TICK_FIELDS)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technical indicators for every on-time tick in the stream."""
    return _make_full_replay_job(spark, data_dir, IndicatorStream).read()


def stream_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RSI and price-jump alerts raised by the stream."""
    return _make_full_replay_job(spark, data_dir, AlertStream).read()


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly and daily rollups maintained by the stream."""
    warehouse_dir = _replay_table(
        spark, data_dir, "tick_messages", aggregates.start_rollups
    )

    def read_rollup(period: str) -> DataFrame:
        columns = [
            F.col(f"{name}_{period}").alias(name)
            for name in ("window_start", "window_end", "rolling_avg")
        ]
        rollup_df = get_rollup_table(spark, warehouse_dir, period).read()
        return rollup_df.select(
            F.lit(period).alias("period"), "coin", *columns, "ticks"
        )

    return union_all(map(read_rollup, ("1h", "24h")))


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's 15-minute candles, plus ``is_late`` candles for ticks that arrived after the window closed."""
    job = _make_full_replay_job(spark, data_dir, CandleStream)
    late_candles_df = candles(job.read_late(), job.length)
    return (
        job.read()
        .withColumn("is_late", F.lit(False))
        .union(late_candles_df.withColumn("is_late", F.lit(True)))
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price from the price board after all messages are processed."""
    output_dir = _replay_table(
        spark, data_dir, "tick_messages", aggregates.start_price_board
    )
    return aggregates.read_price_board(spark, output_dir)


def stream_consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's consensus price, combining the aggregator and exchange response streams."""
    lookup_dfs = read_tables(spark, data_dir, "coins", "markets")

    def start_query(
        responses_df: DataFrame, output_dir: str, checkpoint_dir: str, every: None
    ) -> StreamingQuery:
        streams = [responses_df.where(F.col("source") == source) for source in SOURCES]
        return aggregates.start_consensus_prices(
            *streams, *lookup_dfs, output_dir, checkpoint_dir, every
        )

    return aggregates.read_consensus_prices(
        spark, _replay_table(spark, data_dir, "price_responses", start_query)
    )


def stream_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's hourly sentiment, aggregated from posts scored as they arrive."""
    lexicon_df = read_table(spark, data_dir, "lexicon")

    def start_query(
        posts_df: DataFrame, output_dir: str, checkpoint_dir: str, every: None
    ) -> StreamingQuery:
        return aggregates.start_hourly_sentiment(
            posts_df, lexicon_df, output_dir, checkpoint_dir, every
        )

    return aggregates.read_hourly_sentiment(
        spark, _replay_table(spark, data_dir, "posts", start_query)
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's holdings and cash flow from a trade stream that contains duplicates."""
    return aggregates.read_positions(
        spark, _replay_table(spark, data_dir, "trades", aggregates.start_positions)
    )
