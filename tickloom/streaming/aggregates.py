"""Streaming jobs that maintain aggregate tables. Late data updates the aggregates, with no limit on lateness."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.text import sentiment_label
from tickloom.functions.times import HOUR, floor_time, to_epoch_hour, utc_date
from tickloom.jobs.rollups import (
    refresh_daily_rollup,
    get_rollup_table,
    with_window_date,
)
from tickloom.operators.cleaning import usable_ticks
from tickloom.operators.ledger import HOLDING_KEY, positions
from tickloom.operators.market import latest_price_change_columns, latest_ticks
from tickloom.operators.messages import parse_ticks
from tickloom.operators.quotes import POLL_KEY, flatten_quotes, poll_prices
from tickloom.operators.rollups import agg_1h, pooled_mean
from tickloom.operators.sentiment import deduplicate_posts, score_sentiment
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.session import override_settings
from tickloom.sources.stored import ParquetTable
from tickloom.streaming.sinks import DEFAULT_INTERVAL, start_foreach_batch_sink
from tickloom.workspace import cached

# Accounts are range-partitioned by ID, so a batch rewrites only buckets with trades, and new accounts add new buckets.
ACCOUNTS_PER_BUCKET = 100_000

_PRICE_COLUMNS = ("aggregator_price", "exchange_price", "price")

# Spark disables AQE in the micro-batches of a stateful stream, so writes are not rebalanced by partition column:
# every state partition would write a file to every output partition.
_BATCH_WRITE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def start_rollups(
    messages: DataFrame,
    warehouse: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the warehouse's hourly and daily rollups. The state has one row per coin and hour."""
    hourly, daily = (
        get_rollup_table(messages.sparkSession, warehouse, period)
        for period in ("1h", "24h")
    )

    def upsert_batch(changed_hours: DataFrame, _: int) -> None:
        with cached(changed_hours):
            changes = with_window_date(changed_hours, "1h")
            hourly.upsert(changes, ["coin", "window_start_1h"])
            refresh_daily_rollup(hourly, daily, changes)

    hourly_aggregates = agg_1h(usable_ticks(parse_ticks(messages)))
    return start_foreach_batch_sink(
        hourly_aggregates, upsert_batch, hourly.path, progress, every, mode="update"
    )


def start_price_board(
    messages: DataFrame,
    board: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a price board with one row per coin holding its two latest ticks, which late ticks can replace."""
    table = ParquetTable(messages.sparkSession, board, ["part"])
    latest_two = F.slice(
        F.sort_array(F.flatten(F.collect_list("ticks")), asc=False), 1, 2
    ).alias("ticks")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        tick_arrays = latest_ticks(batch, 2).select(
            "coin", F.array(F.struct(*TICK_ORDER, "price")).alias("ticks")
        )
        return tick_arrays.groupBy("coin", F.lit("all").alias("part")).agg(latest_two)

    ticks = usable_ticks(parse_ticks(messages)).select(*PRICE_POINT_COLUMNS)
    return start_foreach_batch_sink(
        ticks,
        _make_idempotent_upsert(table, aggregate_batch, ["coin", "part"], [latest_two]),
        board,
        progress,
        every,
    )


def read_price_board(spark: SparkSession, board: str) -> DataFrame:
    """Read the latest price and price change for each coin."""
    latest = F.get("ticks", 0)
    previous = F.get("ticks", 1)
    columns = [latest["seq"].alias("seq"), latest["timestamp"].alias("timestamp")]
    return (
        ParquetTable(spark, board)
        .read()
        .select(
            "coin",
            *columns,
            *latest_price_change_columns(latest["price"], previous["price"]),
        )
    )


def start_consensus_prices(
    aggregator: DataFrame,
    exchange: DataFrame,
    coins: DataFrame,
    markets: DataFrame,
    prices: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain one price per poll from the aggregator and exchange response streams, updated when a retry arrives.

    The streams are unioned and grouped by poll rather than joined, so a poll has a price as soon as either responds.
    """
    table = ParquetTable(aggregator.sparkSession, prices, ["hour"])

    def upsert_batch(changed_polls: DataFrame, _: int) -> None:
        with override_settings(changed_polls.sparkSession, _BATCH_WRITE_SETTINGS):
            table.upsert(
                changed_polls.withColumn("hour", to_epoch_hour("polled_at")), POLL_KEY
            )

    polls = poll_prices(
        flatten_quotes(aggregator.unionByName(exchange)), coins, markets
    )
    return start_foreach_batch_sink(
        polls.select(*POLL_KEY, *_PRICE_COLUMNS),
        upsert_batch,
        prices,
        progress,
        every,
        mode="update",
    )


def read_consensus_prices(spark: SparkSession, prices: str) -> DataFrame:
    """Read the polls with a non-null price. A failed retry can reset a poll's price to null."""
    return (
        ParquetTable(spark, prices)
        .read()
        .where(F.col("price").isNotNull())
        .select(*POLL_KEY, *_PRICE_COLUMNS)
    )


def start_hourly_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    table: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain hourly sentiment per coin. Each post is scored once, no matter how late its duplicates arrive."""
    key = ["coin", "hour_start", "date"]
    agg_exprs = [
        F.sum("posts").alias("posts"),
        pooled_mean("mean_sentiment", "posts").alias("mean_sentiment"),
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
    ]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        label = sentiment_label("sentiment")
        post_metrics = score_sentiment(
            batch, lexicon, keep=["post_id", "coin", "created"]
        ).select(
            "coin",
            floor_time("created", HOUR).alias("hour_start"),
            utc_date("created").alias("date"),
            F.lit(1).alias("posts"),
            F.col("sentiment").alias("mean_sentiment"),
            (label == "Positive").cast("int").alias("positive"),
            (label == "Negative").cast("int").alias("negative"),
        )
        return post_metrics.groupBy(*key).agg(*agg_exprs)

    upsert_batch = _make_idempotent_upsert(
        ParquetTable(posts.sparkSession, table, ["date"]),
        aggregate_batch,
        key,
        agg_exprs,
    )
    return start_foreach_batch_sink(
        deduplicate_posts(posts.where(F.col("created").isNotNull())),
        upsert_batch,
        table,
        progress,
        every,
    )


def read_hourly_sentiment(spark: SparkSession, table: str) -> DataFrame:
    """Read the post count, mean sentiment, and positive and negative counts per coin and hour."""
    return ParquetTable(spark, table).read().drop("date", "batch")


def start_positions(
    trades: DataFrame,
    table: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain one position per account and coin, deduplicating redelivered trades."""
    positions_table = ParquetTable(trades.sparkSession, table, ["bucket"])

    def upsert_batch(changed_positions: DataFrame, _: int) -> None:
        bucket = F.call_function("div", F.col("account_id"), F.lit(ACCOUNTS_PER_BUCKET))
        positions_table.upsert(
            changed_positions.withColumn("bucket", bucket), HOLDING_KEY
        )

    return start_foreach_batch_sink(
        positions(trades), upsert_batch, table, progress, every, mode="update"
    )


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """Read the net amount, cash flow, trade count and last trade per account and coin."""
    return ParquetTable(spark, table).read().drop("bucket")


def _make_idempotent_upsert(
    table: ParquetTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    key: list[str],
    agg_exprs: Sequence[Column],
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that merges ``aggregate_batch(batch)`` into ``table`` on ``key`` using ``agg_exprs``.

    Each row stores the ID of the last batch merged into it in ``batch``, so replaying that batch has no effect.
    """

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unapplied = updates.join(existing, [*key, "batch"], "left_anti")
        return (
            existing.unionByName(unapplied)
            .groupBy(*key)
            .agg(*agg_exprs, F.max("batch").alias("batch"))
        )

    return lambda batch, batch_id: table.merge(
        aggregate_batch(batch).withColumn("batch", F.lit(batch_id).cast("long")),
        merge_aggregates,
    )
