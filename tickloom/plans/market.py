"""Queries for market summaries and time-based price rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR
from tickloom.jobs.exports import export_candles
from tickloom.jobs.report import as_one_table, run_market_report
from tickloom.jobs.rollups import refresh_hourly_rollup, run_sql, write_rollup
from tickloom.operators import market, rollups
from tickloom.operators import market_index as index
from tickloom.operators.cleaning import clean_ticks, drop_invalid_prices, usable_ticks
from tickloom.operators.messages import parse_ticks
from tickloom.plans.inputs import (
    AS_OF,
    PERIOD_START,
    read_archived_ticks,
    load_lake,
    read_price_points,
)
from tickloom.sources.tables import read_table
from tickloom.workspace import new_workspace_path

HEATMAP_COINS = ("vorlith", "quenzar", "brimmok", "tessavorn", "ulmaric")

DAILY_ACTIVITY_SINCE = date(2024, 1, 1)
DAILY_ACTIVITY_QUERY = """
WITH counted AS (
    SELECT coin, date, count(*) AS ticks FROM raw_crypto WHERE date >= :since GROUP BY coin, date
), hours AS (
    SELECT coin, date, count(*) AS active_hours,
           min(rolling_avg_1h) AS lowest_avg_1h, max(rolling_avg_1h) AS highest_avg_1h
    FROM agg_1h WHERE date >= :since GROUP BY coin, date
)
SELECT coin, date, counted.ticks, active_hours, lowest_avg_1h, highest_avg_1h, rolling_avg_24h AS avg_24h
FROM counted JOIN hours USING (coin, date) JOIN agg_24h USING (coin, date)
"""


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a lake and run the three periodic reports over it."""
    reports = run_market_report(
        spark, load_lake(spark, data_dir), new_workspace_path(spark, "reports"), AS_OF
    )
    return as_one_table(spark, reports)


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins by mean market cap over the last 24 hours."""
    return market.top_market_cap(read_archived_ticks(spark, data_dir), AS_OF)


def high_change_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins whose price rose more than 10% between consecutive ticks in the last hour."""
    return market.high_change_coins(read_archived_ticks(spark, data_dir), AS_OF)


def sentiment_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between tick sentiment and tick return across all coins."""
    return market.sentiment_price_corr(read_archived_ticks(spark, data_dir))


def sentiment_price_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear regression of tick return on tick sentiment for each coin."""
    return market.sentiment_price_fit(read_archived_ticks(spark, data_dir))


def sentiment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each coin's tick returns into sentiment bins of width 0.1 for the scatter chart."""
    return market.sentiment_scatter(read_archived_ticks(spark, data_dir))


def list_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coins that have a valid price, to populate a market selector."""
    return market.list_coins(drop_invalid_prices(read_table(spark, data_dir, "ticks")))


def coin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's ticks, numbered in chronological order."""
    return market.coin_history(read_archived_ticks(spark, data_dir))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each coin."""
    return market.latest_price(read_archived_ticks(spark, data_dir))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and price change for each coin."""
    return market.market_snapshot(read_archived_ticks(spark, data_dir))


def recent_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high and low prices over each coin's last 24 ticks."""
    return market.recent_high_low(read_archived_ticks(spark, data_dir))


def rsi_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest RSI and whether it is overbought or oversold."""
    return market.rsi_signal(read_archived_ticks(spark, data_dir))


def dashboard_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price and price change, recent high and low, and RSI signal."""
    return market.market_panel(read_archived_ticks(spark, data_dir))


def market_cap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the largest coins' market caps for the heatmap, with one row per day and one column per coin."""
    return market.market_cap_matrix(read_archived_ticks(spark, data_dir), HEATMAP_COINS)


def daily_market_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap for each day, including market share and rank change."""
    return market.daily_market_cap_ranks(read_archived_ticks(spark, data_dir))


def agg_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write each coin's hourly mean price."""
    return write_rollup(
        rollups.agg_1h(read_archived_ticks(spark, data_dir)),
        new_workspace_path(spark, "warehouse"),
        "1h",
    )


def agg_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly and daily rollups, then return the mean price over a 24-hour window that slides hourly."""
    warehouse_path = new_workspace_path(spark, "warehouse")
    hourly_rollup = write_rollup(
        rollups.agg_1h(read_archived_ticks(spark, data_dir)), warehouse_path, "1h"
    )
    write_rollup(rollups.roll_up_to_24h(hourly_rollup), warehouse_path, "24h")
    return rollups.roll_up_to_24h(hourly_rollup, slide=HOUR)


def refresh_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's hourly rollup, merge in the live ticks, and return each row with its merge action."""
    warehouse_path = new_workspace_path(spark, "warehouse")
    write_rollup(
        rollups.agg_1h(read_archived_ticks(spark, data_dir)), warehouse_path, "1h"
    )
    live_ticks = usable_ticks(parse_ticks(read_table(spark, data_dir, "tick_messages")))
    return refresh_hourly_rollup(live_ticks, warehouse_path)


def join_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tick to its coin's mean price for the same hour."""
    ticks = read_price_points(spark, data_dir)
    return rollups.join_rollup(ticks, rollups.agg_1h(ticks))


def lake_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each coin's daily activity with a parameterized SQL query over the tick and rollup views."""
    ticks = clean_ticks(read_table(spark, data_dir, "ticks"))
    return run_sql(ticks, DAILY_ACTIVITY_QUERY, {"since": DAILY_ACTIVITY_SINCE})


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's ticks into candles for the five timeframes."""
    return rollups.resample(read_archived_ticks(spark, data_dir))


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each coin's candles for all timeframes with ten indicators as JSON records, then read them back."""
    return export_candles(
        read_table(spark, data_dir, "ticks"), new_workspace_path(spark, "candles")
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly cap-weighted market index, with counts of advancing and declining coins."""
    return index.market_index(read_archived_ticks(spark, data_dir))


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta and alpha relative to the market index."""
    return index.market_betas(read_archived_ticks(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all coins to a common hourly grid over the reporting period, with time-weighted prices."""
    return rollups.hourly_price_grid(
        read_archived_ticks(spark, data_dir), PERIOD_START, AS_OF
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's history for a chart 500 columns wide, preserving price spikes."""
    return rollups.chart_downsample(read_archived_ticks(spark, data_dir))
