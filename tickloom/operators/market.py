"""Market analytics: rankings, latest prices and sentiment correlation. All functions expect cleaned ticks."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import at_last_tick
from tickloom.functions.numbers import (
    clamp,
    correlation,
    mask_incomplete_pairs,
    relative_change,
    has_variation,
)
from tickloom.functions.text import rsi_zone
from tickloom.functions.times import DAY, HOUR, as_utc, utc_date
from tickloom.operators.cleaning import select_coins
from tickloom.operators.indicators import MIN_TICKS, RSI_PERIOD, add_rsi, price_change
from tickloom.operators.series import Series, first_rows
from tickloom.operators.signals import JUMP_THRESHOLD
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import materialize

# Maximum number of coins in an IN filter. Above this, the filter is skipped and all coins are scanned.
_MAX_IN_FILTER_COINS = 1000


def list_coins(ticks: DataFrame) -> DataFrame:
    """Return the distinct coins, excluding nulls and empty strings."""
    return ticks.select("coin").where(F.col("coin") != "").distinct()


def coin_history(ticks: DataFrame, coins: Sequence[str] | None = None) -> DataFrame:
    """Return the ticks for ``coins`` (default: all), numbered from oldest to newest in ``position``."""
    return (
        Series.of(ticks if coins is None else select_coins(ticks, coins))
        .numbered()
        .result()
    )


def top_market_cap(
    ticks: DataFrame, as_of: datetime | None = None, hours: int = 24, n: int = 10
) -> DataFrame:
    """Return the top ``n`` coins by mean market cap since ``hours`` before ``as_of`` (default: now)."""
    recent_ticks = _filter_since(ticks, _hours_before(as_of, hours))
    avg_caps = recent_ticks.groupBy("coin").agg(
        F.avg("market_cap").alias("avg_market_cap")
    )
    return avg_caps.orderBy(F.desc("avg_market_cap"), "coin").limit(n)


def high_change_coins(
    ticks: DataFrame,
    as_of: datetime | None = None,
    hours: int = 1,
    threshold: float = JUMP_THRESHOLD,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Find coins with a tick return above ``threshold`` since ``hours`` before ``as_of``. Price drops are ignored.

    The first return is computed against the coin's preceding tick, regardless of its age. If ``ticks`` already has a
    ``pct_change`` column, that is used instead.
    """
    start = _hours_before(as_of, hours)
    recent_ticks = _filter_since(ticks, start)
    if "pct_change" not in ticks.columns:
        recent_ticks = price_change(_with_previous_ticks(ticks, start, order), order)
    max_changes = recent_ticks.groupBy("coin").agg(
        F.max("pct_change").alias("max_pct_change")
    )
    return max_changes.where(F.col("max_pct_change") > threshold)


def sentiment_price_corr(
    ticks: DataFrame, by: Sequence[str] = (), order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Compute the correlation between sentiment and tick return, overall or per group; null where undefined."""
    corr = correlation("sentiment", "pct_change")
    return (
        _with_returns(ticks, order).groupBy(*by).agg(corr.alias("sentiment_price_corr"))
    )


def sentiment_price_fit(ticks: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares regression of tick return on sentiment for each coin."""
    sentiment, tick_return = mask_incomplete_pairs("sentiment", "pct_change")
    slope = F.when(
        has_variation(sentiment),
        F.try_divide(F.covar_pop(sentiment, tick_return), F.var_pop(sentiment)),
    )
    return (
        _with_returns(ticks)
        .groupBy("coin")
        .agg(
            F.count(tick_return).alias("pairs"),
            correlation("sentiment", "pct_change").alias("correlation"),
            slope.alias("slope"),
            (F.avg(tick_return) - slope * F.avg(sentiment)).alias("intercept"),
        )
    )


def sentiment_scatter(ticks: DataFrame, bins_per_unit: int = 10) -> DataFrame:
    """Bin ticks by sentiment and summarize the returns per coin and bin."""
    bin_start = F.floor(clamp("sentiment", 1.0) * bins_per_unit) / bins_per_unit
    return (
        _with_returns(ticks)
        .where(F.col("pct_change").isNotNull())
        .groupBy("coin", bin_start.alias("sentiment_from"))
        .agg(
            F.count("*").alias("ticks"),
            F.avg("pct_change").alias("mean_return"),
            F.min("pct_change").alias("lowest_return"),
            F.max("pct_change").alias("highest_return"),
        )
    )


def latest_ticks(ticks: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` ticks per coin; ``age`` is 1 for the most recent."""
    return first_rows(
        ticks, ["coin"], [F.desc(name) for name in TICK_ORDER], n, rank="age"
    )


def latest_price(ticks: DataFrame) -> DataFrame:
    """Return the latest price for each coin."""
    return ticks.groupBy("coin").agg(at_last_tick("price").alias("latest_price"))


def latest_price_change_columns(price: Column, previous_price: Column) -> list[Column]:
    """Build ``latest_price`` and its dollar and percent change columns; both changes are 0 without a previous price."""
    previous_price = F.coalesce(previous_price, price)
    return [
        price.alias("latest_price"),
        (price - previous_price).alias("price_change"),
        (relative_change(price, previous_price) * 100).alias("price_change_pct"),
    ]


def market_panel(
    ticks: DataFrame, window_size: int = 24, high: float = 70, low: float = 30
) -> DataFrame:
    """Return each coin's latest price change, high and low over the last ``window_size`` ticks, RSI and RSI signal.

    The high and low are null for a single tick. The RSI and its signal are null with fewer than ``MIN_TICKS`` ticks.
    """
    window = Window.partitionBy("coin").orderBy(*TICK_ORDER)
    rolling_window = window.rowsBetween(1 - window_size, 0)
    tick_count = F.row_number().over(window)
    recent_ticks = latest_ticks(
        ticks.select(*PRICE_POINT_COLUMNS), max(window_size, MIN_TICKS, RSI_PERIOD + 1)
    )
    metrics = add_rsi(recent_ticks, window).select(
        "coin",
        "age",
        *latest_price_change_columns(F.col("price"), F.lag("price").over(window)),
        F.when(tick_count > 1, F.max("price").over(rolling_window)).alias(
            "recent_high"
        ),
        F.when(tick_count > 1, F.min("price").over(rolling_window)).alias("recent_low"),
        F.when(tick_count >= MIN_TICKS, F.col("rsi")).alias("rsi"),
        F.when(tick_count >= MIN_TICKS, rsi_zone("rsi", high, low)).alias("rsi_signal"),
    )
    return metrics.where(F.col("age") == 1).drop("age")


def market_snapshot(ticks: DataFrame) -> DataFrame:
    """Return each coin's latest price and its change from the previous tick."""
    return market_panel(ticks).select(
        "coin", "latest_price", "price_change", "price_change_pct"
    )


def recent_high_low(ticks: DataFrame, window_size: int = 24) -> DataFrame:
    """Return the high and low over the last ``window_size`` ticks for each coin with at least two ticks."""
    return (
        market_panel(ticks, window_size)
        .select("coin", "recent_high", "recent_low")
        .dropna()
    )


def rsi_signal(ticks: DataFrame, high: float = 70, low: float = 30) -> DataFrame:
    """Return each coin's latest RSI and its zone."""
    return market_panel(ticks, high=high, low=low).select("coin", "rsi", "rsi_signal")


def daily_market_caps(ticks: DataFrame) -> DataFrame:
    """Compute the mean market cap per day and coin."""
    return ticks.groupBy(utc_date("timestamp").alias("date"), "coin").agg(
        F.avg("market_cap").alias("avg_market_cap")
    )


def market_cap_matrix(ticks: DataFrame, coins: Sequence[str]) -> DataFrame:
    """Pivot daily mean market caps to one column per coin in ``coins``, summing the rest into ``other_coins``."""
    cap, coin = F.col("avg_market_cap"), F.col("coin")
    coin_columns = [F.max(F.when(coin == name, cap)).alias(name) for name in coins]
    other_total = F.sum(F.when(~coin.isin(list(coins)), cap)).alias("other_coins")
    return daily_market_caps(ticks).groupBy("date").agg(*coin_columns, other_total)


def daily_market_cap_ranks(ticks: DataFrame) -> DataFrame:
    """Rank coins by market cap each day, with their market share and rank improvement since the previous day."""
    date_window = Window.partitionBy("date")
    previous_day_window = (
        Window.partitionBy("coin").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    )
    total_cap = F.sum("avg_market_cap").over(date_window)
    ranked = daily_market_caps(ticks).withColumns(
        {
            "rank": F.row_number().over(
                date_window.orderBy(F.desc("avg_market_cap"), "coin")
            ),
            "share": F.when(total_cap > 0, F.col("avg_market_cap") / total_cap),
        }
    )
    return ranked.withColumn(
        "rank_change", F.max("rank").over(previous_day_window) - F.col("rank")
    )


def _with_returns(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    return ticks if "pct_change" in ticks.columns else price_change(ticks, order)


def _hours_before(as_of: datetime | None, hours: int) -> datetime:
    return as_utc(as_of or datetime.now(UTC)) - hours * HOUR


def _filter_since(ticks: DataFrame, start: datetime) -> DataFrame:
    recent_ticks = ticks.where(F.col("timestamp") >= start)
    # Also filter on date to enable partition pruning; Spark cannot infer this from the timestamp predicate.
    return (
        recent_ticks.where(F.col("date") >= start.date())
        if "date" in ticks.columns
        else recent_ticks
    )


def _with_previous_ticks(
    ticks: DataFrame, start: datetime, order: Sequence[str]
) -> DataFrame:
    """Return the ticks at or after ``start``, plus the last earlier tick for each of their coins.

    That tick is almost always within the preceding day, so older history is scanned only for coins where it is not.
    """
    columns = list(dict.fromkeys([*order, "price"]))
    recent_ticks = _filter_since(ticks, start - DAY)
    missing_previous = (
        recent_ticks.groupBy("coin")
        .agg(F.min("timestamp").alias("first"))
        .where(F.col("first") >= start)
    )
    lookup_coins = [
        row["coin"] for row in missing_previous.take(_MAX_IN_FILTER_COINS + 1)
    ]
    older_ticks = ticks.where(F.col("timestamp") < start - DAY)
    if len(lookup_coins) <= _MAX_IN_FILTER_COINS:
        older_ticks = select_coins(older_ticks, lookup_coins)
    candidates = recent_ticks.where(F.col("timestamp") < start).unionByName(older_ticks)
    previous_ticks = (
        candidates.groupBy("coin")
        .agg(F.max(F.struct(*columns)).alias("tick"))
        .select("coin", "tick.*")
    )
    return (
        _filter_since(ticks, start)
        .select("coin", *columns)
        .unionByName(materialize(previous_ticks))
    )
