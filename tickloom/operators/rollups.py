"""Price aggregations by period: rollups, candles, the hourly grid and chart downsampling. All expect valid ticks.

Longer periods are built from hourly rows, so the ticks are aggregated only once. Each coin has at most one
such row per hour regardless of its tick rate, so windows partitioned by coin are safe from skew.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import at_first_tick, at_last_tick
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import (
    DAY,
    HOUR,
    floor_time,
    to_epoch_hour,
    hour_start,
    timestamp_or_now,
    to_interval_string,
    to_micros,
    month_start,
    week_start,
)
from tickloom.operators.series import Series
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import broadcast_if_small

# Maps each candle timeframe to a function that truncates a timestamp to the start of its period.
TIMEFRAMES = {
    "1H": lambda time: floor_time(time, HOUR),
    "4H": lambda time: floor_time(time, 4 * HOUR),
    "1D": lambda time: floor_time(time, DAY),
    "1W": week_start,
    "1M": month_start,
}


def time_window(
    time_col: str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Build a tumbling or sliding time window with an inclusive start and an exclusive end."""
    return F.window(
        time_col, to_interval_string(duration), to_interval_string(slide or duration)
    )


def pooled_mean(mean_col: str, count_col: str) -> Column:
    """Return an aggregate that combines (mean, count) rows into a count-weighted mean."""
    return F.sum(F.col(mean_col) * F.col(count_col)) / F.sum(count_col)


def agg_1h(
    ticks: DataFrame, slide: timedelta | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each coin's mean price and tick count per 1-hour window, sliding by ``slide`` if given.

    The ``keep`` columns are added to the grouping keys so that later filters on them are pushed down to the scan.
    """
    grouped = ticks.groupBy("coin", time_window("timestamp", HOUR, slide), *keep)
    return _select_rollup_columns(
        grouped.agg(F.avg("price").alias("mean"), F.count("*").alias("ticks")),
        "1h",
        keep,
    )


def roll_up_to_24h(
    hourly: DataFrame, slide: timedelta | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the hourly rollup into 24-hour windows, weighting each hour by its tick count."""
    if slide is not None and slide % HOUR:
        raise ValueError("A 24-hour window can only slide by whole hours.")
    grouped = hourly.groupBy("coin", time_window("window_start_1h", DAY, slide), *keep)
    daily = grouped.agg(
        pooled_mean("rolling_avg_1h", "ticks").alias("mean"),
        F.sum("ticks").alias("ticks"),
    )
    return _select_rollup_columns(daily, "24h", keep)


def agg_24h(ticks: DataFrame, slide: timedelta | None = None) -> DataFrame:
    """Compute each coin's mean price and tick count per 24-hour window, sliding by ``slide`` if given."""
    return roll_up_to_24h(agg_1h(ticks), slide)


def join_rollup(ticks: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join ticks to the tumbling hourly rollup on coin and hour."""
    keyed = ticks.withColumn("window_start_1h", floor_time("timestamp", HOUR))
    joined = keyed.join(broadcast_if_small(hourly), ["coin", "window_start_1h"], "left")
    return joined.select(*keyed.columns, "window_end_1h", "rolling_avg_1h")


def candles(ticks: DataFrame, duration: timedelta) -> DataFrame:
    """Build OHLC candles per coin and period, taking the last value of the ``vol_24h`` gauge. Supports streaming."""
    aggregates = {
        "open": at_first_tick("price"),
        "high": F.max("price"),
        "low": F.min("price"),
        "close": at_last_tick("price"),
        "vol_24h": at_last_tick("vol_24h"),
        "ticks": F.count("*"),
    }
    return (
        ticks.groupBy("coin", time_window("timestamp", duration))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select("coin", F.col("window.start").alias("period_start"), *aggregates)
    )


def resample(
    ticks: DataFrame, timeframes: Sequence[str] = tuple(TIMEFRAMES)
) -> DataFrame:
    """Build :func:`candles` for several calendar timeframes at once."""
    if unknown := sorted(set(timeframes) - set(TIMEFRAMES)):
        raise ValueError(
            f"Unknown timeframes {unknown}; choose from {list(TIMEFRAMES)}."
        )
    hourly = candles(ticks, HOUR).withColumnRenamed("period_start", "hour")
    periods = [
        F.struct(
            F.lit(t).alias("timeframe"), TIMEFRAMES[t]("hour").alias("period_start")
        )
        for t in timeframes
    ]
    return (
        hourly.select("*", F.inline(F.array(*periods)))
        .groupBy("timeframe", "coin", "period_start")
        .agg(
            F.min_by("open", "hour").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "hour").alias("close"),
            F.max_by("vol_24h", "hour").alias("vol_24h"),
            F.sum("ticks").alias("ticks"),
        )
    )


def hourly_bars(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``close``, ``hourly_return`` and any ``extra_aggs`` per coin and epoch ``hour``.

    The return is null if the previous hour has no close; it is never computed across a gap.
    """
    grouped = ticks.groupBy("coin", to_epoch_hour("timestamp").alias("hour"))
    bars = grouped.agg(at_last_tick("price").alias("close"), *extra_aggs)
    return bars.withColumn(
        "hourly_return", relative_change("close", value_at_hour_offset("close", -1))
    )


def hourly_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Build a per-coin range window over hourly bars, with offsets in hours rather than rows."""
    return (
        Window.partitionBy("coin")
        .orderBy("hour")
        .rangeBetween(start_offset, end_offset)
    )


def value_at_hour_offset(column: str, offset: int) -> Column:
    """Return ``column`` from the coin's bar exactly ``offset`` hours later, or null if that bar is missing."""
    return F.max(column).over(hourly_range_window(offset, offset))


def hourly_price_grid(ticks: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row per coin and hour from ``start`` up to ``end``, omitting hours before the coin's first tick.

    Gaps are forward-filled. ``time_weighted_price`` weights each price by how long it was in effect, so uneven
    polling cannot bias it.
    """
    hour = F.col("hour")
    coin_window = Window.partitionBy("coin").orderBy("hour")
    first_hour = F.greatest(hour, to_epoch_hour(timestamp_or_now(start)))
    last_hour = (
        F.least(F.lead(hour).over(coin_window), to_epoch_hour(timestamp_or_now(end)))
        - 1
    )
    has_ticks = F.col("grid_hour") == hour
    return (
        _time_weighted_hours(ticks.where(F.col("timestamp") < timestamp_or_now(end)))
        .withColumns({"first": first_hour, "last": last_hour})
        .where(F.col("first") <= F.col("last"))
        .withColumn("grid_hour", F.explode(F.sequence("first", "last")))
        .select(
            "coin",
            hour_start(F.col("grid_hour")).alias("hour_start"),
            F.when(has_ticks, F.col("ticks")).otherwise(0).alias("ticks"),
            "close",
            F.when(has_ticks, F.col("time_weighted_price"))
            .otherwise(F.col("close"))
            .alias("time_weighted_price"),
        )
    )


def chart_downsample(ticks: DataFrame, num_buckets: int = 500) -> DataFrame:
    """Downsample each coin to the first, last, lowest and highest tick in each of ``num_buckets`` equal time buckets.

    This is M4 aggregation (Jugel et al., VLDB 2014): at one pixel per bucket, the line chart matches the full data.
    """
    tick_micros = F.unix_micros("timestamp")
    spans = ticks.groupBy("coin").agg(
        F.min(tick_micros).alias("origin"),
        (F.max(tick_micros) - F.min(tick_micros) + 1).alias("span"),
    )
    elapsed = tick_micros - F.col("origin")
    bucket = F.coalesce(
        F.call_function(
            "div", F.try_multiply(elapsed, F.lit(num_buckets)), F.col("span")
        ),
        F.call_function(
            "div", elapsed.cast("decimal(20)") * num_buckets, F.col("span")
        ),
    )
    point = F.struct(*TICK_ORDER, "price")
    extremes = [
        F.min_by(point, F.struct(price, *TICK_ORDER))
        for price in (F.col("price"), -F.col("price"))
    ]
    return (
        ticks.join(broadcast_if_small(spans), "coin")
        .groupBy("coin", bucket.cast("int").alias("bucket"))
        .agg(
            F.array_distinct(F.array(F.min(point), F.max(point), *extremes)).alias(
                "points"
            )
        )
        .select("coin", "bucket", F.inline("points"))
        .select(*PRICE_POINT_COLUMNS, "bucket")
    )


def _select_rollup_columns(
    rollup: DataFrame, period: str, keep: Sequence[str]
) -> DataFrame:
    return rollup.select(
        "coin",
        F.col("window.start").alias(f"window_start_{period}"),
        F.col("window.end").alias(f"window_end_{period}"),
        F.col("mean").alias(f"rolling_avg_{period}"),
        "ticks",
        *keep,
    )


def _time_weighted_hours(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average price for each coin and hour that has ticks.

    The interval before each tick uses the previous price, and the remainder of the hour uses the close.
    """
    tick_micros = F.unix_micros("timestamp")

    def add_previous_tick(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "standing": F.lag("price").over(window),
                "since": F.lag(tick_micros).over(window),
            }
        )

    hour_start_micros = F.col("hour") * to_micros(HOUR)
    duration_micros = F.when(
        F.col("since").isNotNull(), tick_micros - F.greatest("since", hour_start_micros)
    )
    close = at_last_tick("price")
    remaining_micros = hour_start_micros + to_micros(HOUR) - F.max(tick_micros)
    weighted_sum = (
        F.coalesce(F.sum(F.col("standing") * duration_micros), F.lit(0.0))
        + close * remaining_micros
    )
    return (
        Series.of(ticks.select(*PRICE_POINT_COLUMNS))
        .trailing(1, add_previous_tick)
        .result()
        .withColumn("hour", to_epoch_hour("timestamp"))
        .groupBy("coin", "hour")
        .agg(
            F.count("*").alias("ticks"),
            close.alias("close"),
            (
                weighted_sum
                / (F.coalesce(F.sum(duration_micros), F.lit(0)) + remaining_micros)
            ).alias("time_weighted_price"),
        )
    )
