"""Price range, drawdown and volatility metrics. All functions expect valid ticks."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import percentiles, relative_change
from tickloom.functions.times import DAY, shift, utc_date
from tickloom.operators.indicators import price_change
from tickloom.operators.rollups import hourly_bars
from tickloom.operators.series import Series
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import broadcast_if_small

# Sliding window event types, in processing order for events with the same timestamp.
_LEAVES, _ENTERS, _IS_READ = range(3)


def trailing_24h_stats(ticks: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour high, low and change at every tick, alongside the vendor's change.

    A sliding frame would rescan a day of ticks for each tick. Instead, the window is split at midnight
    into ticks that entered it today and ticks that expire later today. The first part uses a forward
    running min/max and the second a backward one, so the cost is a sort regardless of tick rate.
    """
    expiry = shift("timestamp", DAY)
    event_times = {
        _LEAVES: expiry,
        _ENTERS: F.col("timestamp"),
        _IS_READ: F.col("timestamp"),
    }
    event_structs = [
        F.struct(ts.alias("at"), F.lit(event).alias("event"))
        for event, ts in event_times.items()
    ]
    events = ticks.select(
        "seq", "coin", "price", "change_24h", F.inline(F.array(*event_structs))
    )
    events = events.withColumn("day", F.unix_date(utc_date("at")))
    day, price = F.col("day"), F.col("price")

    def when_event(event: int, rank: Column, value: Column) -> Column:
        return F.when(
            F.col("event") == event, F.struct(rank.alias("rank"), value.alias("value"))
        )

    def same_day_value(name: str) -> Column:
        return F.when(F.col(f"{name}.rank") == -day, F.col(f"{name}.value"))

    # The day is the first struct field, so the running maximum resets at each day boundary.
    forward_aggs = {
        "high_in": (F.max, when_event(_ENTERS, day, price)),
        "low_in": (F.max, when_event(_ENTERS, day, -price)),
        "base": (
            F.max,
            F.when(F.col("event") == _LEAVES, F.struct("at", "seq", "price")),
        ),
    }
    backward_aggs = {
        "high_out": (F.max, when_event(_LEAVES, -day, price)),
        "low_out": (F.max, when_event(_LEAVES, -day, -price)),
    }
    return (
        Series.of(events, order=["at", "event", "seq"])
        .running(forward_aggs)
        .running(backward_aggs, backwards=True)
        .result()
        .where(F.col("event") == _IS_READ)
        .select(
            "seq",
            "coin",
            F.col("at").alias("timestamp"),
            "price",
            F.greatest("high_in.value", same_day_value("high_out")).alias("high_24h"),
            (-F.greatest("low_in.value", same_day_value("low_out"))).alias("low_24h"),
            (100 * relative_change("price", "base.price")).alias("own_change_24h"),
            F.col("change_24h").alias("vendor_change_24h"),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, as a fraction of the prior peak, and when it recovered to that peak."""
    points = ticks.select(*PRICE_POINT_COLUMNS)
    peak_candidate = F.struct((-F.col("price")).alias("rank"), "timestamp", "price")
    with_peak = Series.of(points).running({"peak": (F.min, peak_candidate)}).result()
    drawdown = (F.col("peak.price") - F.col("price")) / F.col("peak.price")
    drawdown_details = F.struct(
        F.col("peak.price").alias("peak_price"),
        F.col("peak.timestamp").alias("peak_at"),
        F.col("price").alias("trough_price"),
        F.col("timestamp").alias("trough_at"),
        F.col("seq").alias("trough_seq"),
    )
    max_drawdowns = with_peak.groupBy("coin").agg(
        F.max(drawdown).alias("max_drawdown"),
        F.min_by(
            F.when(drawdown > 0, drawdown_details), F.struct(-drawdown, *TICK_ORDER)
        ).alias("fall"),
    )
    max_drawdowns = broadcast_if_small(
        max_drawdowns.select("coin", "max_drawdown", "fall.*")
    )
    trough_sort_key = F.struct(
        F.col("trough_at").alias("timestamp"), F.col("trough_seq").alias("seq")
    )
    is_recovered = (F.col("price") >= F.col("peak_price")) & (
        F.struct(*TICK_ORDER) > trough_sort_key
    )
    return (
        points.join(max_drawdowns, "coin")
        .groupBy(*max_drawdowns.columns)
        .agg(F.min(F.when(is_recovered, F.col("timestamp"))).alias("recovered_at"))
        .drop("trough_seq")
    )


def return_quantiles(
    ticks: DataFrame, percents: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each coin's tick returns."""
    returns = price_change(ticks.select(*PRICE_POINT_COLUMNS)).where(
        F.col("pct_change").isNotNull()
    )
    return returns.groupBy("coin").agg(
        F.count("*").alias("return_count"), *percentiles("pct_change", percents)
    )


def clipped_volatility(ticks: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Estimate each coin's baseline hourly volatility using iterative sigma clipping.

    Returns more than ``sigmas`` standard deviations from the mean are removed until none remain, so a
    large outlier cannot mask a smaller one. ``rounds`` counts the iterations that removed outliers. Each
    task receives one value per hour of a coin's history rather than its raw ticks.
    """

    def sigma_clip(pdf: pd.DataFrame) -> pd.DataFrame:
        inliers = np.sort(pdf["hourly_return"].to_numpy())
        rounds = 0
        while inliers[0] < inliers[-1]:
            in_bounds = np.abs(inliers - inliers.mean()) <= sigmas * inliers.std(ddof=1)
            if in_bounds.all():
                break
            inliers, rounds = inliers[in_bounds], rounds + 1
        stddev = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0
        return pd.DataFrame(
            [
                (
                    pdf["coin"].iloc[0],
                    len(inliers),
                    len(pdf) - len(inliers),
                    rounds,
                    inliers.mean(),
                    stddev,
                )
            ]
        )

    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could remove every return."
        )
    schema = "coin string, kept bigint, removed bigint, rounds int, mean_return double, volatility double"
    returns = hourly_bars(ticks).select("coin", "hourly_return").dropna()
    return (
        returns.groupBy("coin")
        .applyInPandas(sigma_clip, schema)
        .where(F.col("kept") + F.col("removed") >= 2)
    )
