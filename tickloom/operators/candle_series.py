"""Technical indicators over candles rather than ticks."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_or_now, utc_date
from tickloom.operators.indicators import indicator_names, with_all_indicators
from tickloom.operators.rollups import TIMEFRAMES, resample
from tickloom.operators.series import Series


def candle_indicators(
    ticks: DataFrame,
    timeframes: Sequence[str] = tuple(TIMEFRAMES),
    start: date | None = None,
    end: date | None = None,
    adjust: bool = False,
) -> DataFrame:
    """Resample usable ticks into candles and compute the ten indicators on close prices per coin and timeframe.

    Periods without ticks are skipped. The date range from ``start`` to ``end`` selects overlapping candles without
    affecting their values. A series has at most one candle per hour of history, so it does not need chunking.
    """
    candles = resample(ticks, timeframes).select(
        "timeframe", "coin", "period_start", "open", "high", "low", "close"
    )
    series = Series.whole(
        candles.withColumn("price", F.col("close")),
        ["timeframe", "coin"],
        ["period_start"],
    )
    result = with_all_indicators(series, adjust=adjust).select(
        *candles.columns, *indicator_names()
    )
    if start is not None:
        start_ts = timestamp_or_now(datetime.combine(start, time()))
        period_starts = [
            F.when(F.col("timeframe") == name, TIMEFRAMES[name](start_ts))
            for name in timeframes
        ]
        result = result.where(F.col("period_start") >= F.coalesce(*period_starts))
    return result if end is None else result.where(utc_date("period_start") <= end)
