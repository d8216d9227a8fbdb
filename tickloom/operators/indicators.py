"""Tick-level technical indicators, computed per coin.

All operators expect usable ticks and add columns. Window frames are row-based, not time-based.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import relative_change
from tickloom.operators.series import SAMPLES_PER_CHUNK, Series
from tickloom.operators.smoothing import Averages, Ema, Macd, smooth
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER

MA_WINDOWS = (7, 20, 50)
RSI_PERIOD = 14
BAND_PERIOD = 20

# Coins with fewer ticks than this get null indicators.
MIN_TICKS = 20


def indicator_names(ma_windows: Sequence[int] = MA_WINDOWS) -> list[str]:
    """Return the names of the indicator columns added by :func:`technical_indicators`."""
    return [
        *[f"ma_{n}" for n in ma_windows],
        "rsi",
        "bb_middle",
        "bb_upper",
        "bb_lower",
        *Macd.columns,
    ]


def add_changes(ticks: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute :func:`price_change` over ``window``, with a lookback of one row."""
    changes = {
        "delta": F.col("price") - F.col("_previous"),
        "pct_change": relative_change("price", "_previous"),
    }
    return (
        ticks.withColumn("_previous", F.lag("price").over(window))
        .withColumns(changes)
        .drop("_previous")
    )


def add_moving_averages(
    ticks: DataFrame, window: WindowSpec, periods: Sequence[int]
) -> DataFrame:
    """Compute :func:`moving_averages` over ``window``, with a lookback of ``max(periods) - 1`` rows."""
    return ticks.withColumns(
        {f"ma_{period}": _rolling_mean_price(window, period) for period in periods}
    )


def add_rsi(
    ticks: DataFrame, window: WindowSpec, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute :func:`rsi` over ``window``, with a lookback of ``period`` rows."""
    frame = window.rowsBetween(1 - period, 0)
    gains = F.sum(F.greatest(F.col("_move"), F.lit(0.0))).over(frame)
    losses = F.sum(F.greatest(-F.col("_move"), F.lit(0.0))).over(frame)
    rsi_expr = F.try_divide(100 * F.col("_gains"), F.col("_gains") + F.col("_losses"))
    return (
        ticks.withColumn("_move", F.col("price") - F.lag("price").over(window))
        .withColumns(
            {"_gains": gains, "_losses": losses, "_row": F.row_number().over(window)}
        )
        .withColumn("rsi", F.when(F.col("_row") >= period, rsi_expr))
        .drop("_move", "_gains", "_losses", "_row")
    )


def add_bands(
    ticks: DataFrame, window: WindowSpec, period: int = BAND_PERIOD, k: float = 2.0
) -> DataFrame:
    """Compute :func:`bollinger_bands` over ``window``, with a lookback of ``period - 1`` rows."""
    frame = window.rowsBetween(1 - period, 0)
    middle = F.when(
        F.row_number().over(window) >= period, _rolling_mean_price(window, period)
    )
    bands = {
        "bb_upper": F.col("bb_middle") + F.col("_width"),
        "bb_lower": F.col("bb_middle") - F.col("_width"),
    }
    return (
        ticks.withColumns(
            {"bb_middle": middle, "_width": k * F.stddev_samp("price").over(frame)}
        )
        .withColumns(bands)
        .drop("_width")
    )


def with_rolling_indicators(
    series: Series, ma_windows: Sequence[int] = MA_WINDOWS
) -> Series:
    """Add moving averages, RSI and Bollinger Bands in a single shuffle."""

    def add_indicators(ticks: DataFrame, window: WindowSpec) -> DataFrame:
        return add_bands(
            add_moving_averages(add_rsi(ticks, window), window, ma_windows), window
        )

    return series.trailing(max(*ma_windows, BAND_PERIOD, RSI_PERIOD), add_indicators)


def price_change(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Add the price change since the coin's previous tick: ``delta`` in dollars and ``pct_change`` as a fraction."""
    return Series.of(ticks, order=order).trailing(1, add_changes).result()


def moving_averages(ticks: DataFrame, windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """Add ``ma_N`` for each window size: the mean of the last N prices, or of all prices so far if there are fewer."""
    return (
        Series.of(ticks)
        .trailing(max(windows), lambda df, w: add_moving_averages(df, w, windows))
        .result()
    )


def rsi(ticks: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi``: gains as a percentage of total absolute price changes over the last ``period`` ticks.

    Uses simple sums, without Wilder's smoothing. The first tick counts as zero change, so the first
    value appears on tick ``period``. It is null if the price did not change within the window.
    """
    return (
        Series.of(ticks)
        .trailing(period, lambda df, window: add_rsi(df, window, period))
        .result()
    )


def bollinger_bands(
    ticks: DataFrame, period: int = BAND_PERIOD, k: float = 2.0
) -> DataFrame:
    """Add the mean of the last ``period`` prices and bands ``k`` sample standard deviations around it."""
    return (
        Series.of(ticks)
        .trailing(period, lambda df, window: add_bands(df, window, period, k))
        .result()
    )


def volatility(ticks: DataFrame, period: int = 20) -> DataFrame:
    """Add ``volatility``: the sample standard deviation of the last ``period`` returns, or null if there are fewer."""

    def add_volatility(df: DataFrame, window: WindowSpec) -> DataFrame:
        stddev = F.stddev_samp("pct_change").over(window.rowsBetween(1 - period, 0))
        volatility_expr = F.when(F.row_number().over(window) > period, stddev)
        return add_changes(df, window).select(
            *df.columns, volatility_expr.alias("volatility")
        )

    return Series.of(ticks).trailing(period, add_volatility).result()


def exponential_averages(
    ticks: DataFrame, emas: Mapping[str, Ema], column: str = "price"
) -> DataFrame:
    """Add one EMA column per entry of ``emas``, each computed over the coin's full history."""
    return smooth(Series.of(ticks), Averages(emas), column).result().drop("position")


def ema_recursive(ticks: DataFrame, column: str, span: int) -> DataFrame:
    """Add ``ema_<span>``, the recursive exponential moving average seeded with the first value."""
    return exponential_averages(ticks, {f"ema_{span}": Ema(span)}, column)


def ema_adjusted(ticks: DataFrame, column: str, span: int) -> DataFrame:
    """Add ``ema_adjusted_<span>``, the exponentially weighted mean of all values so far."""
    return exponential_averages(
        ticks, {f"ema_adjusted_{span}": Ema(span, adjust=True)}, column
    )


def macd(
    ticks: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    adjust: bool = False,
) -> DataFrame:
    """Add ``macd``, ``macd_signal`` and ``macd_histogram``."""
    return (
        smooth(Series.of(ticks), Macd(fast, slow, signal, adjust))
        .result()
        .drop("position")
    )


def technical_indicators(
    ticks: DataFrame,
    ma_windows: Sequence[int] = MA_WINDOWS,
    min_rows: int = MIN_TICKS,
    adjust: bool = False,
) -> DataFrame:
    """Add each tick's ``position`` in its coin's series, moving averages, RSI, Bollinger Bands and MACD.

    The indicator columns are null for coins with fewer than ``min_rows`` ticks.
    """
    result = with_all_indicators(Series.of(ticks), ma_windows, min_rows, adjust)
    return result.select(*ticks.columns, "position", *indicator_names(ma_windows))


def chart_series(ticks: DataFrame) -> DataFrame:
    """Build the dashboard chart series: price, volume, two moving averages, Bollinger Bands, RSI and adjusted MACD."""
    points = ticks.select(*PRICE_POINT_COLUMNS, "vol_24h")
    indicator_columns = ["ma_7", "ma_20", "bb_upper", "bb_lower", "rsi", *Macd.columns]
    return technical_indicators(points, ma_windows=(7, 20), adjust=True).select(
        *points.columns, *indicator_columns
    )


def with_all_indicators(
    series: Series,
    ma_windows: Sequence[int] = MA_WINDOWS,
    min_rows: int = MIN_TICKS,
    adjust: bool = False,
) -> DataFrame:
    """Compute :func:`technical_indicators` over any series with a ``price`` column."""
    rolling = with_rolling_indicators(series.share_context("price"), ma_windows)
    if min_rows <= SAMPLES_PER_CHUNK:
        # Every chunk of a split series has at least SAMPLES_PER_CHUNK rows, so a per-chunk count is sufficient.
        row_count = F.count("*").over(Window.partitionBy(*series.chunk_key))
        rolling = rolling.transform(lambda df: df.withColumn("_size", row_count))
    else:
        rolling = rolling.sized("_size")
    masked_columns = {
        name: F.when(F.col("_size") >= min_rows, F.col(name))
        for name in indicator_names(ma_windows)
    }
    return (
        smooth(rolling, Macd(adjust=adjust))
        .result()
        .withColumns(masked_columns)
        .drop("_size")
    )


def _rolling_mean_price(window: WindowSpec, period: int) -> Column:
    """Return the rolling mean price. Spark rescans the frame for each row, and ``sum`` is half the cost of ``avg``."""
    return F.sum("price").over(window.rowsBetween(1 - period, 0)) / F.least(
        F.row_number().over(window), F.lit(period)
    )
