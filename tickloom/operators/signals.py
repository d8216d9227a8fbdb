"""Trading signal detection: alerts, anomalies, crossovers and breakouts. All functions expect valid ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import relative_change
from tickloom.functions.text import rsi_zone
from tickloom.functions.times import HOUR, shift
from tickloom.operators.asof import asof_join
from tickloom.operators.indicators import (
    BAND_PERIOD,
    RSI_PERIOD,
    add_bands,
    add_changes,
    add_moving_averages,
    add_rsi,
)
from tickloom.operators.series import Series
from tickloom.operators.smoothing import Macd, smooth
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import materialize

JUMP_THRESHOLD = 0.10

# One extra row is needed to compare each tick's RSI with the previous tick's.
ALERT_LOOKBACK = RSI_PERIOD + 1

# Differences below this fraction of the price are rounding noise and are treated as zero.
_NOISE_TOLERANCE = 1e-9


def with_alerts(series: Series, jump: float = JUMP_THRESHOLD) -> Series:
    """Add an ``alerts`` array column with a (reason, value) struct for each alert the tick triggers."""

    def add_alerts(ticks: DataFrame, window: WindowSpec) -> DataFrame:
        zone, change = F.col("zone"), F.col("pct_change")
        entered_zone = (zone != "Neutral") & ~zone.eqNullSafe(F.lag(zone).over(window))
        reason = F.when(zone == "Overbought", "overbought").otherwise("oversold")
        alerts = F.array(
            F.when(
                entered_zone,
                F.struct(reason.alias("reason"), F.col("rsi").alias("value")),
            ),
            F.when(
                change > jump,
                F.struct(F.lit("price_jump").alias("reason"), change.alias("value")),
            ),
        )
        zones_df = add_rsi(add_changes(ticks, window), window).withColumn(
            "zone", rsi_zone("rsi")
        )
        return zones_df.select(*ticks.columns, F.array_compact(alerts).alias("alerts"))

    return series.trailing(ALERT_LOOKBACK, add_alerts)


def trade_alerts(ticks: DataFrame, jump: float = JUMP_THRESHOLD) -> DataFrame:
    """Return one row per alert: a coin's RSI entering the overbought or oversold zone, or a price jump.

    A ``price_jump`` is a return greater than ``jump``. ``value`` holds that return, or the RSI for RSI alerts.
    """
    alerts_df = with_alerts(
        Series.of(ticks.select(*PRICE_POINT_COLUMNS)), jump
    ).result()
    return alerts_df.select(*PRICE_POINT_COLUMNS, F.inline("alerts"))


def price_anomalies(
    ticks: DataFrame, period: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Return ticks whose absolute price z-score exceeds ``z_threshold``.

    The baseline is the mean and sample standard deviation of the preceding ``period`` ticks.
    """

    def add_baseline(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback = window.rowsBetween(-period, -1)
        mean = F.when(
            F.row_number().over(window) > period, F.avg("price").over(lookback)
        )
        return df.withColumns(
            {
                "baseline_mean": mean,
                "baseline_stddev": F.stddev_samp("price").over(lookback),
            }
        )

    z_score = F.try_divide(
        F.col("price") - F.col("baseline_mean"), F.col("baseline_stddev")
    )
    scored_df = (
        Series.of(ticks)
        .trailing(period, add_baseline)
        .result()
        .withColumn("z_score", z_score)
    )
    return scored_df.where(F.abs("z_score") > z_threshold)


def indicator_crossovers(ticks: DataFrame, short: int = 7, long: int = 20) -> DataFrame:
    """Return ticks where the short moving average crosses the long one, or the MACD crosses its signal line.

    Each direction is compared with the last non-null direction, so touching a line and reversing does not
    count as a crossover. Crossovers before a coin's ``long``-th tick are excluded.
    """
    diffs = {
        "ma": F.col(f"ma_{short}") - F.col(f"ma_{long}"),
        "macd": F.col("macd_histogram"),
    }
    sides = {
        name: _threshold_label(diff, -diff, "up", "down")
        for name, diff in diffs.items()
    }
    states = {
        name: F.when(side.isNotNull(), F.struct("position", side.alias("side")))
        for name, side in sides.items()
    }
    crossovers = [
        F.when(
            side != F.col(f"last_{name}.side"),
            F.struct(F.lit(name).alias("indicator"), side.alias("direction")),
        )
        for name, side in sides.items()
    ]
    series = Series.of(ticks.select(*PRICE_POINT_COLUMNS))
    ma_series = series.trailing(
        long, lambda df, window: add_moving_averages(df, window, (short, long))
    )
    return (
        smooth(ma_series, Macd())
        .pin()
        .running(
            {f"last_{name}": (F.max, state) for name, state in states.items()},
            include_current=False,
        )
        .result()
        .where(F.col("position") >= long)
        .select(*PRICE_POINT_COLUMNS, F.inline(F.array(*crossovers)))
        .where(F.col("indicator").isNotNull())
    )


def crossover_returns(ticks: DataFrame, short: int = 7, long: int = 20) -> DataFrame:
    """Backtest holding each coin only while its short moving average is above the long one.

    Each tick's signal sets the position until the next tick, which avoids look-ahead bias. Fees are ignored;
    ``entries`` counts the buys that would incur them. ``holding_return`` is the buy-and-hold return.
    """

    def apply_strategy(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_above = F.col(f"ma_{short}") - F.col(
            f"ma_{long}"
        ) > _NOISE_TOLERANCE * F.col("price")
        ma_df = add_moving_averages(df, window, (short, long)).withColumn(
            "row", F.row_number().over(window)
        )
        signals_df = ma_df.withColumn("wanted", is_above & (F.col("row") >= long))
        log_return = F.log(F.col("price") / F.lag("price").over(window))
        return signals_df.withColumns(
            {"held": F.lag("wanted", 1, False).over(window), "growth": log_return}
        )

    def compound_returns(log_return: Column) -> Column:
        return F.expm1(F.coalesce(F.sum(log_return), F.lit(0.0)))

    return (
        Series.of(ticks.select(*PRICE_POINT_COLUMNS))
        .trailing(long, apply_strategy)
        .result()
        .groupBy("coin")
        .agg(
            F.count_if(F.col("wanted") & ~F.col("held")).alias("entries"),
            F.count_if("held").alias("ticks_held"),
            compound_returns(F.when(F.col("held"), F.col("growth"))).alias(
                "signal_return"
            ),
            compound_returns(F.col("growth")).alias("holding_return"),
        )
    )


def bollinger_breakouts(
    ticks: DataFrame, period: int = BAND_PERIOD, k: float = 2.0
) -> DataFrame:
    """Return one row per run of consecutive ticks above the upper or below the lower Bollinger band."""

    def mark_run_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        side = _threshold_label(
            F.col("price") - F.col("bb_upper"),
            F.col("bb_lower") - F.col("price"),
            "above",
            "below",
        )
        labelled_df = add_bands(df, window, period, k).select(
            *df.columns, side.alias("side")
        )
        is_start = ~F.col("side").eqNullSafe(F.lag("side").over(window))
        return labelled_df.withColumn(
            "start", F.when(is_start, F.struct(*TICK_ORDER))
        ).where(F.col("side").isNotNull())

    breakouts = (
        Series.of(ticks.select(*PRICE_POINT_COLUMNS))
        .trailing(period, mark_run_starts)
        .pin()
    )
    return (
        breakouts.running({"start": (F.max, F.col("start"))})
        .result()
        .groupBy(
            F.col("start.seq").alias("first_seq"),
            "coin",
            "side",
            F.col("start.timestamp").alias("started_at"),
        )
        .agg(
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("ticks"),
            F.when(F.col("side") == "above", F.max("price"))
            .otherwise(F.min("price"))
            .alias("extreme_price"),
        )
    )


def rsi_signal_outcomes(
    ticks: DataFrame, horizons: Sequence[int] = (1, 24)
) -> DataFrame:
    """Aggregate forward returns by coin, RSI signal and horizon in hours.

    Each forward return is measured from the signal to the coin's first tick at or after the horizon.
    """

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        signal = F.when(F.row_number().over(window) >= RSI_PERIOD, rsi_zone("rsi"))
        return (
            add_rsi(df, window)
            .withColumn("signal", signal)
            .where(F.col("signal").isNotNull())
        )

    prices_df = ticks.select(*PRICE_POINT_COLUMNS)
    signals_df = materialize(
        Series.of(prices_df).trailing(RSI_PERIOD, compute_signals).result().drop("rsi")
    )
    targets = [
        F.struct(
            F.lit(n).alias("horizon_hours"), shift("timestamp", n * HOUR).alias("due")
        )
        for n in horizons
    ]
    targets_df = signals_df.select(
        "coin", "seq", "price", "signal", F.inline(F.array(*targets))
    )
    forward_return = relative_change("later.price", "price")
    return (
        asof_join(
            targets_df,
            prices_df,
            key="coin",
            at="due",
            order=TICK_ORDER,
            name="later",
            forward=True,
        )
        .where(F.col("later").isNotNull())
        .groupBy("coin", "signal", "horizon_hours")
        .agg(
            F.count("*").alias("outcomes"),
            F.avg(forward_return).alias("mean_return"),
            F.avg((forward_return > 0).cast("double")).alias("share_up"),
        )
    )


def _threshold_label(
    diff_above: Column, diff_below: Column, above_label: str, below_label: str
) -> Column:
    tolerance = _NOISE_TOLERANCE * F.col("price")
    return F.when(diff_above > tolerance, above_label).when(
        diff_below > tolerance, below_label
    )
