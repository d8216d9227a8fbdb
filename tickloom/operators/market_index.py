"""An hourly cap-weighted market index and per-coin betas against it. Both expect cleaned ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import at_last_tick
from tickloom.functions.numbers import correlation, relative_change, has_variation
from tickloom.functions.times import hour_start
from tickloom.operators.rollups import hourly_bars
from tickloom.workspace import broadcast_if_small, materialize


def market_index(ticks: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute the cap-weighted market return and the advancer and decliner counts for each hour that has ticks.

    A coin joins the index in the hour after its first market cap. Its price and cap are forward-filled through gaps.
    """
    return _compute_index(_hourly_bars_with_cap(ticks), base).drop("hour")


def market_betas(ticks: DataFrame, min_hours: int = 3) -> DataFrame:
    """Compute the least-squares regression of each coin's hourly return on the index return, and their correlation.

    A ``beta`` of 2 means twice the market's move; ``alpha`` is the mean hourly return not explained by the market.
    """
    bars = _hourly_bars_with_cap(ticks)
    index_returns = (
        _compute_index(bars).where(F.col("members") > 0).select("hour", "index_return")
    )
    slope = F.try_divide(
        F.covar_pop("hourly_return", "index_return"), F.var_pop("index_return")
    )
    beta = F.when(has_variation("index_return"), slope)
    return (
        bars.where(F.col("hourly_return").isNotNull())
        .join(broadcast_if_small(index_returns), "hour")
        .groupBy("coin")
        .agg(
            F.count("*").alias("hours"),
            beta.alias("beta"),
            (F.avg("hourly_return") - beta * F.avg("index_return")).alias("alpha"),
            correlation("hourly_return", "index_return").alias("correlation"),
        )
        .where(F.col("hours") >= min_hours)
    )


def _hourly_bars_with_cap(ticks: DataFrame) -> DataFrame:
    return materialize(
        hourly_bars(
            ticks, at_last_tick("market_cap", F.col("market_cap") > 0).alias("cap")
        )
    )


def _compute_index(bars: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute the index from hourly bars. In hours without a bar, a coin keeps its last cap and has a return of 0."""
    # These unpartitioned windows process only one row per hour of history.
    hour_window = Window.orderBy("hour")
    hours = (
        bars.select("hour")
        .distinct()
        .withColumn("step", F.row_number().over(hour_window))
    )
    hours = broadcast_if_small(
        hours.withColumn("steps", F.count("*").over(Window.partitionBy()))
    )

    coin_window = Window.partitionBy("coin").orderBy("hour")
    cap_intervals = bars.join(hours, "hour").select(
        "step",
        F.coalesce(F.lead("step").over(coin_window), "steps").alias("until"),
        F.last("cap", ignorenulls=True).over(coin_window).alias("cap"),
        F.coalesce(
            relative_change(F.lead("close").over(coin_window), "close"), F.lit(0.0)
        ).alias("next_return"),
    )
    hourly_return = F.when(
        F.col("step") == F.col("until"), F.col("next_return")
    ).otherwise(0.0)
    hourly_totals = (
        cap_intervals.where(F.col("cap").isNotNull() & (F.col("step") < F.col("until")))
        .withColumn("step", F.explode(F.sequence(F.col("step") + 1, "until")))
        .groupBy("step")
        .agg(
            F.count("*").alias("members"),
            (F.sum(F.col("cap") * hourly_return) / F.sum("cap")).alias("index_return"),
            F.count_if(hourly_return > 0).alias("advancers"),
            F.count_if(hourly_return < 0).alias("decliners"),
        )
    )
    level = base * F.product(1 + F.col("index_return")).over(hour_window)
    return (
        hours.join(hourly_totals, "step", "left")
        .fillna(0)
        .withColumns({"hour_start": hour_start(F.col("hour")), "level": level})
        .select(
            "hour",
            "hour_start",
            "members",
            "index_return",
            "level",
            "advancers",
            "decliners",
        )
    )
