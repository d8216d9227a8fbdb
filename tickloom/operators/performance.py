"""Account performance: risk metrics and trade markouts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import relative_change
from tickloom.functions.times import HOUR, shift
from tickloom.operators.asof import asof_join
from tickloom.operators.ledger import EVENT_KEY, coin_flow, distinct_valid_trades
from tickloom.schemas import PRICE_POINT_COLUMNS, TICK_ORDER
from tickloom.workspace import materialize

# Crypto markets trade every day of the year.
_DAYS_PER_YEAR = 365
# Daily volatility below this is rounding error and would give a meaningless Sharpe ratio.
_MIN_VOLATILITY = 1e-9


def account_risk(equity: DataFrame) -> DataFrame:
    """Compute each account's mean daily return, volatility, Sharpe ratio and maximum drawdown from ``daily_equity``.

    A daily return is defined only if the previous day's value is positive. ``sharpe_ratio`` is annualized, assumes a
    zero risk-free rate, and is null if returns are constant. ``max_drawdown`` is the largest fractional decline from an
    earlier positive peak. Window partitions hold one row per day, regardless of trade volume.
    """
    window = Window.partitionBy("account_id").orderBy("date")
    value = F.col("total_value")
    previous_value = F.lag(value).over(window)
    peak = F.max(value).over(window)
    daily_metrics = equity.select(
        "account_id",
        F.when(previous_value > 0, relative_change(value, previous_value)).alias(
            "change"
        ),
        F.when(peak > 0, (peak - value) / peak).alias("drawdown"),
    )
    mean = F.avg("change")
    volatility = F.stddev_samp("change")
    return daily_metrics.groupBy("account_id").agg(
        F.count("change").alias("days"),
        mean.alias("mean_daily_return"),
        volatility.alias("daily_volatility"),
        F.when(
            volatility > _MIN_VOLATILITY, mean / volatility * math.sqrt(_DAYS_PER_YEAR)
        ).alias("sharpe_ratio"),
        F.max("drawdown").alias("max_drawdown"),
    )


def trade_markouts(
    trades: DataFrame, ticks: DataFrame, horizon: timedelta = HOUR
) -> DataFrame:
    """Summarize the markouts of each account's distinct valid trades at ``horizon``, using cleaned ticks.

    A markout is the return from the as-of tick at trade time to the as-of tick at the horizon. It is positive if the
    price rose after a buy or fell after a sell. Reported trade prices are ignored. A trade with no prior tick, or no
    new tick by the horizon, is counted in ``trades`` but excluded from the other metrics.
    """
    lookup_times = F.posexplode(
        F.array("timestamp", shift("timestamp", horizon))
    ).alias("step", "moment")
    lookups = distinct_valid_trades(trades).select(
        *EVENT_KEY, "coin", "type", coin_flow().alias("bought"), lookup_times
    )
    price_points = ticks.select(*PRICE_POINT_COLUMNS)
    priced_lookups = asof_join(
        materialize(lookups),
        price_points,
        key="coin",
        at="moment",
        order=TICK_ORDER,
        name="tick",
    )
    start_price, end_price = (
        F.max(F.when(F.col("step") == step, F.col("tick.price"))) for step in (0, 1)
    )
    has_both_ticks = F.min("tick.timestamp") < F.max("tick.timestamp")
    price_changes = priced_lookups.groupBy(*EVENT_KEY, "type", "bought").agg(
        F.when(has_both_ticks, end_price - start_price).alias("move"),
        start_price.alias("before"),
    )
    markout = (
        F.when(F.col("type") == "BUY", 1).otherwise(-1)
        * F.col("move")
        / F.col("before")
    )
    return price_changes.groupBy("account_id").agg(
        F.count("*").alias("trades"),
        F.count("move").alias("judged_trades"),
        F.count_if(markout > 0).alias("well_timed_trades"),
        F.avg(markout).alias("mean_markout"),
        F.sum(F.col("bought") * F.col("move")).alias("markout_usd"),
    )
