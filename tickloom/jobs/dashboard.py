"""The dashboard's market views, computed from the lake."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import as_utc, utc_date
from tickloom.operators.candle_series import candle_indicators
from tickloom.operators.cleaning import select_coins, select_dates, usable_ticks
from tickloom.operators.indicators import chart_series
from tickloom.operators.market import market_panel
from tickloom.operators.signals import trade_alerts
from tickloom.schemas import PRICE_POINT_COLUMNS
from tickloom.sources.lake import read_lake
from tickloom.sources.stored import ParquetTable
from tickloom.workspace import cached


@dataclass(frozen=True)
class Selection:
    """Filters for the dashboard views. The default selects the whole lake at tick granularity.

    Ticks after ``as_of`` or the ``end`` date are excluded from all calculations. Ticks before the ``start`` date are
    not displayed, but still warm up the indicators. If ``timeframe`` is set, the charts show candles.
    """

    as_of: datetime | None = None
    coins: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None
    timeframe: str | None = None

    def known(self, lake_ticks: DataFrame) -> DataFrame:
        """Return the valid ticks used to compute the views, pruning all other partitions."""
        ticks = select_dates(
            select_coins(usable_ticks(lake_ticks), self.coins), None, self.end
        )
        if self.as_of is not None:
            as_of = as_utc(self.as_of)
            ticks = select_dates(ticks, None, as_of.date()).where(
                F.col("timestamp") <= as_of
            )
        return ticks.select(*PRICE_POINT_COLUMNS, "vol_24h")

    def shown(self, df: DataFrame) -> DataFrame:
        """Return the rows with a timestamp on or after the ``start`` date."""
        return (
            df if self.start is None else df.where(utc_date("timestamp") >= self.start)
        )


def build_dashboard_views(
    ticks: DataFrame, filters: Selection = Selection()
) -> dict[str, DataFrame]:
    """Build the ``coins`` (tick count per coin), ``market_panel``, ``charts`` and ``alerts`` views."""
    coins = filters.shown(ticks).groupBy("coin").agg(F.count("*").alias("ticks"))
    panel = market_panel(ticks)
    if filters.timeframe is None:
        charts = filters.shown(chart_series(ticks))
    else:
        charts = candle_indicators(
            ticks, [filters.timeframe], filters.start, adjust=True
        )
    return {
        "coins": coins,
        "market_panel": (
            panel if filters.start is None else panel.join(coins, "coin", "left_semi")
        ),
        "charts": charts,
        "alerts": filters.shown(trade_alerts(ticks)),
    }


def refresh_dashboard(
    spark: SparkSession, lake: str, output: str, filters: Selection = Selection()
) -> dict[str, DataFrame]:
    """Overwrite the four views under ``output`` from a single scan of ``lake``, and return the stored views.

    An empty or missing lake, or an unknown coin, produces empty views.
    """
    stored_views = {}
    with cached(filters.known(read_lake(spark, lake))) as ticks:
        for name, df in build_dashboard_views(ticks, filters).items():
            table = ParquetTable(spark, f"{output}/{name}")
            table.write(df)
            stored_views[name] = table.read()
    return stored_views
