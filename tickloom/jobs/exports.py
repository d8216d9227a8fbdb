"""JSON exports for the services that display market data, portfolios and forum posts.

Each export writes to a new directory and returns the stored records. Market data and candles grow with the history and
are many times larger as text, so exports of all coins are compressed with gzip unless ``compress`` is false.
"""

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tickloom.operators.candle_series import candle_indicators
from tickloom.operators.cleaning import (
    select_coins,
    select_dates,
    usable_ticks,
    with_date,
)
from tickloom.operators.indicators import technical_indicators
from tickloom.operators.listings import post_feed
from tickloom.operators.portfolio import portfolios
from tickloom.operators.rollups import TIMEFRAMES
from tickloom.operators.sentiment import Scorer, score_sentiment
from tickloom.sources.records import export_records
from tickloom.workspace import cached


def export_market_data(
    ticks: DataFrame,
    output: str,
    coins: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    compress: bool = True,
) -> DataFrame:
    """Export one record per valid tick of ``coins`` (default: all), with its position, metrics and indicators.

    The ``start`` and ``end`` dates only filter the output; they do not affect the computed values.
    """
    # The indicators scan the ticks several times. Persist them to executor disk so the source is read only once.
    with cached(
        usable_ticks(select_coins(ticks, coins)), StorageLevel.DISK_ONLY
    ) as valid_ticks:
        history = with_date(technical_indicators(valid_ticks))
        return export_records(
            select_dates(history, start, end), output, compress and coins is None
        )


def export_candles(
    ticks: DataFrame,
    output: str,
    coins: Sequence[str] | None = None,
    timeframe: str | None = None,
    start: date | None = None,
    end: date | None = None,
    compress: bool = True,
) -> DataFrame:
    """Export candles overlapping the date range, with indicators, for ``coins`` and ``timeframe`` (default: all)."""
    timeframes = list(TIMEFRAMES) if timeframe is None else [timeframe]
    candles = candle_indicators(
        usable_ticks(select_coins(ticks, coins)), timeframes, start, end
    )
    return export_records(candles, output, compress and coins is None)


def export_portfolios(
    trades: DataFrame, accounts: DataFrame, ticks: DataFrame, output: str
) -> DataFrame:
    """Export one record per account, with its totals and each holding's amount, price, value and allocation."""
    return export_records(portfolios(trades, accounts, usable_ticks(ticks)), output)


def export_post_feed(
    responses: DataFrame,
    lexicon: DataFrame,
    output: str,
    scorer: Scorer = score_sentiment,
) -> DataFrame:
    """Export each coin's latest forum posts, one record per post with its full text, sentiment score and label."""
    return export_records(post_feed(responses, lexicon, scorer=scorer), output)
