"""Row-level cleaning and filtering of ticks, shared by batch and streaming jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or, is_valid_price
from tickloom.functions.times import to_micros, utc_date
from tickloom.schemas import METRICS, TICK_FIELDS

# Ticks that arrive later than this are treated as historical rather than live data.
ARRIVAL_TOLERANCE = timedelta(minutes=10)


def drop_invalid_prices(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite, positive price."""
    return ticks.where(is_valid_price("price"))


def fill_defaults(ticks: DataFrame) -> DataFrame:
    """Set null and non-finite metrics to 0. These zeros are included in downstream means and correlations."""
    return ticks.withColumns({metric: finite_or(metric, 0.0) for metric in METRICS})


def with_date(ticks: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of the tick."""
    return ticks.withColumn("date", utc_date("timestamp"))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Clean ticks for the data lake. Rows missing a coin or timestamp are kept; an empty coin becomes null."""
    cleaned = with_date(fill_defaults(drop_invalid_prices(ticks)))
    return cleaned.withColumn("coin", F.when(F.col("coin") != "", F.col("coin")))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Prepare ticks for analytics: require a valid price, coin and timestamp, and fill metrics. Keeps duplicates."""
    return fill_defaults(
        drop_invalid_prices(ticks).where(
            (F.col("coin") != "") & F.col("timestamp").isNotNull()
        )
    )


def filter_on_time_ticks(
    decoded: DataFrame, tolerance: timedelta = ARRIVAL_TOLERANCE
) -> DataFrame:
    """Keep usable ticks whose event time is within ``tolerance`` of their ``received_at``."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return usable_ticks(decoded).where(F.abs(lag_micros) <= to_micros(tolerance))


def select_coins(ticks: DataFrame, coins: Sequence[str] | None) -> DataFrame:
    """Filter ticks to ``coins`` by exact match, or keep all for ``None``. Enables partition pruning on the lake."""
    return ticks if coins is None else ticks.where(F.col("coin").isin(list(coins)))


def select_dates(ticks: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter ticks to an inclusive date range; ``None`` is unbounded. Enables partition pruning on the lake."""
    ticks = ticks if start is None else ticks.where(F.col("date") >= start)
    return ticks if end is None else ticks.where(F.col("date") <= end)


def merge_feeds(live: DataFrame, history: DataFrame, dedupe: bool = False) -> DataFrame:
    """Union the live and historical feeds by column name. With ``dedupe``, drop duplicate ticks."""
    merged = live.unionByName(history, allowMissingColumns=True)
    return merged.dropDuplicates(list(TICK_FIELDS)) if dedupe else merged


def count_feed_copies(live: DataFrame, history: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct tick in the live feed and in the historical feed."""
    merged = merge_feeds(
        live.withColumn("is_live", F.lit(True)),
        history.withColumn("is_live", F.lit(False)),
    )
    return merged.groupBy(*TICK_FIELDS).agg(
        F.count_if("is_live").alias("live_copies"),
        F.count_if(~F.col("is_live")).alias("history_copies"),
    )
