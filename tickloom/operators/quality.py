"""Data quality metrics for the tick feed: invalid values, duplicates, out-of-order ticks, gaps and ingestion lag."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, is_valid_price, percentiles
from tickloom.functions.times import (
    HOUR,
    floor_time,
    timestamp_or_now,
    seconds_between,
    utc_date,
)
from tickloom.operators.cleaning import ARRIVAL_TOLERANCE
from tickloom.operators.series import Series
from tickloom.schemas import METRICS


def tick_quality_report(raw_ticks: DataFrame) -> DataFrame:
    """Count the raw ticks received and each type of quality issue per day and coin.

    A tick is out of order if a valid tick for the same coin with a later timestamp arrived before it.
    """
    has_valid_price = is_valid_price("price")
    has_all_metrics = reduce(and_, map(is_finite, METRICS))
    flagged_ticks = raw_ticks.select(
        "seq",
        "coin",
        utc_date("timestamp").alias("date"),
        has_valid_price.alias("valid"),
        (has_valid_price & ~has_all_metrics).alias("filled"),
        F.when(has_valid_price & F.col("coin").isNotNull(), F.col("timestamp")).alias(
            "time"
        ),
    )
    return (
        Series.of(flagged_ticks, order=["seq"])
        .running({"newest": (F.max, F.col("time"))})
        .result()
        .groupBy("date", "coin")
        .agg(
            F.count("*").alias("received"),
            F.count_if(~F.col("valid")).alias("invalid_prices"),
            F.count_if("filled").alias("filled_rows"),
            (F.count("time") - F.count_distinct("time")).alias("repeated_times"),
            F.count_if(F.col("time") < F.col("newest")).alias("out_of_order"),
        )
    )


def feed_gaps(
    ticks: DataFrame, as_of: datetime | None = None, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` with no valid tick, including those still open at ``as_of``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last ticks are needed.
    """
    buckets = ticks.groupBy("coin", floor_time("timestamp", gap_threshold)).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("gap_start")
    )
    next_tick_time = F.lead("first").over(Window.partitionBy("coin").orderBy("first"))
    gap_end = F.coalesce("resumed", timestamp_or_now(as_of))
    return (
        buckets.withColumn("resumed", next_tick_time)
        .select(
            "coin",
            "gap_start",
            gap_end.alias("gap_end"),
            seconds_between("gap_start", gap_end).alias("gap_seconds"),
            F.col("resumed").isNull().alias("still_open"),
        )
        .where(F.col("gap_seconds") > gap_threshold.total_seconds())
    )


def ingest_lag_quantiles(
    parsed_ticks: DataFrame,
    late_threshold: timedelta = ARRIVAL_TOLERANCE,
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of poll-to-arrival lag, in seconds, per topic partition and hour."""
    lag = seconds_between("timestamp", "received_at")
    return (
        parsed_ticks.where(F.col("timestamp").isNotNull())
        .groupBy("topic_partition", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag > late_threshold.total_seconds()).alias("late"),
            *percentiles(lag, percents),
        )
    )
