"""Incremental correlation of sentiment and returns over the whole lake, without rereading unchanged dates.

Each coin and date is aggregated into mergeable moments, plus its first and last tick for computing overnight returns.
A date is recomputed whenever its set of files changes.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import mask_incomplete_pairs, relative_change
from tickloom.operators.indicators import add_changes
from tickloom.operators.series import CHUNK, Series
from tickloom.sources.lake import DayReader
from tickloom.sources.stored import ParquetTable
from tickloom.workspace import cached

_DAY_FOLDER = re.compile(r".*/date=(\d{4}-\d\d-\d\d)/")
_VERSIONS = pa.schema({"date": pa.date32(), "version": pa.string()})


def compute_lake_correlation(
    spark: SparkSession,
    read_ticks: DayReader,
    files: Sequence[str],
    path: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Compute ``sentiment_price_corr`` over the valid ticks in a lake's ``files``, storing the moments at ``path``."""
    versions = _compute_day_versions(files, order_by)
    versions_df = spark.createDataFrame(
        pa.table([list(versions), list(versions.values())], _VERSIONS)
    )
    table = ParquetTable(spark, path, ["month"])
    table.settle()
    stored_versions = (
        dict(table.read().select("date", "version").distinct().collect())
        if table.exists
        else {}
    )
    is_changed = F.col("date").isin(
        [
            day
            for day, version in versions.items()
            if stored_versions.get(day) != version
        ]
    )
    sort_columns = list(dict.fromkeys([*order_by, "price", "sentiment"]))
    # Cache the ticks: Series scans its input up to three times, and each scan of the lake would reopen every file.
    with cached(
        read_ticks(is_changed).select(*dict.fromkeys(["coin", "date", *sort_columns]))
    ) as changed_ticks:
        # Small enough to broadcast: one version per day of history.
        moments = _compute_daily_moments(changed_ticks, sort_columns).join(
            F.broadcast(versions_df), "date"
        )
        with_month = moments.withColumn("month", F.trunc("date", "month"))
        table.merge(
            with_month,
            lambda existing, updates: existing.where(~is_changed).union(updates),
        )
    return _compute_pooled_correlation(
        table.read().join(F.broadcast(versions_df), ["date", "version"])
    )


def _compute_day_versions(
    files: Sequence[str], order_by: Sequence[str]
) -> dict[date, str]:
    """Hash each date's file names, which Spark never reuses, together with the sort columns."""
    digests = defaultdict(lambda: hashlib.sha256(" ".join(order_by).encode()))
    for file in sorted(files):
        if date_match := _DAY_FOLDER.match(file):
            digests[date.fromisoformat(date_match[1])].update(file.encode())
    return {day: digest.hexdigest() for day, digest in digests.items()}


def _compute_daily_moments(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compute the moments of sentiment ``x`` and return ``y`` per coin and date, excluding each day's first tick."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return add_changes(
            df.withColumn("next_price", F.lead("price").over(window)), window
        )

    x, y = mask_incomplete_pairs("sentiment", "pct_change")
    aggregates = {"pairs": F.count(y), "xy": F.regr_sxy(y, x)}
    for name, value in {"x": x, "y": y}.items():
        aggregates |= {
            f"mean_{name}": F.avg(value),
            f"low_{name}": F.min(value),
            f"high_{name}": F.max(value),
        }
        aggregates[name * 2] = F.regr_sxx(value, value)
    # Take the opening and closing values as scalars to allow hash aggregation; tick structs would force a sort.
    is_first_in_day = F.col("delta").isNull()
    is_last_in_chunk = F.col("next_price").isNull()
    aggregates |= {
        "opening": F.max(F.when(is_first_in_day, F.col("price"))),
        "opening_x": F.max(F.when(is_first_in_day, F.col("sentiment"))),
        "closing": F.max_by("price", F.when(is_last_in_chunk, F.col(CHUNK))),
    }
    grouped = (
        Series.of(ticks, ["coin", "date"], order_by)
        .trailing(1, add_window_columns)
        .rows.groupBy("coin", "date")
    )
    return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def _compute_pooled_correlation(moments: DataFrame) -> DataFrame:
    overnight_return = relative_change(
        "opening", F.lag("closing").over(Window.partitionBy("coin").orderBy("date"))
    )
    openings = moments.select(
        F.col("opening_x").alias("x"), overnight_return.alias("y")
    ).where(F.col("y").isNotNull())
    opening_stats = [
        F.col(name).alias(f"{stat}_{name}")
        for name in "xy"
        for stat in ("mean", "low", "high")
    ]
    partials = moments.where("pairs > 0").unionByName(
        openings.select(F.lit(1).alias("pairs"), *opening_stats), True
    )

    means = partials.agg(
        *[
            F.sum(F.col("pairs") * F.col(f"mean_{name}")) / F.sum("pairs")
            for name in "xy"
        ]
    ).first()
    deviations = {
        name: F.col(f"mean_{name}") - (mean or 0.0) for name, mean in zip("xy", means)
    }
    xx, yy, xy = (
        F.sum(
            F.coalesce(a + b, F.lit(0.0))
            + F.col("pairs") * deviations[a] * deviations[b]
        )
        for a, b in ("xx", "yy", "xy")
    )
    both_vary = (F.max("high_x") > F.min("low_x")) & (F.max("high_y") > F.min("low_y"))
    return partials.agg(
        F.when(both_vary, F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))).alias(
            "sentiment_price_corr"
        )
    )
