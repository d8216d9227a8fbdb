"""Correlations of hourly returns across coins and with sentiment. All operators expect usable ticks."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import correlation
from tickloom.operators.graph import connected_components
from tickloom.operators.rollups import hourly_bars, hourly_range_window
from tickloom.workspace import materialize

COINS_PER_BLOCK = 128

_PAIR_SCHEMA = "coin_a string, coin_b string, hours bigint, correlation double"

# Below this ratio of variance to mean square, the one-pass formula suffers from catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


def sentiment_lead_lag(
    ticks: DataFrame, max_lag: int = 6, min_pairs: int = 3
) -> DataFrame:
    """Correlate hourly sentiment with the return ``lag_hours`` later, per coin and lag."""
    non_null_return = F.when(
        F.col("hourly_return").isNotNull(), F.struct("hour", "hourly_return")
    )
    return (
        hourly_bars(ticks, F.avg("sentiment").alias("sentiment"))
        .withColumn(
            "nearby",
            F.collect_list(non_null_return).over(
                hourly_range_window(-max_lag, max_lag)
            ),
        )
        .select("coin", "hour", "sentiment", F.explode("nearby").alias("other"))
        .groupBy(
            "coin", (F.col("other.hour") - F.col("hour")).cast("int").alias("lag_hours")
        )
        .agg(
            F.count("*").alias("pairs"),
            correlation("sentiment", "other.hourly_return", tolerance=1e-12).alias(
                "correlation"
            ),
        )
        .where(F.col("pairs") >= min_pairs)
    )


def return_series(ticks: DataFrame) -> DataFrame:
    """Collect ``hours`` and ``returns`` arrays into one row per coin. Row size scales with hours, not ticks."""
    non_null_return = F.when(
        F.col("hourly_return").isNotNull(), F.struct("hour", "hourly_return")
    )
    by_coin = (
        hourly_bars(ticks)
        .groupBy("coin")
        .agg(F.sort_array(F.collect_list(non_null_return)).alias("series"))
    )
    return by_coin.select(
        "coin",
        F.col("series.hour").alias("hours"),
        F.col("series.hourly_return").alias("returns"),
    )


def return_correlations(
    ticks: DataFrame, min_hours: int = 3, coins_per_block: int = COINS_PER_BLOCK
) -> DataFrame:
    """Compute the correlation matrix of hourly returns, using the overlapping hours of each coin pair."""
    return _correlation_matrix(
        materialize(return_series(ticks)), min_hours, None, coins_per_block
    )


def correlated_coin_groups(
    ticks: DataFrame,
    min_hours: int = 24,
    threshold: float = 0.5,
    coins_per_block: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Find connected components of coins correlated above ``threshold``, each labelled by its first coin by name."""
    series = materialize(return_series(ticks))
    pairs = _correlation_matrix(series, min_hours, threshold, coins_per_block)
    edges = materialize(
        pairs.select(F.col("coin_a").alias("a"), F.col("coin_b").alias("b"))
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("coin")).groupBy("coin").count()
    )
    members = (
        series.select("coin")
        .join(
            connected_components(edges).withColumnRenamed("node", "coin"),
            "coin",
            "left",
        )
        .select("coin", F.coalesce("component", "coin").alias("group_coin"))
    )
    group_sizes = members.groupBy("group_coin").agg(F.count("*").alias("group_size"))
    return (
        members.join(group_sizes, "group_coin")
        .join(degrees, "coin", "left")
        .select(
            "coin",
            "group_coin",
            "group_size",
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )


def _correlation_matrix(
    series: DataFrame, min_hours: int, threshold: float | None, coins_per_block: int
) -> DataFrame:
    """Compute the matrix in tiles: coins are hash-partitioned into blocks, and each tile multiplies two blocks.

    This avoids a self-join on hour and emits rows only for the pairs that belong in the result.
    """
    series = series.where(F.size("hours") >= min_hours)
    num_blocks = max(1, -(-series.count() // coins_per_block))

    def correlate_tile(tile: tuple[int, int], coins: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_blocks(coins.sort_values("coin"), tile, min_hours)
        return pairs if threshold is None else pairs[pairs["correlation"] > threshold]

    return (
        series.withColumn("block", F.pmod(F.xxhash64("coin"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
        .groupBy("row", "column")
        .applyInPandas(correlate_tile, _PAIR_SCHEMA)
    )


def _correlate_blocks(
    coins: pd.DataFrame, tile: tuple[int, int], min_hours: int
) -> pd.DataFrame:
    """Correlate the coins in the tile's row block with those in its column block. ``coins`` must be sorted by name."""
    hours, hour_idx = np.unique(
        np.concatenate(coins["hours"].tolist()), return_inverse=True
    )
    coin_idx = np.repeat(np.arange(len(coins)), coins["hours"].map(len))
    returns, mask = np.zeros((2, len(coins), len(hours)))
    returns[coin_idx, hour_idx] = np.concatenate(coins["returns"].tolist())
    mask[coin_idx, hour_idx] = 1.0

    left, right = (np.flatnonzero(coins["block"] == block) for block in tile)
    x = returns[left]
    mask_x = mask[left]
    y = returns[right].T
    mask_y = mask[right].T
    counts = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    sum_sq_x = (x * x) @ mask_y
    sum_sq_y = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / counts
        sq_dev_y = sum_sq_y - sum_y**2 / counts
        matrix = (x @ y - sum_x * sum_y / counts) / np.sqrt(sq_dev_x * sq_dev_y)
    unstable = (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x) | (
        sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y
    )
    cells = np.nonzero(
        (counts >= min_hours) & ((tile[0] != tile[1]) | (left[:, None] < right))
    )
    pairs = np.sort([left[cells[0]], right[cells[1]]], axis=0)
    corrs = matrix[cells]
    unstable_idx = np.flatnonzero(unstable[cells])
    for batch in np.array_split(unstable_idx, len(unstable_idx) // len(coins) + 1):
        corrs[batch] = _centred_correlations(
            returns[pairs[:, batch]], mask[pairs[:, batch]].all(axis=0)
        )
    coin_a, coin_b = coins["coin"].to_numpy()[pairs]
    return pd.DataFrame(
        {
            "coin_a": coin_a,
            "coin_b": coin_b,
            "hours": counts[cells].astype(int),
            "correlation": corrs,
        }
    )


def _centred_correlations(returns: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre and correlate ``returns`` of shape (2, pair, hour) over each pair's overlapping hours in ``mask``."""
    x, y = (returns - returns.mean(axis=2, where=mask, keepdims=True)) * mask
    maxima = returns.max(2, where=mask, initial=-np.inf)
    minima = returns.min(2, where=mask, initial=np.inf)
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(
        (maxima > minima).all(axis=0), denominator, np.nan
    )
