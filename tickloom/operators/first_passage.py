"""First-passage search: find when a coin's price first falls to a given level, for many levels at once.

Comparing each level with every later tick would be quadratic. Instead, levels and ticks are unioned into one
series and searched per chunk. A level with no match in its own chunk is routed to the first later chunk whose
minimum price is at or below it. That chunk is found by running the same search over the per-chunk minima.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or
from tickloom.operators.frames import apply_per_group, columns_ddl
from tickloom.operators.series import CHUNK, Series, max_chunk_rows
from tickloom.workspace import materialize

# Ticks sort before levels with the same timestamp, so only strictly later ticks can match.
_SORT_COLUMNS = ("_at", "_is_level", "_tie")


def first_tick_at_or_below(
    levels: DataFrame, ticks: DataFrame, level_column: str
) -> DataFrame:
    """Add ``touched_at`` and ``touch_price`` from the first usable tick priced at or below ``level_column``.

    ``levels`` must have ``coin`` and ``timestamp`` columns, and only later ticks of the same coin can match.
    Both added columns are null if there is no match or the level is not finite.
    """
    level_rows = levels.select(
        "coin",
        F.unix_micros("timestamp").alias("_at"),
        F.lit(True).alias("_is_level"),
        F.xxhash64(*levels.columns).alias("_tie"),
        finite_or(level_column, 0.0).alias("_value"),
        F.struct(*levels.columns).alias("_row"),
    )
    price_rows = ticks.select(
        "coin",
        F.unix_micros("timestamp").alias("_at"),
        F.lit(False).alias("_is_level"),
        F.col("seq").alias("_tie"),
        F.col("price").alias("_value"),
    )
    series = Series.of(
        level_rows.unionByName(price_rows, allowMissingColumns=True),
        order=_SORT_COLUMNS,
    )
    results = _search_groups(series.rows, series.chunk_key)
    if series.is_cut:
        results = _search_later_chunks(materialize(results), series)
    return results.select(
        "_row.*",
        F.timestamp_micros("_found_at").alias("touched_at"),
        F.col("_found_value").alias("touch_price"),
    )


def _search_later_chunks(results: DataFrame, series: Series) -> DataFrame:
    is_matched = F.col("_found_at").isNotNull()
    prices = series.cut_source.where(~F.col("_is_level"))
    routed = materialize(
        _find_target_chunks(
            results.where(~is_matched).drop("_found_at", "_found_value"), prices
        )
    )
    # Restore each level's original timestamp so it sorts before every tick in its target chunk.
    reassigned = routed.where(is_matched).withColumns(
        {CHUNK: F.col("_found_at").cast("int"), "_at": F.unix_micros("_row.timestamp")}
    )
    later_matches = _search_salted(
        reassigned.select(*prices.columns), prices, series.chunk_key
    )
    return (
        results.where(is_matched)
        .unionByName(routed.where(~is_matched))
        .unionByName(later_matches)
    )


def _find_target_chunks(levels: DataFrame, prices: DataFrame) -> DataFrame:
    """Search the per-chunk minimum prices, using the chunk index in place of the timestamp."""
    minima = prices.groupBy("coin", CHUNK, "_is_level").agg(
        F.min("_value").alias("_value")
    )
    by_chunk = (
        df.withColumn("_at", F.col(CHUNK).cast("long")) for df in (levels, minima)
    )
    return _search_salted(*by_chunk, ["coin"])


def _search_salted(levels: DataFrame, prices: DataFrame, key: list[str]) -> DataFrame:
    """Search potentially skewed groups by salting the levels and replicating the prices for each salt value."""
    salt_counts = levels.groupBy(*key).agg(
        F.ceil(F.count("*") / max_chunk_rows(levels.sparkSession)).alias("_shares")
    )
    salted = levels.join(salt_counts, key, "left").withColumn(
        "_share", F.coalesce(F.pmod("_tie", "_shares"), F.col(CHUNK).cast("long"))
    )
    replicated = prices.join(salt_counts, key).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return _search_groups(
        salted.unionByName(replicated, allowMissingColumns=True), [*key, "_share"]
    ).drop("_share", "_shares")


def _search_groups(df: DataFrame, key: list[str]) -> DataFrame:
    """Match each level row to the first later price row in its group that is at or below the level."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        is_level = group["_is_level"].to_numpy()
        levels = group.filter(group["_is_level"])
        prices = group.filter(pc.invert(group["_is_level"]))
        starts = np.cumsum(~is_level)[is_level]
        indices = first_at_or_below(
            prices["_value"].to_numpy(), starts, levels["_value"].to_numpy()
        )
        matches = prices.select(["_at", "_value"]).take(
            pa.array(indices, mask=indices == len(prices))
        )
        return levels.append_column("_found_at", matches["_at"]).append_column(
            "_found_value", matches["_value"]
        )

    return apply_per_group(
        df,
        key,
        search_group,
        f"{columns_ddl(df)}, _found_at bigint, _found_value double",
    )


def first_at_or_below(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at most its threshold, or ``len(values)``.

    Uses a segment tree in which ``minima[k]`` holds the minimum of each block of ``2**k`` values. The search
    ascends and then descends the tree, skipping blocks whose minimum exceeds the threshold.
    """
    height = len(values).bit_length()
    minima = [np.pad(values, (0, (1 << height) - len(values)), constant_values=-np.inf)]
    for _ in range(height):
        minima.append(np.minimum(minima[-1][::2], minima[-1][1::2]))
    indices = starts.copy()
    for power in range(height):
        block = indices >> power
        indices[(block % 2 == 1) & (minima[power][block] > thresholds)] += 1 << power
    for power in reversed(range(height)):
        indices[minima[power][indices >> power] > thresholds] += 1 << power
    return indices
