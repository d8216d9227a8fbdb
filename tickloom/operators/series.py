"""Skew-tolerant window computations over series of any length.

``Window.partitionBy("coin")`` sends a coin's whole history to one task. A :class:`Series` instead splits
each long series into consecutive chunks of similar size, evaluates the window over the chunks in parallel,
and pads each chunk with the few context rows needed to match the result of the unsplit series.

Chunk boundaries are quantiles of a hash-based sample of the full sort key. They therefore adapt to bursts,
can fall between rows with the same timestamp, and are deterministic across task retries.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.schemas import TICK_ORDER
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import MAX_BROADCAST_ROWS, materialize

logger = logging.getLogger(__name__)

MAX_CHUNK_ROWS_SETTING = "spark.tickloom.series.maxChunkRows"
DEFAULT_MAX_CHUNK_ROWS = 3_000_000

# Keeps the target chunk size below the limit: the last chunk can be twice the target, and sampling adds some error.
_HEADROOM_FACTOR = 3

# Below this size, the coordination overhead outweighs the benefit of chunking.
MIN_CHUNK_ROWS = 25_000

# Boundaries are broadcast at about 40 bytes each. Exceeding this is an error, as using fewer would oversize chunks.
MAX_CUTS = 10_000_000

# Every chunk of a split series spans this many sampled rows, which is a lower bound on its row count.
SAMPLES_PER_CHUNK = 64

# Maximum number of chunked keys in the IN filter that lets the context scan skip all other keys.
_MAX_IN_FILTER_KEYS = 1000

# Upper bound of the non-negative row hash. A 1-in-n sample keeps rows in the lowest 1/n of the hash range.
_MAX_SAMPLE_HASH = 2**63 - 1

CHUNK = "_chunk"
_IS_CUT = "_is_cut"
_IS_CONTEXT = "_is_context"

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input expression.
Aggregate = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``key`` and sorted by ``order``, with oversized partitions split into chunks.

    Each step adds columns to ``rows``. Context rows come from ``cut_source``, the rows of the chunked keys at the time
    of the split, which avoids scanning other keys or recomputing earlier windows. Call :meth:`pin` before a step that
    reads an earlier step's output. Rows that tie on all ``order`` columns stay in the same chunk.
    """

    rows: DataFrame
    cut_source: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: int
    is_cached: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("coin",),
        order: Sequence[str] = TICK_ORDER,
    ) -> Series:
        """Create a series by sampling ``df`` in one pass and splitting keys that are too large for one task."""
        key, order = tuple(key), tuple(order)
        boundaries = _find_chunk_boundaries(df, key, order)
        if boundaries is None:
            return cls.whole(df, key, order)
        max_boundaries, total_boundaries = boundaries.agg(
            F.max(F.size("_cuts")), F.sum(F.size("_cuts"))
        ).first()
        if not total_boundaries:
            return cls.whole(df, key, order)
        chunked, prefiltered = (
            _assign_chunks(source, boundaries, max_boundaries, key, order)
            for source in (df, _prefilter_chunked_keys(df, boundaries, key))
        )
        return cls(
            chunked,
            prefiltered.where(F.col(_IS_CUT)),
            key,
            order,
            total_boundaries,
            df.is_cached,
        )

    @classmethod
    def whole(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Series:
        """Create a series with a single chunk per key, for keys known to have few rows."""
        chunked = df.withColumns({CHUNK: F.lit(0), _IS_CUT: F.lit(False)})
        return cls(chunked, chunked.limit(0), tuple(key), tuple(order), cuts=0)

    @property
    def is_cut(self) -> bool:
        """Whether any key has more than one chunk."""
        return self.cuts > 0

    @property
    def chunk_key(self) -> list[str]:
        """The columns that identify a chunk."""
        return [*self.key, CHUNK]

    def result(self) -> DataFrame:
        """Return the rows with all computed columns, dropping the internal chunk columns."""
        return self.rows.drop(CHUNK, _IS_CUT)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Add or drop columns with ``func``, which must preserve every row."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``. This shrinks the chunks, so call it after any :meth:`trailing` step."""
        return replace(
            self,
            rows=self.rows.where(condition),
            cut_source=self.cut_source.where(condition),
        )

    def pin(self) -> Series:
        """Make the computed columns available to the next step, materializing the rows if the series is chunked."""
        df = materialize(self.rows) if self.is_cut else self.rows
        return replace(self, rows=df, cut_source=df.where(F.col(_IS_CUT)))

    def share_context(self, *columns: str) -> Series:
        """Reuse a single scan and shuffle for the context rows of later steps, which must read only ``columns``.

        Spark never reuses a shuffle of cached data, so in that case each step reads the cache and shuffles
        only what it needs.
        """
        projected = self.cut_source.select(
            *dict.fromkeys([*self.chunk_key, *self.order, *columns])
        )
        return replace(
            self,
            cut_source=(
                projected if self.is_cached else projected.repartition(*self.chunk_key)
            ),
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast or merge join hint to a table with at most one narrow row per chunk of the chunked keys."""
        return (
            F.broadcast(lookup_df)
            if 2 * self.cuts <= MAX_BROADCAST_ROWS
            else lookup_df.hint("merge")
        )

    def trailing(
        self, lookback: int, compute: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> Series:
        """Apply ``compute(df, window)``, whose window functions may look back at most ``lookback`` rows in total."""
        window = Window.partitionBy(*self.chunk_key).orderBy(*self.order)
        if not self.is_cut:
            return replace(self, rows=compute(self.rows, window))
        desc_window = Window.partitionBy(*self.chunk_key).orderBy(
            *map(F.desc, self.order)
        )
        lookback_chunks = max(1, -(-lookback // SAMPLES_PER_CHUNK))
        context = (
            self.cut_source.withColumn("_age", F.row_number().over(desc_window))
            .where(F.col("_age") <= lookback)
            .drop("_age")
            .withColumn(
                CHUNK,
                F.explode(F.sequence(F.col(CHUNK) + 1, F.col(CHUNK) + lookback_chunks)),
            )
        )
        return self._with_context(context, lambda df: compute(df, window))

    def running(
        self,
        aggregates: Mapping[str, Aggregate],
        *,
        within: Sequence[str] = (),
        include_current: bool = True,
        backwards: bool = False,
    ) -> Series:
        """Add a running sum, minimum or maximum over all preceding rows (following rows if ``backwards``).

        ``within`` lists additional columns to partition the aggregates by.
        """

        def accumulate(
            df: DataFrame,
            partition_cols: Sequence[str],
            order: Sequence[str],
            frame_end: int,
        ) -> DataFrame:
            # Context rows have a null sort key and must sort first in both directions.
            direction = F.desc_nulls_first if backwards else F.asc_nulls_first
            window = Window.partitionBy(*partition_cols, *within).orderBy(
                *map(direction, order)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return df.withColumns(
                {
                    name: agg_fn(name).over(frame)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )

        def accumulate_per_chunk(df: DataFrame) -> DataFrame:
            return accumulate(
                df, self.chunk_key, self.order, 0 if include_current else -1
            )

        inputs = {name: expr for name, (_, expr) in aggregates.items()}
        prepared = self.transform(lambda df: df.withColumns(inputs))
        if not self.is_cut:
            return prepared.transform(accumulate_per_chunk)
        chunk_totals = (
            self.cut_source.withColumns(inputs)
            .groupBy(*self.chunk_key, *within)
            .agg(
                *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
            )
        )
        return prepared._with_context(
            accumulate(chunk_totals, self.key, [CHUNK], -1), accumulate_per_chunk
        )

    def numbered(self, name: str = "position") -> Series:
        """Add a 1-based row number within each series."""
        return self.running({name: (F.sum, F.lit(1).cast("long"))})

    def totals(self, aggregates: Mapping[str, Aggregate]) -> Series:
        """Add the sum, minimum or maximum over each row's whole series."""
        window = Window.partitionBy(*self.chunk_key)
        with_chunk_totals = self.rows.withColumns(
            {
                name: agg_fn(expr).over(window)
                for name, (agg_fn, expr) in aggregates.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=with_chunk_totals)
        totals_struct = F.struct(
            *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items()]
        )
        key_totals = self.cut_source.groupBy(_key_struct(self.key).alias("_group")).agg(
            totals_struct.alias("_overall")
        )
        joined = with_chunk_totals.join(
            self.lookup(key_totals), _key_struct(self.key) == F.col("_group"), "left"
        )
        with_totals = joined.withColumns(
            {name: F.coalesce(F.col("_overall")[name], name) for name in aggregates}
        )
        return replace(self, rows=with_totals.drop("_group", "_overall"))

    def sized(self, name: str) -> Series:
        """Add the total row count of each row's series."""
        return self.totals({name: (F.sum, F.lit(1))})

    def _with_context(
        self, context: DataFrame, compute: Callable[[DataFrame], DataFrame]
    ) -> Series:
        padded = self.rows.withColumn(_IS_CONTEXT, F.lit(False)).unionByName(
            context.withColumn(_IS_CONTEXT, F.lit(True)), allowMissingColumns=True
        )
        return replace(
            self, rows=compute(padded).where(~F.col(_IS_CONTEXT)).drop(_IS_CONTEXT)
        )


def first_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key sorted by ``order``, with a 1-based row number in the ``rank`` column.

    Spark applies the limit in every task before the shuffle, so no task receives all rows of a hot key.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(F.col(rank) <= n)


def max_chunk_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key that one task should hold."""
    return int(spark.conf.get(MAX_CHUNK_ROWS_SETTING, str(DEFAULT_MAX_CHUNK_ROWS)))


def _key_struct(key: Sequence[str]) -> Column:
    """Combine the key columns into one non-null value, using a constant if ``key`` is empty."""
    return F.struct(*key) if key else F.lit(True)


def _find_chunk_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return the sorted boundaries between chunks for each oversized key, or ``None`` if no key is oversized.

    The sample used to estimate key sizes is dense enough for the smallest chunks and is downsampled for larger ones.
    """
    spark = df.sparkSession
    limit = max_chunk_rows(spark)
    max_target_rows = max(limit // _HEADROOM_FACTOR, SAMPLES_PER_CHUNK)
    stride = min(MIN_CHUNK_ROWS, max_target_rows) // SAMPLES_PER_CHUNK
    row_hash = F.shiftrightunsigned(F.xxhash64(*key, *order), 1)
    fields = [
        _key_struct(key).alias("_group"),
        F.struct(*order).alias("_place"),
        row_hash.alias("_lot"),
    ]
    sample = materialize(
        df.where(row_hash <= _MAX_SAMPLE_HASH // stride).select(*fields)
    )

    key_sizes = sample.groupBy("_group").agg((F.count("*") * stride).alias("rows"))
    max_key_rows, total_rows = key_sizes.agg(F.max("rows"), F.sum("rows")).first()
    half_partition_rows = (total_rows or 0) // (2 * get_shuffle_partitions(spark))
    stride = (
        min(max(half_partition_rows, MIN_CHUNK_ROWS), max_target_rows)
        // SAMPLES_PER_CHUNK
    )
    chunk_rows = stride * SAMPLES_PER_CHUNK
    if (max_key_rows or 0) < 2 * chunk_rows:
        return None
    if total_rows // chunk_rows > MAX_CUTS:
        raise ValueError(
            f"About {total_rows:,} rows need more than {MAX_CUTS:,} chunks; raise {MAX_CHUNK_ROWS_SETTING}."
        )
    if limit < 2 * SAMPLES_PER_CHUNK:
        logger.warning(
            "%s is %d, but chunks hold up to %d rows.",
            MAX_CHUNK_ROWS_SETTING,
            limit,
            2 * chunk_rows - 1,
        )

    window = Window.partitionBy("_group").orderBy("_place")
    sample_index = F.row_number().over(window) - 1
    has_full_chunk = F.lead("_place", SAMPLES_PER_CHUNK - 1).over(window).isNotNull()
    return materialize(
        sample.where(F.col("_lot") <= _MAX_SAMPLE_HASH // stride)
        .distinct()
        .withColumn(
            "_starts_chunk",
            (sample_index > 0)
            & (sample_index % SAMPLES_PER_CHUNK == 0)
            & has_full_chunk,
        )
        .where(F.col("_starts_chunk"))
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )


def _prefilter_chunked_keys(
    df: DataFrame, boundaries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the chunked keys' rows, using a filter that can be pushed down to the scan."""
    if not key:
        return df
    key_values = [
        value
        for (value,) in boundaries.select(F.col("_group")[key[0]])
        .limit(_MAX_IN_FILTER_KEYS + 1)
        .collect()
    ]
    if len(key_values) > _MAX_IN_FILTER_KEYS or not all(
        isinstance(value, str | int | None) for value in key_values
    ):
        return df
    key_filter = F.col(key[0]).isin(
        [value for value in key_values if value is not None]
    )
    return df.where(
        key_filter | F.col(key[0]).isNull() if None in key_values else key_filter
    )


def _assign_chunks(
    df: DataFrame,
    boundaries: DataFrame,
    max_boundaries: int,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Assign each row a chunk index: the number of its key's boundaries at or before it, found by binary search."""
    chunked = (
        df.withColumns(
            {"_group": _key_struct(key), "_place": F.struct(*order), CHUNK: F.lit(0)}
        )
        .join(F.broadcast(boundaries), "_group", "left")
        .withColumn(_IS_CUT, F.col("_cuts").isNotNull())
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        reached_boundary = F.try_element_at("_cuts", F.col(CHUNK) + step) <= F.col(
            "_place"
        )
        chunked = chunked.withColumn(
            CHUNK, F.col(CHUNK) + F.when(reached_boundary, step).otherwise(0)
        )
    return chunked.drop("_group", "_place", "_cuts")
