"""Weighted source mixing, using a multivariate hypergeometric splitting tree over the output shards.

Each source is a stream of its documents in hash order, repeated for each epoch and truncated at the source's target
size. The stream is divided into blocks, and the block count is the source's quota. A binary tree over the shards splits
the quotas: at each node, a multivariate hypergeometric draw decides how many blocks of each source go to the left
child, which is equivalent to shuffling all blocks. Each shard thus gets a range of slots in every source, and a
permutation maps those slots to blocks that no other shard has. Finally, documents are shuffled within each shard. Rows
are never sorted by source, so a dominant source does not cause skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import concat_ranges
from tickloom.llm.dataflow import (
    Columns,
    collect_at_most,
    map_batches,
    create_broadcast_df,
    materialize,
    unique_column_name,
    word_count,
)
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import MAX_BROADCAST_ROWS

Source = str | None
Weights = Mapping[Source, float]

# Bounded because the plan has one row per source and is broadcast.
MAX_SOURCES = 100_000

_RANK_BITS = 48
_EPOCH = 1 << _RANK_BITS
_DIGIT_BITS = 8
# NumPy's hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class SourceAllocation:
    """One source's allocation in a mix: all stream positions before ``cutoff`` are sampled."""

    source: Source
    size: int
    target: float
    cutoff: int


@dataclass(frozen=True)
class MixPlan:
    """Per-source allocations, and the seed of the document ordering that their cutoffs refer to."""

    shares: tuple[SourceAllocation, ...]
    seed: int


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order, cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight. Cap each source at ``max_epochs`` times its size and redistribute the excess."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute how much of each ``source`` to sample for a mix of ``total_share`` times the corpus size.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources sorted by code
    point, nulls last. Null is treated as a regular source. A source with no weight or no words contributes nothing.
    ``size`` is the document size and defaults to the word count; null and negative sizes count as 0.

    Documents are never split, so a source can deviate from its target by up to half a document. Rows that share a
    ``doc_id`` (or a text, if the id is null) are sampled together and count as one document for that bound.
    """
    size = word_count("text") if size is None else size
    doc_sizes = docs.select(
        F.col("source").cast("string").alias("source"),
        _rank(docs, seed).alias("rank"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sizes = dict(
        collect_at_most(
            doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, total_share * sum(sizes.values()), max_epochs
    )
    epochs = {source: divmod(targets[source], sizes[source] or 1) for source in sources}
    ranks = _find_rank_cutoffs(
        doc_sizes,
        {
            source: float(remainder)
            for source, (_, remainder) in epochs.items()
            if remainder
        },
    )
    cutoffs = {
        source: full_epochs * _EPOCH + ranks.get(source, 0)
        for source, (full_epochs, _) in epochs.items()
    }
    return MixPlan(
        tuple(
            SourceAllocation(s, sizes[s], float(targets[s]), cutoffs[s])
            for s in sources
        ),
        seed,
    )


def sample_mix(
    docs: DataFrame, plan: MixPlan, block_size: int = 4096, blocks_per_shard: int = 512
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its ``epoch``, ``shard`` and ``position`` in the shard.

    The average block size is ``block_size``, and block counts differ by at most one between shards. The result depends
    on the rows and the plan, not on the input partitioning. Each shard's rows are contiguous and sorted by position.
    """
    spark = docs.sparkSession
    allocations = [alloc for alloc in plan.shares if alloc.cutoff]
    block_size = max(
        block_size, math.ceil(sum(alloc.target for alloc in allocations) / _MAX_BLOCKS)
    )
    quotas = [math.ceil(alloc.target / block_size) for alloc in allocations]
    streams = create_broadcast_df(
        spark,
        [
            (alloc.source, i, alloc.cutoff, -(-alloc.cutoff // quotas[i]))
            for i, alloc in enumerate(allocations)
        ],
        "source string, number int, cutoff long, block_width long",
    )
    shards = math.ceil(sum(quotas) / blocks_per_shard)
    blocks = assign_blocks_to_shards(spark, quotas, shards, plan.seed)

    temp_cols = [
        unique_column_name(docs, prefix) for prefix in ("stream", "place", "dealt")
    ]
    stream, offset, assignment = map(F.col, temp_cols)
    blocks = blocks.select(F.struct("*").alias(temp_cols[2]))
    rank = _rank(docs, plan.seed)
    block = F.call_function("div", offset, stream["block_width"])
    sampled = (
        docs.join(
            streams.select(F.struct("*").alias(temp_cols[0])),
            stream["source"].eqNullSafe(F.col("source")),
        )
        .where(rank < stream["cutoff"])
        .withColumn(
            temp_cols[1],
            F.explode(F.sequence(rank, stream["cutoff"] - 1, F.lit(_EPOCH))),
        )
        .join(
            blocks.hint("broadcast" if sum(quotas) <= MAX_BROADCAST_ROWS else "merge"),
            (assignment["number"] == stream["number"]) & (assignment["block"] == block),
        )
    )
    num_partitions = max(1, min(shards, get_shuffle_partitions(spark)))
    sort_col = unique_column_name(docs, "order")
    new_columns = {
        "epoch": F.shiftright(offset, _RANK_BITS),
        "shard": assignment["shard"],
        sort_col: F.xxhash64(offset, assignment),
    }
    partitioned = (
        sampled.withColumns(new_columns)
        .drop(*temp_cols)
        .repartitionById(num_partitions, "shard")
    )
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy(sort_col)).cast("long")
        - 1
    )
    return (
        partitioned.sortWithinPartitions("shard", sort_col)
        .withColumn("position", position)
        .drop(sort_col)
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each source ``number``. Each task traverses only its part of the tree."""
    counts = np.array(quotas, np.int64)
    rng = np.random.default_rng(seed)
    strides = np.array([_random_coprime(quota, rng) for quota in quotas], np.int64)
    shifts = rng.integers(0, counts)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, first_slots, block_counts in split_quotas(
                counts, shards, shard_range, seed
            ):
                source_ids = np.repeat(np.arange(len(counts)), block_counts)
                block_ids = (
                    concat_ranges(first_slots, block_counts) * strides[source_ids]
                    + shifts[source_ids]
                ) % counts[source_ids]
                yield {
                    "number": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(block_ids), shard),
                }

    return map_batches(
        spark.range(shards), assign_blocks, "number int, block long, shard int"
    )


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with its first slot and block count for every source.

    Each node's draw is seeded by the range of shards it covers, so all callers compute the same tree.
    """
    total = int(quotas.sum())
    stack = [(0, shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, first_slots, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop:
            continue
        if high - low == 1:
            yield low, first_slots, counts
            continue
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, left_capacity
        )
        stack += [
            (middle, high, first_slots + left, counts - left),
            (low, middle, first_slots, left),
        ]


def _rank(docs: DataFrame, seed: int) -> Column:
    """Return a document's hash-based position within each epoch of its source."""
    fallback = (
        [F.when(F.col("doc_id").isNull(), F.col("text"))]
        if "text" in docs.columns
        else []
    )
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), *fallback),
        64 - _RANK_BITS,
    )


def _find_rank_cutoffs(
    doc_sizes: DataFrame, targets: Mapping[Source, float]
) -> dict[Source, int]:
    """Find the exclusive rank cutoff at which each source's cumulative size is closest to its target.

    Uses radix selection: each pass resolves one more digit of the rank from a histogram, until the boundary bin
    contains a single document.
    """
    searches = [(source, 0, size) for source, size in targets.items()]
    cutoffs = {}
    shift = _RANK_BITS
    while searches:
        pending = create_broadcast_df(
            doc_sizes.sparkSession,
            searches,
            "searched string, prefix long, wanted double",
        )
        join_condition = F.col("source").eqNullSafe(F.col("searched")) & (
            F.shiftright("rank", shift) == F.col("prefix")
        )
        shift -= _DIGIT_BITS
        histogram = (
            doc_sizes.join(pending, join_condition)
            .groupBy("source", "wanted", F.shiftright("rank", shift).alias("cell"))
            .agg(
                F.sum("size").alias("size"),
                F.min("rank").alias("low"),
                F.max("rank").alias("high"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("cell")
        ) - F.col("size")
        boundary_bins = histogram.withColumn(
            "missing", F.col("wanted") - preceding_size
        ).where("missing > 0 AND missing <= size")
        searches = []
        for row in boundary_bins.collect():
            if row.low == row.high:
                cutoffs[row.source] = row.low + (2 * row.missing >= row.size)
            else:
                searches.append((row.source, row.cell, row.missing))
    return cutoffs


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    """Return a random integer coprime to ``modulus``, so that multiplying by it permutes the residues."""
    while math.gcd(candidate := int(rng.integers(1, modulus + 1)), modulus) != 1:
        pass
    return candidate
