"""SimHash fingerprints (Charikar, STOC 2002) and Hamming search with permuted block tables (Manku et al., WWW 2007)."""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.llm.arrays import list_array, numpy_columns, find_run_offsets
from tickloom.llm.dataflow import Columns, map_groups, materialize, make_text_udf
from tickloom.llm.tiling import meet_in_tiles, iter_candidate_pairs
from tickloom.llm.words import shingle_counts
from tickloom.operators.frames import join_aggregate

BITS = 64

_TERMS_PER_STEP = 1 << 14
_MAX_TABLES = 64


def simhash(text: ColumnLike, term_words: int = 5) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    The terms are the text's shingles of ``term_words`` words, or all its words if it has fewer. Each distinct term
    votes for the bits set in its hash and against the others, with weight 1 + ln(occurrences). A bit is set only if
    its vote total is positive, so ties leave it unset. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        votes = np.array(
            [
                _weighted_bit_votes(terms, counts)
                for terms, counts in shingle_counts(texts, term_words)
            ]
        )
        return np.packbits(votes > 0, bitorder="little").view("<i8")

    return make_text_udf(compute_fingerprints, "long")(text)


def simhash_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(as_column(left).bitwiseXOR(as_column(right))) / BITS


def fingerprint_to_hex(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return each hash table's key bitmask as a signed integer.

    The bits are split into blocks, and each table omits a different combination of ``radius`` blocks. Fingerprints
    within Hamming distance ``radius`` therefore share a key in at least one table. Larger inputs use more blocks,
    and thus longer keys, to keep random collisions rare.
    """
    n_blocks = radius + 1
    while (
        2 ** (BITS * (n_blocks - radius) / n_blocks) < n_fingerprints
        and math.comb(n_blocks + 1, radius) <= _MAX_TABLES
    ):
        n_blocks += 1
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_blocks - radius)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def find_hamming_neighbours(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = 1024
) -> DataFrame:
    """For each distinct ``fingerprint``, find all others within Hamming distance ``radius``.

    Returns the sorted ``neighbours``, ``copies`` (row count for this fingerprint) and ``n_near`` (row count for its
    neighbours). Null fingerprints are ignored. Duplicates are aggregated before the search, and buckets with more than
    ``tile_rows`` fingerprints are split into tiles and compared pairwise, so the search is exhaustive at any size.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}.")
    distinct = (
        fingerprints.select("fingerprint")
        .dropna()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
    )
    distinct = materialize(distinct, "fingerprints")
    masks = table_masks(radius, distinct.count())
    tables = F.posexplode(F.array(*[F.lit(mask).cast("long") for mask in masks])).alias(
        "table", "mask"
    )
    bucket = F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = distinct.select("*", tables).withColumn("bucket", bucket).drop("mask")
    candidate_buckets = entries.groupBy("bucket").count().where("count > 1")
    candidate_buckets = candidate_buckets.select(
        "bucket", F.ceil(F.col("count") / tile_rows).alias("tiles")
    )
    tiled = join_aggregate(entries, candidate_buckets, "bucket").withColumns(
        {
            "tile": F.pmod(F.xxhash64("fingerprint"), F.col("tiles")),
            "open_tiles": F.col("tiles"),
        }
    )
    matches = map_groups(
        meet_in_tiles(tiled),
        "meeting",
        lambda batch: _find_pairs_within_radius(
            batch, np.array(masks, np.int64), radius
        ),
        "fingerprint long, neighbours array<long>, n_near long",
    )
    return (
        distinct.unionByName(matches, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            F.sort_array(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
            F.sum("copies").alias("copies"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
        )
    )


def _weighted_bit_votes(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Integer weights keep the sums exact, avoiding floating-point rounding differences between machines.
    weights = np.rint(16 * (1 + np.log(counts)))
    positive_votes = np.zeros(BITS)
    for start in range(0, len(terms), _TERMS_PER_STEP):
        chunk = slice(start, start + _TERMS_PER_STEP)
        bits = np.unpackbits(
            terms[chunk].astype("<u8").view(np.uint8), bitorder="little"
        )
        positive_votes += weights[chunk] @ bits.reshape(-1, BITS).astype(np.float64)
    return 2 * positive_votes - weights.sum()


def _find_pairs_within_radius(
    batch: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Columns:
    """Find neighbours in a batch of tile pairs. Each match counts only in the first table where its keys collide."""
    tile_pair, side, table, hashes, counts = numpy_columns(
        batch, "meeting", "side", "table", "fingerprint", "copies"
    )
    edges = []
    for pairs in iter_candidate_pairs(tile_pair, side):
        diff_bits = np.bitwise_xor(*hashes[pairs])
        within_radius = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
        first_table = ((diff_bits[within_radius, None] & masks) == 0).argmax(axis=1)
        matches = pairs[:, within_radius][
            :, first_table == table[pairs[0, within_radius]]
        ].astype(np.int32)
        edges += [matches, matches[::-1]]
    src, dst = np.concatenate(edges, axis=1)
    order = np.argsort(src, kind="stable")
    offsets = find_run_offsets(src[order])
    unique_src = src[order][offsets[:-1]]
    return {
        "fingerprint": hashes[unique_src],
        "neighbours": list_array(hashes[dst[order]], offsets),
        "n_near": np.bincount(src, counts[dst], len(batch))[unique_src].astype(
            np.int64
        ),
    }
