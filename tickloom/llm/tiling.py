"""All-pairs comparison within buckets of any size, tiled to keep task size bounded."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import chunk_by_size, concat_ranges, find_run_offsets

_PAIRS_PER_BATCH = 1 << 13


def meet_in_tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each ``bucket`` to comparison groups of at most two tiles.

    Each input row has its ``tile``, the bucket's number of ``tiles`` and an ``open_tiles`` count. The first
    ``open_tiles`` tiles are paired with every tile, including themselves; the rest are not paired with each other.
    Rows are replicated once per tile pair they belong to, keyed by ``meeting``. Two rows with the same key should be
    compared if their ``side`` values sum to 0.
    """
    tile, partner = F.col("tile"), F.col("partner")
    num_partners = F.when(tile < F.col("open_tiles"), F.col("tiles")).otherwise(
        F.col("open_tiles")
    )
    group_columns = {
        "meeting": F.xxhash64(
            "bucket", F.least(tile, partner), F.greatest(tile, partner)
        ),
        "side": F.signum(tile - partner).cast("int"),
    }
    replicated_df = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_partners - 1))
    )
    return replicated_df.withColumns(group_columns).drop(
        "tile", "tiles", "open_tiles", "partner"
    )


def iter_candidate_pairs(
    group_ids: np.ndarray, sides: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield candidate pairs within comparison groups, a few thousand at a time, as (2, n) arrays of row indices."""
    order = np.lexsort((np.where(sides == 0, 2, sides), group_ids))
    group_ids, sides = group_ids[order], sides[order]
    run_offsets = find_run_offsets(group_ids, sides)
    starts = run_offsets[:-1]
    ends = run_offsets[1:]
    lengths = np.diff(run_offsets)
    has_opposite_side = (sides[starts[1:]] == 1) & (
        group_ids[starts[1:]] == group_ids[starts[:-1]]
    )
    opposite_counts = np.repeat(np.append(lengths[1:] * has_opposite_side, 0), lengths)

    # A row on side 0 pairs with later rows on its own side. A row on side -1 pairs with all of side 1, which sorts next.
    run_ends = np.repeat(ends, lengths)
    next_indices = np.arange(1, len(order) + 1)
    partner_starts = np.where(sides == 0, next_indices, run_ends)
    pair_counts = np.where(sides == 0, run_ends - next_indices, opposite_counts)
    for rows in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(order[rows], pair_counts[rows]),
                order[concat_ranges(partner_starts[rows], pair_counts[rows])],
            ]
        )
