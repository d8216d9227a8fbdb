"""HyperMinHash sketches (Yu and Weber, IEEE TKDE 2022): MinHash in 16 bits per bucket.

The top bits of a hash select a bucket and the remaining bits are interpreted as a fraction. Each bucket's register
stores its minimum fraction in a floating-point encoding: the number of leading zeros plus one, followed by the ten
bits after the first 1. An empty bucket's register is 0.
"""

from collections.abc import Sequence

import numpy as np

from tickloom.llm.arrays import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Maximum LSH false-negative rate for a pair exactly at the threshold. The rate is far lower for more similar pairs.
MAX_MISS_RATE = 1e-5

_FRACTION_BITS = 53
# Upper bounds of the ranges of fractions with 0, 1, 2, ... leading zeros. Further terms are negligible.
_OCTAVES = 0.5 ** np.arange(32)


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = rows * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fractions = (
        hashes[min_positions]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    ) | np.uint64(1)
    significands, bit_lengths = np.frexp(fractions.astype(np.float64))
    mantissas = ((2 * significands - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_positions]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(len(hash_sets), BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width whose false-negative rate at ``threshold`` is within ``MAX_MISS_RATE``, or 1."""
    widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_MISS_RATE
    )
    return max(widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers in each sketch to a 64-bit LSH key."""
    num_bands = BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), width, num_bands
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = mix64(keys ^ banded[:, position])
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between disjoint sets of the given sizes.

    A bucket's minimum fraction is approximately exponentially distributed, with rate equal to the set's elements per
    bucket. Two minima collide when they fall in the same mantissa step, whose width halves with each leading zero.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    rates, rate_indices = np.unique(left_rate + right_rate, return_inverse=True)
    octave_probs = np.exp(-np.outer(rates, _OCTAVES / 2)) - np.exp(
        -np.outer(rates, _OCTAVES)
    )
    mean_step = octave_probs @ (_OCTAVES / 2 ** (MANTISSA_BITS + 1))
    return (
        BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * mean_step[rate_indices]
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for each pair of non-empty sets."""
    num_occupied = np.count_nonzero(left | right, axis=1)
    matches = np.count_nonzero(left == right, axis=1) - (BUCKETS - num_occupied)
    collisions = expected_collisions(left_sizes, right_sizes)
    return (matches - collisions) / (num_occupied - collisions), num_occupied


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed probe sequence (Shrivastava, ICML 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    probe_hashes = mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in np.argsort(probe_hashes, axis=0):
        probed_values = registers[rows, probe_buckets[buckets]]
        densified[rows, buckets] = probed_values
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified
