"""Tests for SimHash fingerprints and for block-table neighbour search against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.rows import collect_records, table
from tickloom.llm.simhash import (
    fingerprint_to_hex,
    find_hamming_neighbours,
    simhash_similarity,
    simhash,
    table_masks,
)
from tickloom.llm.words import shingle_counts

ALL_BITS = 2**64 - 1


def compute_fingerprints(spark, texts, **options):
    return column(
        make_documents(spark, texts).withColumn("bits", simhash("text", **options)),
        "bits",
        "doc_id",
    )


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def test_fingerprint_bits_match_weighted_majority_vote(spark):
    texts = [
        "a b",
        "a a a a b c",
        "B b C c c d e",
        " ".join(random_words(random.Random(1), 30_000, 40_000)),
    ]
    for fingerprint, (terms, counts) in zip(
        compute_fingerprints(spark, texts, term_words=1),
        shingle_counts(pa.array(texts), 1),
    ):
        weighted_terms = [
            (int(term), round(16 * (1 + math.log(count))))
            for term, count in zip(terms, counts)
        ]
        votes = [
            sum(
                weight if term >> bit & 1 else -weight
                for term, weight in weighted_terms
            )
            for bit in range(64)
        ]
        assert fingerprint & ALL_BITS == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


def test_hamming_distance_increases_with_edit_size(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 1000) for _ in range(30)]
    versions = [
        [*words[:prefix_length], *random_words(rng, 1000 - prefix_length)]
        for words in originals
        for prefix_length in (1000, 995, 750, 0)
    ]
    fingerprints = np.reshape(
        compute_fingerprints(spark, map(" ".join, versions)), (30, 4)
    ).tolist()
    small_edit_dist, large_edit_dist, unrelated_dist = np.mean(
        [
            [hamming_distance(row[0], other) for other in row[1:]]
            for row in fingerprints
        ],
        axis=0,
    )
    assert (
        small_edit_dist < 3 and 12 < large_edit_dist < 18 and 29 < unrelated_dist < 35
    )


def test_edge_case_fingerprints_hex_formatting_and_similarity(spark):
    fingerprints = compute_fingerprints(spark, EDGE_CASE_TEXTS * 2)
    assert (
        fingerprints[:3] == [0, 0, 0]
        and fingerprints[:8] == fingerprints[8:]
        and len(set(fingerprints)) == 6
    )
    assert compute_fingerprints(spark, []) == []
    result_df = spark.range(10, 11).select(
        fingerprint_to_hex("id"),
        fingerprint_to_hex(-F.col("id")),
        simhash_similarity("id", F.lit(0)),
    )
    assert result_df.first() == ("000000000000000a", "fffffffffffffff6", 62 / 64)


@pytest.mark.parametrize("size", [10, 10**6, 10**11])
def test_any_three_bits_are_masked_out_by_at_least_one_table(size):
    masks = table_masks(3, size)
    assert (
        len(masks) <= 64
        and min((mask & ALL_BITS).bit_count() for mask in masks) >= math.log2(size) - 2
    )
    for bits in combinations(range(0, 64, 3), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "tile_rows"), [(0, 1024), (3, 16), (9, 1024)])
def test_hamming_neighbours_match_brute_force_search(spark, radius, tile_rows):
    rng = random.Random(radius)
    centres = [0, -1, -(2**63), *[rng.randrange(-(2**63), 2**63) for _ in range(60)]]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        for centre in centres * 4 + centres[-1:] * 150
    ]
    df = table(
        spark,
        "fingerprint bigint",
        [{"fingerprint": fingerprint} for fingerprint in [*fingerprints, None]],
    )
    counts, expected = Counter(fingerprints), []
    for fingerprint in sorted(counts):
        neighbours = sorted(
            other
            for other in counts
            if 0 < hamming_distance(fingerprint, other) <= radius
        )
        expected.append(
            [
                fingerprint,
                neighbours,
                counts[fingerprint],
                sum(counts[other] for other in neighbours),
            ]
        )
    actual = collect_records(
        find_hamming_neighbours(with_clashing_columns(df, "copies"), radius, tile_rows),
        "fingerprint",
    )
    assert [list(row.values()) for row in actual] == expected


def test_empty_input_has_no_neighbours(spark):
    assert find_hamming_neighbours(table(spark, "fingerprint bigint", [])).isEmpty()
