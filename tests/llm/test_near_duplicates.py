"""Tests for HyperMinHash sketches, and for near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    make_documents,
    reference_component_ids,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.rows import collect_records
from tickloom.llm import hyperminhash, near_duplicates
from tickloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def sketch_pairs(num_pairs, num_shared, num_unique):
    """Sketch pairs of random sets with ``num_shared`` elements in common and ``num_unique`` unique to each set."""
    elements = np.random.default_rng(num_shared + num_unique).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    return [
        hyperminhash.sketch(np.sort(sets))
        for sets in (elements[:, : num_shared + num_unique], elements[:, num_unique:])
    ]


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b000_1_1000000001_11 << 40
    (registers,) = hyperminhash.sketch(
        [np.array([min_hash, min_hash + 2**55], np.uint64)]
    )
    assert (
        registers[5] == (3 + 1) << 10 | 0b1000000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [100, 3000])
def test_jaccard_estimate_corrects_for_expected_collisions(size):
    left, right = sketch_pairs(3000, 0, size)
    sizes = np.full(3000, size)
    observed = np.count_nonzero((left == right) & (left > 0))
    predicted = hyperminhash.expected_collisions(sizes, sizes).sum()
    assert observed == approx(predicted, abs=3.5 * predicted**0.5)
    assert hyperminhash.estimate_jaccard(left, right, sizes, sizes)[0].mean() == approx(
        0, abs=6e-5
    )


@pytest.mark.parametrize("own", [1, 5, 200])
def test_lsh_bands_find_pairs_at_threshold_regardless_of_set_size(own):
    band_width = hyperminhash.choose_band_width(0.8)
    sizes = np.full(2000, 9 * own)
    left, right = sketch_pairs(2000, 8 * own, own)
    assert hyperminhash.estimate_jaccard(left, right, sizes, sizes)[0].mean() == approx(
        0.8, abs=0.005
    )
    left = hyperminhash.band_keys(left, band_width)
    right = hyperminhash.band_keys(right, band_width)
    assert (left == right).any(axis=1).all()
    assert not (left[1:] == right[:-1]).any()


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 1024), (1, 8)])
def test_groups_match_brute_force(spark, width, tile_rows):
    rng = random.Random(width)
    original = random_words(rng, 100)
    passage = random_words(rng, 70)
    chain_words = random_words(rng, 300)
    edited = [
        [rng.choice([word] * 22 + random_words(rng, 1)) for word in original]
        for _ in range(80)
    ]
    overlapping = [
        [*passage, *random_words(rng, rng.randint(5, 25))] for _ in range(60)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    short = [
        list("abcde"),
        list("ABCDEF"),
        list("abcd"),
        list("mnop"),
        list("mnoq"),
        ["É"],
        ["é"],
        ["one"],
        ["ONE"],
    ]
    tokenized_docs = [*edited, *overlapping, *chain, *short, *edited[:5] * 3]
    rng.shuffle(tokenized_docs)
    texts = [" ".join(words) for words in tokenized_docs]
    normalized_docs = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in normalized_docs
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = reference_component_ids(len(texts), edges)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), width, 0.8, tile_rows
    ).drop("key")
    assert sorted(groups_df.collect()) == [
        (i, len(shingle_sets[i]), min_id, min_id == i)
        for i, min_id in enumerate(component_ids)
    ]


def test_documents_sharing_only_a_passage_are_not_compared(spark, monkeypatch):
    def tiling_spy(members_df):
        assignments_df = original_tiling(members_df)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    rng = random.Random(3)
    assignment_counts = []
    original_tiling = near_duplicates.meet_in_tiles
    passage = random_words(rng, 75)
    texts = [" ".join([*passage, *random_words(rng, 25)]) for _ in range(1500)]
    monkeypatch.setattr(near_duplicates, "meet_in_tiles", tiling_spy)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, [*texts, f"{texts[7]} again"]), tile_rows=16
    )
    assert groups_df.where("NOT kept").select("doc_id", "component_id").collect() == [
        (1500, 7)
    ]
    assert sum(assignment_counts) < 1500


def test_keeps_one_row_per_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} more",
        "twice",
        "twice",
        "same id",
        "twice",
        "twice",
    ]
    ids = [*range(17), 20, 20, 20, None, None]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=ids, n_chars=range(22)),
        "kept",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_records(deduplicated_df, "n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in rows] == [*range(11), 20, 20, None, None]
    assert_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
