"""Tests for the shared kernels, checked against pure-Python reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import ascii_lower, split_words
from tickloom.llm.arrays import iter_slices
from tickloom.llm.dataflow import map_groups
from tickloom.llm.tiling import meet_in_tiles, iter_candidate_pairs
from tickloom.llm.words import Words, shingle_counts, text_slices

FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "é", "\0", "\xa0", "12345678", "b" * 31, " ", "\n", "\x0b"]
)
TEXTS = st.lists(st.none() | st.lists(FRAGMENTS, max_size=25).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_and_hashing(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    codes, dictionary = words.encode()
    actual = [word.decode() for word in dictionary.take(codes).to_pylist()]
    assert [actual[span] for span in iter_slices(words.bounds)] == [
        split_words(text) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    def reference_counts(text):
        words = split_words(ascii_lower(text or ""))
        return Counter(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )

    hash_counts = [
        Counter(dict(zip(*shingles)))
        for shingles in shingle_counts(pa.array(texts, pa.string()), width)
    ]
    for left, left_text in zip(hash_counts, texts, strict=True):
        for right, right_text in zip(hash_counts, texts):
            assert sorted((left & right).values()) == sorted(
                (reference_counts(left_text) & reference_counts(right_text)).values()
            )


def test_slices_are_size_bounded_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "d", ""])
    assert list(text_slices(texts, 8)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(text_slices(texts[:0])) == []


def test_map_groups_passes_complete_groups_to_kernel(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        return {"key": keys, "size": counts}

    df = spark.range(97 * 20).select(
        F.when(F.col("id") < 97 * 3, 0).otherwise(F.floor(F.sqrt("id"))).alias("key")
    )
    actual = map_groups(df, "key", count_by_key, "key long, size long").collect()
    assert sorted(actual) == sorted(df.groupBy("key").count().collect())


def test_tiling_generates_each_candidate_pair_once(spark):
    members_df = spark.range(40).selectExpr(
        "id", "id % 2 AS bucket", "id % 5 AS tile", "6L AS tiles", "3L AS open_tiles"
    )
    assignments = meet_in_tiles(members_df).toArrow()
    ids, tile_pair_ids, sides = (
        assignments[name].to_numpy() for name in ("id", "meeting", "side")
    )
    actual = [
        tuple(sorted(pair))
        for pairs in iter_candidate_pairs(tile_pair_ids, sides)
        for pair in ids[pairs].T
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(40), 2)
        if a % 2 == b % 2 and min(a % 5, b % 5) < 3
    ]
    assert max(Counter(tile_pair_ids).values()) == 8
