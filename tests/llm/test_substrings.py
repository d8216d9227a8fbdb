"""Tests for substring deduplication, checked against a brute-force index of all sliding windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.rows import collect_records
from tickloom.llm.substrings import partition_suffixes, remove_repeated_passages
from tickloom.llm.suffix_tree import anchored_excerpts, find_earliest_docs
from tickloom.llm.words import Words


def first_doc_per_window(tokenized_docs, window_size):
    """Map each (document index, window start) pair to the first document containing that window."""
    first_seen = {}
    return {
        (doc_id, start): first_seen.setdefault(
            tuple(words[start : start + window_size]), doc_id
        )
        for doc_id, words in enumerate(tokenized_docs)
        for start in range(len(words) - window_size + 1)
    }


def reference_retained_words(texts, window_size):
    tokenized_docs = [split_words(text) for text in texts]
    duplicate_windows = [
        location
        for location, first_doc in first_doc_per_window(
            tokenized_docs, window_size
        ).items()
        if first_doc < location[0]
    ]
    removed_positions = {
        (doc_id, start + offset)
        for doc_id, start in duplicate_windows
        for offset in range(window_size)
    }
    return [
        [
            word
            for position, word in enumerate(words)
            if (doc_id, position) not in removed_positions
        ]
        for doc_id, words in enumerate(tokenized_docs)
    ]


@pytest.fixture(scope="module")
def planted():
    """Build a corpus with a shared passage and line in varied contexts, near-threshold passages, duplicates and periodic texts."""
    rng = random.Random(1)
    passage = random_words(rng, 70)
    line = random_words(rng, 30)
    base_words = random_words(rng, 200)
    texts = [
        [*random_words(rng, rng.randint(0, 40), 2), *passage, *random_words(rng, 30, 2)]
        for _ in range(30)
    ]
    texts += [
        [*random_words(rng, 30), *line, *random_words(rng, 30)] for _ in range(20)
    ]
    texts += [
        base_words,
        base_words,
        *[[f"x{n}", *base_words[n : 2 * n], f"y{n}"] for n in (49, 50, 51)],
        random_words(rng, 60) * 2,
    ]
    texts += [["la"] * 49, ["la"] * 120, ["la"] * 50, ["a", "b"] * 40, ["b", "a"] * 25]
    texts.append([word.upper() for word in base_words])
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t "]).join(words) for words in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("aab"), max_size=30), min_size=1, max_size=6),
    st.integers(1, 9),
    st.data(),
)
def test_sparse_suffix_tree_finds_first_document_for_each_window(
    tokenized_docs, window_size, data
):
    prefix_words = data.draw(st.integers(1, window_size))
    excerpts = anchored_excerpts(
        Words.of(pa.array(map(" ".join, tokenized_docs))), window_size, prefix_words
    )
    doc_ids = excerpts["row"]
    starts = excerpts["start"]
    first_docs = {}
    if len(doc_ids):
        texts = [
            " ".join(tokenized_docs[doc_id][start : start + n + window_size - 1])
            for doc_id, start, n in zip(doc_ids, starts, excerpts["windows"])
        ]
        matches = find_earliest_docs(
            Words.of(pa.array(texts)), excerpts["lead"], doc_ids, window_size
        )
        for leaf, offset, count, first_doc in zip(*matches):
            first_docs |= {
                (doc_ids[leaf], starts[leaf] + offset + step): first_doc
                for step in range(count)
            }
    assert first_docs == first_doc_per_window(tokenized_docs, window_size)


@pytest.mark.parametrize("max_leaves", [2048, 3])
def test_removes_exactly_the_duplicate_windows(spark, planted, max_leaves):
    rows = collect_records(
        remove_repeated_passages(make_documents(spark, planted), 50, max_leaves),
        "doc_id",
    )
    assert [split_words(row["text"]) for row in rows] == reference_retained_words(
        planted, 50
    )
    for row, text in zip(rows, planted):
        assert (
            row["n_words"]
            == len(split_words(text))
            == len(split_words(row["text"])) + row["n_removed"]
        )
        assert row["n_removed"] == sum(span["length"] for span in row["removed"])


def test_prefixes_are_extended_until_subtrees_fit_max_leaves(spark, planted):
    def get_max_subtree_size(max_leaves):
        _, leaves = partition_suffixes(make_documents(spark, planted), 50, max_leaves)
        return leaves.groupBy("excerpt.prefix").count().agg(F.max("count")).first()[0]

    assert get_max_subtree_size(5) <= 5 < 20 <= get_max_subtree_size(2048)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1],
        "a b c d",
        "a b c d",
        "x\ta b c\n\ny  b c d ",
        "a b c",
        "a b c",
    ]
    texts += ["p q r", "p q r"]
    doc_ids = [*range(9), 10, 10, 11, 11, None, None, 12]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=doc_ids, n_chars=range(16)),
        "n_words",
        "removed",
    )
    rows = collect_records(remove_repeated_passages(docs, window=3), "n_chars")
    assert [row["text"] for row in rows] == [
        *EDGE_CASE_TEXTS,
        "",
        "a b c d",
        "a b c d",
        "x\ty  ",
        "",
        *texts[-3:],
    ]
    assert [row["n_words"] for row in rows] == [
        len(split_words(text)) for text in texts
    ]
    assert rows[11]["removed"] == [{"start": 1, "length": 3}, {"start": 5, "length": 3}]
    assert_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert (
        remove_repeated_passages(make_documents(spark, []))
        .select("n_words", "n_removed", "removed")
        .isEmpty()
    )
