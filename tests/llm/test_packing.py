"""Tests for tokenization and sequence packing: token IDs match the tokenizer and documents can be reconstructed."""

import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.rows import collect_records
from tickloom.llm.packing import (
    TOKENIZER_FILE,
    Piece,
    pack_best_fit,
    pack_documents,
    explode_pieces,
    pad_sequences,
)
from tickloom.llm.tokenizing import TextEncoder, tokenizer_file

FRAGMENTS = [
    *"aZ7.,' \n\t\r\x0b\x1c\x7f\x85\xa0 　àéя中😀",
    "'s",
    "  ",
    "\n\n",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_file(TOKENIZER_FILE)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition)


def reference_token_ids(encoder, text, *suffix_ids):
    return np.array(
        [
            *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            *suffix_ids,
        ],
        "<u4",
    ).tobytes()


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    assert list(encoder.encode(pa.array(texts, pa.string()))) == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_other_tokenizer_configs_fall_back_to_full_text_encoding(definition):
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    assert list(encoder.encode(pa.array(["one\ntwo three"]))) == [
        reference_token_ids(encoder, "one\ntwo three")
    ]


def test_packing_uses_best_fit_and_emits_fullest_window_first():
    pieces = [
        Piece(0, 0, length, bytes(4 * length)) for length in (6, 7, 2, 10, 5, 4, 3)
    ]
    windows = [
        ([piece.length for piece in window.pieces], window.leftover)
        for window in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([10], False), ([7, 2], False), ([6, 4], False), ([5, 3], True)]


def test_packs_each_token_exactly_once_with_low_padding(spark, encoder):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, int(rng.expovariate(1 / 12)))) for _ in range(1500)
    ]
    sequences = pack_documents(
        make_documents(spark, texts), max_tokens=128, end_id=1, open_windows=16
    )
    token_ids_by_doc = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    pieces = collect_records(explode_pieces(sequences), "sequence_id", "offset")
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]] and piece[
            "ids_crc32"
        ] == zlib.crc32(piece["ids"])
        assert piece["length"] == min(128, piece["doc_tokens"] - piece["start"])
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert 4 * piece["start"] == len(token_ids_by_doc[piece["doc_id"]])
        token_ids_by_doc[piece["doc_id"]] += piece["ids"]
    assert token_ids_by_doc == {
        doc_id: reference_token_ids(encoder, text, 1)
        for doc_id, text in enumerate(texts)
    }
    assert (
        dict(sequences.select("sequence_id", "n_tokens").collect()) == sequence_lengths
    )
    assert max(sequence_lengths.values()) == 128 and sum(
        sequence_lengths.values()
    ) > 0.98 * 128 * len(sequence_lengths)


def test_merges_partial_sequences_across_partitions(spark):
    assert (
        pack_documents(
            make_documents(spark, ["a"] * 8).repartition(8), max_tokens=16
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("text", "padding"), [("a b", 5), ("a b c", 0), ("a b c d e f g", 0)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, encoder, text, padding
):
    (padded,) = collect_records(
        pad_sequences(
            pack_documents(make_documents(spark, [text]), max_tokens=8),
            max_tokens=8,
            pad_id=300,
        )
    )
    assert (padded["ids"], padded["padding"]) == (
        reference_token_ids(encoder, text, 1, *[300] * padding),
        padding,
    )


def test_handles_edge_case_rows(spark, encoder):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(8), 9, 9, None]
    docs = with_clashing_columns(
        make_documents(spark, texts, doc_id=doc_ids), "ids", "offset"
    )
    pieces = collect_records(explode_pieces(pack_documents(docs, end_id=7)), "start")
    for doc_id in doc_ids:
        expected = b"".join(
            reference_token_ids(encoder, text, 7)
            for text, input_id in zip(texts, doc_ids)
            if input_id == doc_id
        )
        assert (
            b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id)
            == expected
        )


def test_handles_empty_input(spark):
    assert explode_pieces(pack_documents(make_documents(spark, []))).isEmpty()
