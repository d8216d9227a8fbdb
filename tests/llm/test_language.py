"""Tests for language identification: lattice sums against brute force, and predictions on synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.compare import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.rows import collect_records
from tickloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tickloom.llm.lattice import Lattice, Vocabulary

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["ka", "sch", "ung", "ta"],
    "cc": ["да", "ни", "ло"],
}


def random_sentence(rng, language, num_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 5
    texts = [random_sentence(rng, language) for language in languages]
    train_df = make_documents(
        spark,
        [*texts, None, "", "unlabelled"],
        lang=[*languages, "textless", "aa", None],
    )
    return fit_language_model(
        with_clashing_columns(train_df, "language", "rate"), documents_per_language=50
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(
        [b" a", b"ab", b"aba", b"ba", b" abab", b"a b", b"  ", "é".encode()]
    )
    pieces = vocabulary.pieces.to_pylist()
    log_probs = np.random.default_rng(0).normal(-3, 1, len(pieces))
    words = ["abab", "b", "éaba", "xyz", "ababababa"]
    lattice = Lattice(vocabulary, pa.array(words))
    likelihoods, expected_counts = [], Counter()
    for word in words:
        paths = [
            (path, math.exp(log_probs[path].sum()))
            for path in iter_segmentations(f" {word}".encode(), pieces)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece_id in path:
                expected_counts[piece_id] += weight / likelihoods[-1]
    assert lattice.log_likelihoods(log_probs[lattice.pieces]) == approx(
        np.log(likelihoods)
    )
    actual_counts = np.bincount(
        lattice.pieces, lattice.posteriors(log_probs[lattice.pieces]), len(pieces)
    )
    assert actual_counts == approx(
        [expected_counts[piece_id] for piece_id in range(len(pieces))]
    )


def test_long_word_does_not_underflow():
    vocabulary = Vocabulary([b"aa"])
    lattice = Lattice(vocabulary, pa.array(["a" * 2000]))
    lengths = np.array([len(piece) for piece in vocabulary.pieces.to_pylist()])
    log_fibonacci = 2001 * math.log((1 + 5**0.5) / 2) - math.log(5) / 2
    assert lattice.log_likelihoods(-20.0 * lengths[lattice.pieces]) == approx(
        [log_fibonacci - 20 * 2001]
    )


def test_identifies_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    texts = [random_sentence(rng, language).upper() for language in languages]
    assert model.languages == ("aa", "bb", "cc")
    predictions_df = identify_language(
        make_documents(spark, texts, lang=["cc"] * 60), model
    )
    assert column(predictions_df, "lang_pred", "doc_id") == languages


def test_fit_converges_within_tolerance(spark):
    words = random_sentence(random.Random(4), "bb", 3000).split()
    fitted_model = fit_language_model(
        make_documents(spark, [" ".join(words)], lang=["bb"]), tolerance=0.005
    )
    lattice = Lattice(fitted_model.vocabulary, pa.array(words))
    log_probs = fitted_model.log_pieces[0]
    counts = (
        np.bincount(
            lattice.pieces,
            lattice.posteriors(log_probs[lattice.pieces]),
            len(log_probs),
        )
        + 0.01
    )
    assert np.abs(counts / counts.sum() - np.exp(log_probs)).sum() / 2 <= 0.005


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{random_sentence(rng, 'aa', 20_000)} {random_sentence(rng, 'cc', 60_000)}"
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_long_text_without_whitespace_is_not_truncated(spark, model):
    text = "kalo" * 100_000 + "дани" * 500_000
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "kalomi", "kalomi", "даними"],
        doc_id=[*range(8), 9, 9, None],
    )
    rows = collect_records(
        identify_language(with_clashing_columns(docs, "score"), model), "doc_id"
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[1:5]] == [("und", 0)] * 4
    assert all(
        row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        for row in [rows[0], *rows[5:]]
    )
    assert len(rows) == 11 and rows[-1] == rows[-2]
    assert_columns_preserved(rows)
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_tie_resolves_to_first_language_and_is_dropped_as_low_confidence(spark):
    docs = make_documents(
        spark, ["kalo mita", "kalo mita", "дани", "42"], lang=["y", "x", "z", None]
    )
    model = fit_language_model(docs)
    assert identify_language(docs, model).select("lang_pred", "score").first() == (
        "x",
        approx(0.5, abs=0.01),
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.where("doc_id = 2").collect()
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, ["word", "42", None])
    assert set(
        identify_language(docs, model).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    assert column(filter_by_language_score(docs, model), "text", "doc_id") == ["word"]
