"""The quality classifier: word vectors, the network's gradients and calibration, and scores on odd input."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.compare import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.rows import collect_records, table
from tickloom.llm.network import Network
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.random_indexing import DIMENSIONS, learn_word_vectors


def labels(spark, pairs):
    return table(
        spark,
        "doc_id bigint, quality int",
        [{"doc_id": doc_id, "quality": mark} for doc_id, mark in pairs],
    )


def test_words_used_alike_get_similar_vectors_in_any_partitioning(spark):
    settings = {
        "the {} sleeps": ["cat", "dog"],
        "pay {} now": ["euros", "pounds"],
        "very {} indeed": ["hot", "cold"],
    }
    docs = make_documents(
        spark,
        [frame.format(word) for frame, words in settings.items() for word in words],
    )
    vectors = learn_word_vectors(docs)
    cat, dog, euros = vectors.pool(pa.array(["cat", "dog", "euros"]))[:, :DIMENSIONS]
    assert cat @ dog == approx(1, abs=1e-5) and cat @ euros < 0.5
    assert (learn_word_vectors(docs.repartition(5)).table == vectors.table).all()


def test_the_gradients_are_those_of_the_loss():
    generator = np.random.default_rng(0)
    features = generator.normal(size=(20, 3))
    truth = generator.integers(0, 2, 20)
    weights = tuple(generator.normal(size=shape) for shape in [(3, 4), 4, 4, 1])
    network = Network(np.zeros(3), np.ones(3), weights)

    def loss():
        ones = network.probabilities(features)
        squares = (weights[0] ** 2).sum() + (weights[2] ** 2).sum()
        return -np.log(np.where(truth, ones, 1 - ones)).mean() + 0.05 * squares

    for weight, gradient in zip(
        weights, network.gradients(features, truth, penalty=0.1)
    ):
        for place in np.ndindex(weight.shape):
            before = loss()
            weight[place] += 1e-7
            assert (loss() - before) / 1e-7 == approx(gradient[place], abs=1e-4)


def test_the_hidden_layer_learns_what_no_line_separates():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    truth = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:2000], truth[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) >= 0.5) == truth[2000:]) > 0.9
    )


def test_calibration_undoes_overconfidence():
    generator = np.random.default_rng(2)
    log_odds = generator.normal(0, 2, (20_000, 1))
    truth = generator.random(20_000) < 1 / (1 + np.exp(-log_odds[:, 0]))
    weights = (np.array([[1.0, -1.0]]), np.zeros(2), np.array([3.0, -3.0]), np.zeros(1))
    tripled = Network(np.zeros(1), np.ones(1), weights)
    assert tripled.calibrated(log_odds, truth).temperature == approx(3, rel=0.06)


def test_junk_is_told_from_prose_and_odd_rows_get_a_score(spark):
    generator = random.Random(3)
    # Every third text is garbled on purpose.
    texts = [
        (" " if number % 3 else "$$$ ").join(random_words(generator, 60, 300))
        for number in range(300)
    ]
    marks = [(number, int(number % 3 > 0)) for number in range(200)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    docs = make_documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, texts[4], texts[5]],
        doc_id=[*range(308), 4, None],
        n_chars=range(310),
    )
    docs = with_clashing_columns(docs, "label", "score", "features")
    model = fit_quality_model(docs, labels(spark, marks), max_examples=150)
    rows = collect_records(score_quality(docs, model), "n_chars")
    assert [row["predicted"] for row in rows[200:300]] == [
        int(number % 3 > 0) for number in range(200, 300)
    ]
    assert len(rows) == 310 and all(0 <= row["score"] <= 1 for row in rows)
    assert rows[300]["score"] == approx(rows[301]["score"])
    assert [row["score"] for row in rows[-2:]] == approx(
        [rows[4]["score"], rows[5]["score"]]
    )
    assert_columns_preserved(rows)


@pytest.mark.parametrize(
    ("texts", "marks", "score"),
    [([], [], 0), ("ab", [], 0.5), ("ab", [(0, 0), (1, 0)], 0.25)],
)
def test_too_little_to_learn_from_gives_a_constant(spark, texts, marks, score):
    docs = make_documents(spark, texts)
    scored = score_quality(docs, fit_quality_model(docs, labels(spark, marks)))
    assert column(scored, "score", "doc_id") == approx([score] * len(texts))
    assert column(scored, "predicted", "doc_id") == [score >= 0.5] * len(texts)
