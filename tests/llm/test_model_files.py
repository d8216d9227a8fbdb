"""Tests that models produce identical results after a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickloom.llm import model_files
from tickloom.llm.language import LanguageModel
from tickloom.llm.lattice import Vocabulary
from tickloom.llm.network import Network
from tickloom.llm.quality import QualityModel
from tickloom.llm.random_indexing import DIMENSIONS, FEATURES, HASH_BUCKETS, WordVectors

TEXTS = pa.array([*EDGE_CASE_TEXTS, "ab", "é ba"])


@pytest.mark.parametrize("languages", [(), ("aa", "éé")])
def test_language_model_round_trip(spark, tmp_path, languages):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "model")
    vocabulary = Vocabulary([b" a", b"ab", b"\x00\x00", "é".encode()])
    log_probs = rng.normal(-5, 1, (len(languages), len(vocabulary))).astype(np.float32)
    model = LanguageModel(
        vocabulary, languages, rng.normal(size=len(languages)), log_probs
    )
    model_files.save_language_model(spark, model, path)
    assert model_files.load_language_model(spark, path).predictor()(
        TEXTS
    ) == model.predictor()(TEXTS)
    with pytest.raises(ValueError, match="another kind"):
        model_files.load_quality_model(spark, path)


def test_quality_model_round_trip(spark, tmp_path):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "model")
    weights = tuple(rng.normal(size=shape) for shape in [(FEATURES, 4), 4, 4, 1])
    network = Network(
        rng.normal(size=FEATURES), rng.uniform(1, 2, FEATURES), weights, temperature=9.5
    )
    model = QualityModel(
        WordVectors(rng.normal(size=(HASH_BUCKETS, DIMENSIONS)).astype(np.float32)),
        network,
    )
    model_files.save_quality_model(spark, model, path)
    assert (
        model_files.load_quality_model(spark, path).score(TEXTS).tolist()
        == model.score(TEXTS).tolist()
    )
