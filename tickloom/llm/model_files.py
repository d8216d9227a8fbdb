"""Save and load fitted models as Parquet tables, for reuse by later batches and other applications.

A table has one row per named array, serialized in NumPy's ``.npy`` format. Nothing is pickled, so loading a model does
not execute code. Model size is independent of the corpus.
"""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.llm.arrays import binary_array, get_bytes_and_offsets
from tickloom.llm.language import LanguageModel
from tickloom.llm.lattice import Vocabulary
from tickloom.llm.network import Network
from tickloom.llm.quality import QualityModel
from tickloom.llm.random_indexing import WordVectors

_LANGUAGE_ARRAYS = (
    "piece_bytes",
    "piece_bounds",
    "languages",
    "log_priors",
    "log_pieces",
)
_QUALITY_ARRAYS = (
    "word_vectors",
    "centre",
    "spread",
    "temperature",
    "hidden",
    "hidden_bias",
    "output",
    "output_bias",
)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save ``model`` and its vocabulary to the directory ``path``, which must not already exist."""
    arrays = [
        *get_bytes_and_offsets(model.vocabulary.pieces),
        np.array(model.languages, str),
        model.log_priors,
        model.log_pieces,
    ]
    _save(spark, path, _LANGUAGE_ARRAYS, arrays)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    piece_bytes, piece_offsets, languages, log_priors, log_pieces = _load(
        spark, path, _LANGUAGE_ARRAYS
    )
    vocabulary = Vocabulary(binary_array(piece_bytes, piece_offsets).to_pylist())
    return LanguageModel(vocabulary, tuple(languages.tolist()), log_priors, log_pieces)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save ``model`` to the directory ``path``, which must not already exist."""
    network = model.network
    arrays = [
        model.vectors.table,
        network.centre,
        network.spread,
        np.array(network.temperature),
        *network.weights,
    ]
    _save(spark, path, _QUALITY_ARRAYS, arrays)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model saved by ``save_quality_model``."""
    word_vectors, mean, std, temperature, *weights = _load(spark, path, _QUALITY_ARRAYS)
    return QualityModel(
        WordVectors(word_vectors),
        Network(mean, std, tuple(weights), float(temperature)),
    )


def _save(
    spark: SparkSession, path: str, names: tuple[str, ...], arrays: list[np.ndarray]
) -> None:
    table = pa.table(
        {"name": names, "array": [_serialize_array(array) for array in arrays]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _load(spark: SparkSession, path: str, names: tuple[str, ...]) -> list[np.ndarray]:
    serialized = dict(
        spark.read.parquet(path).select("name", "array").take(len(names) + 1)
    )
    if set(serialized) != set(names):
        raise ValueError(f"{path} holds another kind of model.")
    return [np.load(io.BytesIO(serialized[name]), allow_pickle=False) for name in names]
