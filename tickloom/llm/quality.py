"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import get_bytes_and_offsets
from tickloom.llm.dataflow import make_text_udf, with_struct_fields
from tickloom.llm.network import Network
from tickloom.llm.random_indexing import FEATURES, WordVectors, learn_word_vectors

# Every Nth example of each class is held out from training and used for temperature scaling.
_CALIBRATION_STRIDE = 6


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier over their pooled features. About 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.network.probabilities(self.vectors.pool(texts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 40_000,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all ``docs``, then train the network on documents with a ``label`` of 0 or 1.

    At most ``max_examples`` documents are sampled by a hash of ``doc_id``. Null and non-binary labels are ignored,
    as are ids with conflicting labels or no matching document. Duplicate rows count once. With only one class, all
    texts get the same score; with no labelled examples, that score is 0.5.
    """
    vectors = learn_word_vectors(docs)
    numeric_labels = labels.select(
        "doc_id", F.col(label).try_cast("double").alias("label")
    )
    sampled = (
        numeric_labels.where(
            F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0)
        )
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0.0, 1.0))
        .withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("lot")
        .limit(max_examples)
    )
    pool_udf = make_text_udf(
        lambda texts: [row.tobytes() for row in vectors.pool(texts)], "binary"
    )
    pooled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("features", pool_udf("text"))
    )
    examples = (
        pooled.groupBy("label", "lot")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    examples = examples.sort_by([("label", "ascending"), ("lot", "ascending")])

    features = (
        get_bytes_and_offsets(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, FEATURES)
    )
    targets = examples["label"].to_numpy()
    index_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
    held_out = (index_in_class + 1) % _CALIBRATION_STRIDE == 0
    network = Network.fit(features[~held_out], targets[~held_out], seed)
    return QualityModel(
        vectors, network.calibrated(features[held_out], targets[held_out])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted`` (1 if >= 0.5, else 0).

    Reads only the text column and needs no shuffle. Null and empty texts are scored as texts with no words.
    """
    scored = with_struct_fields(
        docs,
        F.struct(make_text_udf(model.score, "double")("text").alias("score")),
        "score",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
