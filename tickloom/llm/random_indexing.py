"""Random-indexing word vectors (Kanerva et al., CogSci 2000) and pooled document features.

Each word has a sparse random *index vector* of +1 and -1 entries derived from its hash. Its *word vector* is the sum
of its neighbours' index vectors across the corpus, so words used in similar contexts get similar vectors. Words are
hashed into a fixed number of buckets, which bounds the table size regardless of vocabulary size.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.llm.arrays import iter_slices, find_run_offsets
from tickloom.llm.dataflow import Columns, map_batches
from tickloom.llm.words import WHITE_SPACE, Words, text_slices

HASH_BUCKETS = 1 << 15
DIMENSIONS = 64
FEATURES = 2 * DIMENSIONS + 2

# Runs of punctuation and line breaks are tokenized as separate words because they are strong quality signals.
_BYTE_CLASSES = bytes(
    (
        3
        if character == "\n"
        else 2 if character in string.punctuation else character not in WHITE_SPACE
    )
    for character in map(chr, range(256))
)
# Each of these hash bytes sets one index vector entry. Left and right neighbours use different bytes.
_LEFT_BYTES, _RIGHT_BYTES = (2, 3, 4), (5, 6, 7)
_BLOCKS = 128
_TASKS_PER_SUM = 512


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector for each hash bucket seen in context, and zeros for the others."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return a vector of ``FEATURES`` values for each full text, or zeros if the text has no words.

        The features are the mean vector of all words, the mean vector of distinct words, the log word count and the
        fraction of words that are distinct.
        """
        words = Words.of(texts, _BYTE_CLASSES)
        buckets = _hash_to_bucket(words.hashes())
        pooled = np.zeros((len(texts), FEATURES), np.float32)
        for features, word_slice in zip(pooled, iter_slices(words.bounds)):
            if len(sorted_buckets := np.sort(buckets[word_slice])):
                runs = find_run_offsets(sorted_buckets)
                n_unique = len(runs) - 1
                weights = np.array(
                    [
                        np.diff(runs) / len(sorted_buckets),
                        np.full(n_unique, 1 / n_unique),
                    ],
                    np.float32,
                )
                features[:-2] = (
                    weights @ self.table[sorted_buckets[runs[:-1]]]
                ).ravel()
                features[-2:] = np.log1p(len(sorted_buckets)), n_unique / len(
                    sorted_buckets
                )
        return pooled


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn word vectors by summing each word's contexts. Integer sums make the result independent of partitioning.

    Each task builds a table of partial sums. The tables are split into blocks and aggregated in two stages, so no
    single task reads them all.
    """
    schema = "team int, block int, sums binary"
    blocks = map_batches(docs.select("text"), _sum_contexts, schema)
    for partition_cols in (["team", "block"], ["block"]):
        blocks = map_batches(blocks.repartition(*partition_cols), _sum_blocks, schema)
    sums = np.zeros((_BLOCKS, HASH_BUCKETS * DIMENSIONS // _BLOCKS), np.float32)
    for row in blocks.collect():
        sums[row.block] = np.frombuffer(row.sums, np.int64)
    sums = sums.reshape(HASH_BUCKETS, DIMENSIONS)

    # Frequent neighbours dominate every sum, so project out the mean direction to keep the word-specific component.
    mean_direction = _l2_normalize(sums.sum(axis=0))
    return WordVectors(
        _l2_normalize(sums - np.outer(sums @ mean_direction, mean_direction))
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words = Words.of(batch["text"][chunk], _BYTE_CLASSES)
            hashes = words.hashes()
            offsets = _hash_to_bucket(hashes) * DIMENSIONS
            hash_bytes = hashes.astype("<u8").view(np.int8).reshape(-1, 8)
            left = np.flatnonzero(np.diff(words.owners) == 0)
            for word, neighbour, byte_indices in (
                (left + 1, left, _LEFT_BYTES),
                (left, left + 1, _RIGHT_BYTES),
            ):
                entries = hash_bytes[neighbour][:, byte_indices]
                flat_indices = offsets[word, None] + (entries & (DIMENSIONS - 1))
                np.add.at(
                    sums, flat_indices.ravel(), np.where(entries < 0, -1, 1).ravel()
                )
    yield _block_columns(sums.reshape(_BLOCKS, -1))


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = np.zeros((_BLOCKS, HASH_BUCKETS * DIMENSIONS // _BLOCKS), np.int64)
    for batch in batches:
        for block, partial_sum in zip(batch["block"].to_pylist(), batch["sums"]):
            sums[block] += np.frombuffer(partial_sum.as_py(), np.int64)
    yield _block_columns(sums)


def _block_columns(sums: np.ndarray) -> Columns:
    nonzero = np.flatnonzero(sums.any(axis=1))
    task_group = TaskContext.get().partitionId() // _TASKS_PER_SUM
    return {
        "team": np.full(len(nonzero), task_group),
        "block": nonzero,
        "sums": [sums[i].tobytes() for i in nonzero],
    }


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(HASH_BUCKETS - 1)).astype(np.int32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)
