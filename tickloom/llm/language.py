"""Language identification using unigram models marginalised over segmentations.

All languages share one fixed public subword vocabulary, and each has its own probability for every piece. A text's
likelihood is the sum over all its segmentations, computed with the forward algorithm. Pieces never cross word
boundaries, so the sum factorises over words and a task scores each distinct word once. The probabilities are learned
by expectation maximisation (Kudo, ACL 2018), with one Spark job per iteration.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    numpy_columns,
    struct_array,
)
from tickloom.llm.dataflow import (
    Columns,
    collect_at_most,
    map_batches,
    map_text_batches,
    create_broadcast_df,
    materialize,
    make_text_udf,
    with_struct_fields,
)
from tickloom.llm.lattice import Lattice, Vocabulary
from tickloom.llm.tokenizing import tokenizer_file
from tickloom.llm.words import WordCache, Words, text_slices

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The model is serialised with every task and takes 200 KB per language.
MAX_LANGUAGES = 500

_LETTER = r"\p{L}"
_PSEUDO_COUNT = 0.01
# Smaller updates are lost to rounding error in the stored log-probabilities.
_MIN_TOLERANCE = 1e-5
# Larger text batches benefit more from word deduplication; smaller lattices fit in the CPU cache.
_TEXT_BATCH_BYTES = 2 << 20
_LATTICE_BATCH_BYTES = 1 << 16
# Longer words are split and scored as several words, which bounds the size and depth of a lattice.
_MAX_WORD_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-priors (from document counts) and piece log-probabilities."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def predictor(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that predicts each text's most likely language and its posterior probability."""
        return partial(self._predict, WordCache(self._score_words))

    def _score_words(self, words: pa.Array) -> pa.Array:
        """Return each word's per-language log-likelihoods, packed as float32 bytes."""
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for chunk in text_slices(words, _LATTICE_BATCH_BYTES):
            lattice = Lattice(self.vocabulary, words[chunk])
            scores[chunk] = np.transpose(
                [
                    lattice.log_likelihoods(log_probs[lattice.pieces])
                    for log_probs in self.log_pieces
                ]
            )
        return binary_array(
            scores.ravel(),
            np.arange(len(words) + 1) * scores.itemsize * len(self.languages),
        )

    def _predict(self, score_cache: WordCache, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        words = _tokenize_words(texts)
        (word_ids, distinct_words), text_indices = words.encode(), words.owners
        language_scores = (
            get_bytes_and_offsets(score_cache(distinct_words))[0]
            .view(np.float32)
            .reshape(-1, len(self.languages))
            .T
        )
        log_joint = np.transpose(
            [
                np.bincount(text_indices, scores[word_ids], len(texts))
                for scores in language_scores
            ]
        )
        log_joint = log_joint + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 2000,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on the rows with non-null ``text`` and ``lang``.

    Training texts are deduplicated, and a language with more than ``documents_per_language`` texts is hash-sampled to
    about that size. ``vocabulary_path`` is a tiktoken file, by default the multilingual one in ``TOKENIZER_DIR``.
    Piece probabilities are initialised uniformly and re-estimated until the total variation distance between
    iterations is at most ``tolerance`` for every language. EM updates tend to zero, so training always terminates.
    """
    if not tolerance >= _MIN_TOLERANCE:
        raise ValueError(f"The tolerance must be at least {_MIN_TOLERANCE}.")
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path or tokenizer_file(VOCABULARY_FILE)
    )
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    language_stats = examples.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    language_stats = sorted(collect_at_most(language_stats, MAX_LANGUAGES, "languages"))
    sample_rates = [
        (stats.lang, index, documents_per_language / stats.texts)
        for index, stats in enumerate(language_stats)
    ]
    sample = (
        examples.join(
            create_broadcast_df(
                labelled_docs.sparkSession,
                sample_rates,
                "lang string, language int, rate double",
            ),
            "lang",
        )
        .where(F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < F.col("rate") * (1 << 52))
        .select("language", F.make_valid_utf8("text").alias("text"))
        .distinct()
    )
    word_counts = map_text_batches(
        sample, _count_words, "language int, word binary, count long", _TEXT_BATCH_BYTES
    )
    word_counts = materialize(
        word_counts.groupBy("language", "word").agg(F.sum("count").alias("count")),
        "words",
    )

    piece_log_probs = _fit_piece_log_probs(
        word_counts, vocabulary, len(language_stats), tolerance
    )
    doc_counts = np.array([stats.rows for stats in language_stats], float)
    return LanguageModel(
        vocabulary,
        tuple(stats.lang for stats in language_stats),
        np.log(doc_counts / doc_counts.sum()),
        piece_log_probs,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``. Requires no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first by code point.
    """
    predict_udf = make_text_udf(
        model.predictor(), "struct<lang_pred: string, score: double>", _TEXT_BATCH_BYTES
    )
    return with_struct_fields(
        docs, predict_udf(F.make_valid_utf8("text")), "lang_pred", "score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Keep the rows whose text contains a letter and whose top language has a probability of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so only those without letters are dropped.
    """
    docs_with_letters = docs.where(F.col("text").rlike(_LETTER))
    if not model.languages:
        return docs_with_letters
    predict = model.predictor()
    score_udf = make_text_udf(
        lambda texts: predict(texts).field("score"), "double", _TEXT_BATCH_BYTES
    )
    return docs_with_letters.where(score_udf(F.make_valid_utf8("text")) >= min_score)


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts)).chopped(_MAX_WORD_BYTES)


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = _tokenize_words(batch["text"])
    word_ids, distinct_words = words.encode()
    language_ids = batch["language"].to_numpy().astype(np.int64)[words.owners]
    packed_keys, counts = np.unique(language_ids << 32 | word_ids, return_counts=True)
    return {
        "language": packed_keys >> 32,
        "word": distinct_words.take(packed_keys & 0xFFFFFFFF),
        "count": counts,
    }


def _fit_piece_log_probs(
    word_counts: DataFrame, vocabulary: Vocabulary, num_languages: int, tolerance: float
) -> np.ndarray:
    """Run expectation maximisation until convergence and return the per-language piece log-probabilities."""
    probs = np.full((num_languages, len(vocabulary)), 1 / len(vocabulary))
    max_change = np.inf
    while max_change > tolerance:
        counts = (
            _expected_counts(word_counts, vocabulary, np.log(probs).astype(np.float32))
            + _PSEUDO_COUNT
        )
        previous_probs = probs
        probs = counts / counts.sum(axis=1, keepdims=True)
        max_change = np.abs(probs - previous_probs).sum(axis=1).max(initial=0) / 2
    return np.log(probs).astype(np.float32)


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, piece_log_probs: np.ndarray
) -> np.ndarray:
    """Compute each language's expected piece counts over all segmentations of its words (the E-step)."""

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(piece_log_probs.size)
        for batch in batches:
            for chunk in text_slices(batch["word"], _LATTICE_BATCH_BYTES):
                language_ids, counts = numpy_columns(batch[chunk], "language", "count")
                lattice = Lattice(vocabulary, batch["word"][chunk])
                flat_indices = (
                    language_ids[lattice.words] * len(vocabulary) + lattice.pieces
                )
                np.add.at(
                    totals,
                    flat_indices,
                    counts[lattice.words]
                    * lattice.posteriors(piece_log_probs.ravel()[flat_indices]),
                )
        nonzero_indices = np.flatnonzero(totals)
        yield {"cell": nonzero_indices, "count": totals[nonzero_indices]}

    partial_counts = map_batches(
        word_counts, accumulate_counts, "cell long, count double"
    )
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(piece_log_probs.size)
    totals[merged_counts["cell"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals.reshape(piece_log_probs.shape)
