"""Vectorized word splitting and shingling over the UTF-8 bytes of text batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_slices,
    chunk_by_size,
    concat_ranges,
    find_run_offsets,
    mix64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Byte class lookup table. A word is a maximal run of bytes of the same class; class 0 marks delimiters.
SPLIT_AT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))

# Limits batch size, since the kernels need tens of bytes of memory per byte of input text.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``max_bytes`` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes = SPLIT_AT_WHITE_SPACE) -> "Words":
        """Split ``texts`` into words. Null texts produce no words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[run_offsets[:-1]])
        starts = run_offsets[word_runs]
        return cls(
            data,
            starts,
            run_offsets[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def chopped(self, max_bytes: int) -> "Words":
        """Return a new ``Words`` with any word longer than ``max_bytes`` split into chunks."""
        chunk_counts = -((self.starts - self.ends) // max_bytes)
        starts = np.repeat(self.starts, chunk_counts) + max_bytes * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, chunk_counts))
        return Words(
            self.data, starts, ends, lengths_to_offsets(chunk_counts)[self.bounds]
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


class WordCache:
    """A per-word cache of the binary results of ``compute``. Stops growing once words and values reach ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.large_binary(), "value": pa.large_binary()}
        ).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value of each word, computing it on a cache miss. ``words`` must be distinct."""
        positions = pc.index_in(self._known["word"], words)
        cached_values = self._known["value"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "value": self._compute(words.take(miss_indices)),
            }
        )
        if self._known.nbytes < self._max_bytes:
            self._known = pa.concat_tables([self._known, new_entries])
        values = pa.concat_arrays([*cached_values.chunks, *new_entries["value"].chunks])
        return values.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


class SpanHasher:
    """Hashes any span of consecutive words in constant time, using a polynomial rolling hash of the word hashes."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def shingle_counts(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted 64-bit hashes and occurrence counts of each text's distinct shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has no shingles.
    """
    for batch_slice in text_slices(texts):
        words = Words.of(pc.ascii_lower(texts[batch_slice]))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = SpanHasher(words)(
            starts,
            np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts)),
        )
        for text_slice in iter_slices(lengths_to_offsets(counts)):
            sorted_hashes = np.sort(hashes[text_slice])
            run_offsets = find_run_offsets(sorted_hashes)
            yield sorted_hashes[run_offsets[:-1]], run_offsets[1:] - run_offsets[:-1]
