"""Word segmentation lattices over a fixed byte-level subword vocabulary, with forward-backward inference."""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.arrays import get_bytes_and_offsets, iter_slices, find_run_offsets

_SPACE = ord(" ")


class Vocabulary:
    """A trie of subword pieces. Every byte is a piece, so any text can be segmented; a leading space starts a word."""

    def __init__(self, pieces: Iterable[bytes]):
        subword_pieces = {
            piece for piece in pieces if piece.split() == [piece.removeprefix(b" ")]
        }
        self.pieces = pa.array(
            sorted(subword_pieces | {bytes([byte]) for byte in range(256)}), pa.binary()
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces.to_pylist():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a tiktoken file, which has a Base64-encoded piece and its rank on each line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, end offsets and ids of all pieces found in ``data``, grouped by increasing length."""
        padded = np.append(data, np.uint8(_SPACE))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | padded[starts + length]) + 1
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts[matched], starts[matched] + length, piece_ids[matched]


class Lattice:
    """A graph whose paths are the segmentations of the given words. Edge ``e`` is piece ``pieces[e]`` in word ``words[e]``.

    The graph splits into independent sublattices at every position that no piece spans. The forward and backward
    passes process all sublattices together, one byte at a time, in log space to avoid underflow on long words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        data = np.insert(data, offsets[:-1], _SPACE)
        starts, ends, piece_ids = map(np.concatenate, zip(*vocabulary.matches(data)))
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        sublattice_ids = (np.cumsum(is_boundary) - 1)[starts]
        depths = ends - boundaries[sublattice_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )

        # Each sublattice has its own entry and exit nodes, so a node's id is its byte position plus its sublattice id.
        self._sources = (starts + sublattice_ids)[order]
        self._targets = (ends + sublattice_ids)[order]
        self._entries = boundaries[:-1] + np.arange(len(boundaries) - 1)
        self._exits = self._entries + np.diff(boundaries)
        self._steps = find_run_offsets(depths[order])
        self._word_of_stretch = (np.cumsum(data == _SPACE) - 1)[boundaries[:-1]]
        self._stretches = sublattice_ids[order]
        self.pieces = piece_ids[order]

    @property
    def words(self) -> np.ndarray:
        """The word index of each edge."""
        return self._word_of_stretch[self._stretches]

    def log_likelihoods(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return np.bincount(
            self._word_of_stretch, self._forward(edge_log_probs)[self._exits]
        )

    def posteriors(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability of appearing in its word's segmentation."""
        forward = self._forward(edge_log_probs)
        edge_slices = reversed(list(iter_slices(self._steps)))
        backward = self._sweep(
            self._exits, self._targets, self._sources, edge_log_probs, edge_slices
        )
        log_totals = forward[self._exits][self._stretches]
        return np.exp(
            forward[self._sources]
            + edge_log_probs
            + backward[self._targets]
            - log_totals
        )

    def _forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._entries,
            self._sources,
            self._targets,
            edge_log_probs,
            iter_slices(self._steps),
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edge_log_probs: np.ndarray,
        edge_slices: Iterable[slice],
    ) -> np.ndarray:
        log_sums = np.full(self._exits[-1] + 1, -np.inf)
        log_sums[start_nodes] = 0.0
        for edges in edge_slices:
            np.logaddexp.at(
                log_sums,
                targets[edges],
                log_sums[sources[edges]] + edge_log_probs[edges],
            )
        return log_sums
