"""Sparse word-level suffix trees for finding repeated word sequences.

A *window* is a fixed number of consecutive words. Its *anchor* is the suffix that starts at its minimizer (the prefix
with the smallest hash), so identical windows are anchored at the same offset (Roberts et al., Bioinformatics 2004).
Indexing only the anchored suffixes therefore finds every repeated window, and consecutive windows usually share an
anchor. An *excerpt* spans all windows that share an anchor: the start of the suffix plus a short left context.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tickloom.llm.words import SpanHasher, Words

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def anchored_excerpts(
    words: Words, window_size: int, prefix_words: int
) -> dict[str, np.ndarray]:
    """Extract the anchored excerpts from a batch of texts.

    Each excerpt has its text's ``row`` index, its ``start`` offset in that text, its number of ``windows``, the number
    of words before the anchor (``lead``), a hash of the anchored suffix's ``prefix`` and a ``digest`` of all its words.
    """
    hash_span = SpanHasher(words)
    positions = np.arange(max(len(words.starts) - prefix_words + 1, 0))
    prefix_hashes = hash_span(positions, positions + prefix_words)
    minimizers = _sliding_minimum(
        (prefix_hashes & ~_POSITION_MASK) | positions.astype(np.uint64),
        window_size - prefix_words + 1,
    )

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    anchors = (minimizers[window_starts] & _POSITION_MASK).astype(np.int64)
    run_offsets = find_run_offsets(anchors)
    starts = window_starts[run_offsets[:-1]]
    anchors = anchors[run_offsets[:-1]]
    window_counts = np.diff(run_offsets)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return {
        "row": rows,
        "start": starts - words.bounds[rows],
        "windows": window_counts,
        "lead": anchors - starts,
        "prefix": prefix_hashes[anchors].view(np.int64),
        "digest": hash_span(starts, starts + window_counts + window_size - 1).view(
            np.int64
        ),
    }


@dataclass(frozen=True)
class SuffixTree:
    """A compact trie of word sequences, stored as leaf ranks and a longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of leaves whose adjacent LCP values are all at least ``d``
    (Abouelhoda et al., J. Discrete Algorithms 2004).
    """

    leaf_ranks: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "SuffixTree":
        """Build a tree with one leaf per row of word ids."""
        order = np.argsort(
            paths.view(np.dtype((np.void, paths.itemsize * paths.shape[1]))).ravel()
        )
        sorted_paths = paths[order]
        matches = sorted_paths[1:] == sorted_paths[:-1]
        lcp_lengths = np.where(
            matches.all(axis=1), paths.shape[1], matches.argmin(axis=1)
        )
        return cls(np.argsort(order), np.concatenate([[0], lcp_lengths]))

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` words deep."""
        return np.cumsum(self.branch_depths < depth)[self.leaf_ranks]


def find_earliest_docs(
    excerpts: Words, anchor_offsets: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window, find the smallest document id among the excerpts that contain it.

    Leaves under a node of depth ``d`` share ``d`` words. They share a full window if the ``window_size - d`` words to
    their left also match, which is checked with a tree of reversed contexts. Returns the maximal runs of windows with
    the same earliest document, as arrays of excerpt index, first window, window count and document id.
    """
    word_ids, _ = excerpts.encode()
    anchors = excerpts.bounds[:-1] + anchor_offsets
    window_counts = excerpts.counts - window_size + 1
    max_context_len = int(anchor_offsets.max())
    suffix_tree = SuffixTree.of(
        _padded_prefixes(
            word_ids, anchors, excerpts.counts - anchor_offsets, window_size
        )
    )
    context_tree = SuffixTree.of(
        _padded_prefixes(
            word_ids[::-1],
            len(word_ids) - anchors,
            anchor_offsets,
            max(max_context_len, 1),
        )
    )

    window_offsets = lengths_to_offsets(window_counts)
    earliest_docs = np.empty(window_offsets[-1], np.int64)
    for context_len in range(max_context_len + 1):
        leaves = np.flatnonzero(
            (context_len <= anchor_offsets)
            & (anchor_offsets - context_len < window_counts)
        )
        node_keys = (
            suffix_tree.ancestors(window_size - context_len)[leaves] << 32
            | context_tree.ancestors(context_len)[leaves]
        )
        unique_keys, group_ids = np.unique(node_keys, return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        earliest_docs[window_offsets[leaves] + anchor_offsets[leaves] - context_len] = (
            min_doc_ids[group_ids]
        )

    excerpt_ids = np.repeat(np.arange(len(anchor_offsets)), window_counts)
    run_offsets = find_run_offsets(excerpt_ids, earliest_docs)
    starts = run_offsets[:-1]
    return (
        excerpt_ids[starts],
        starts - window_offsets[excerpt_ids[starts]],
        np.diff(run_offsets),
        earliest_docs[starts],
    )


def _padded_prefixes(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the first ``depth`` word ids of each sequence as a row, right-padded with -1."""
    padded = np.concatenate([word_ids, np.full(depth, -1, word_ids.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[starts]
    return np.ascontiguousarray(np.where(np.arange(depth) < lengths[:, None], rows, -1))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
