"""The task kernels of the near-duplicate search: sketch, band, screen by estimate, confirm by full sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tickloom.llm import hyperminhash
from tickloom.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
    merge_labels,
    numpy_columns,
    iter_slices,
    concat_ranges,
    find_run_offsets,
)
from tickloom.llm.dataflow import Columns
from tickloom.llm.tiling import iter_candidate_pairs
from tickloom.llm.words import shingle_counts

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityMatcher:
    """Executor-side kernels for a given shingle size and Jaccard similarity threshold."""

    shingle_words: int
    threshold: float

    def reaches(
        self, numerator: np.ndarray | Column, denominator: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute the size, 128-bit digest and HyperMinHash registers of each document's shingle set."""
        shingle_sets = list(self._sets(batch["text"]))
        return {
            "key": batch["key"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "registers": [row.tobytes() for row in hyperminhash.sketch(shingle_sets)],
        }

    def band(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the LSH ``buckets`` of each node, one per band."""
        for batch in batches:
            keys = hyperminhash.band_keys(
                _decode_registers(batch), hyperminhash.choose_band_width(self.threshold)
            )
            buckets = list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
            yield {"node": batch["node"], "size": batch["size"], "buckets": buckets}

    def list_shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per distinct ``shingle`` of each ``node``."""
        shingle_sets = list(self._sets(batch["text"]))
        nodes = np.repeat(
            batch["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        return {"node": nodes, "shingle": np.concatenate(shingle_sets).view(np.int64)}

    def screen(self, batch: pa.RecordBatch) -> Columns:
        """Filter the candidate pairs of each comparison block (``meeting``) by estimated similarity.

        Returns the rows in the remaining pairs, each with its row index (``seat``) and the indices of its candidate
        matches (``partners``). If the batch has a ``bucket`` column, a pair is only considered in its first matching
        band.
        """
        block_ids, sides, groups, sizes = numpy_columns(
            batch, "meeting", "side", "group", "size"
        )
        registers = _decode_registers(batch)
        has_bucket = "bucket" in batch.schema.names
        keys = (
            hyperminhash.band_keys(
                registers, hyperminhash.choose_band_width(self.threshold)
            )
            if has_bucket
            else None
        )
        candidate_pairs = [np.empty((2, 0), np.int32)]
        for pairs in iter_candidate_pairs(block_ids, sides):
            min_sizes, max_sizes = np.sort(sizes[pairs], axis=0)
            pairs = pairs[
                :, np.not_equal(*groups[pairs]) & self.reaches(min_sizes, max_sizes)
            ]
            if has_bucket:
                first_shared_bucket = keys[
                    pairs[0], np.equal(*keys[pairs]).argmax(axis=1)
                ]
                pairs = pairs[
                    :, first_shared_bucket == batch["bucket"].to_numpy()[pairs[0]]
                ]
            estimates, used_registers = hyperminhash.estimate_jaccard(
                *registers[pairs], *sizes[pairs]
            )
            margin = (
                _STANDARD_ERRORS
                * np.sqrt(self.threshold * (1 - self.threshold) / used_registers)
                + 1 / used_registers
            )
            pairs = pairs[:, estimates >= self.threshold - margin]
            candidate_pairs.append(pairs.astype(np.int32))
        left, right = np.concatenate(candidate_pairs, axis=1)
        candidate_counts = np.bincount(left, minlength=len(batch))
        row_indices = np.flatnonzero(
            candidate_counts + np.bincount(right, minlength=len(batch))
        )
        candidates = list_array(
            right[np.argsort(left, kind="stable")],
            lengths_to_offsets(candidate_counts[row_indices]),
        )
        columns = {
            name: batch[name].take(row_indices) for name in ("meeting", "node", "group")
        }
        return {**columns, "seat": row_indices, "partners": candidates}

    def confirm(self, batch: pa.RecordBatch) -> Columns:
        """Verify candidate pairs by exact Jaccard similarity, and return edges that connect the matching groups."""
        block_ids, groups, row_indices = numpy_columns(
            batch, "meeting", "group", "seat"
        )
        shingle_sets = self._sets(batch["text"])
        labels = groups.copy()
        for block in iter_slices(find_run_offsets(block_ids)):
            sort_order = np.argsort(row_indices[block])
            candidates = (
                sort_order[
                    np.searchsorted(
                        row_indices[block],
                        row_candidates.values.to_numpy(),
                        sorter=sort_order,
                    )
                ]
                for row_candidates in batch["partners"][block]
            )
            self._unite_similar(
                [next(shingle_sets) for _ in sort_order], candidates, labels[block]
            )
        return {"a": groups[labels != groups], "b": labels[labels != groups]}

    def _unite_similar(
        self,
        shingle_sets: list[np.ndarray],
        candidates: Iterator[np.ndarray],
        labels: np.ndarray,
    ) -> None:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        in_row = np.zeros(len(unique_shingles), bool)
        for row, others in enumerate(candidates):
            others = others[labels[others] != labels[row]]
            if not len(others):
                continue
            row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
            in_row[row_shingle_ids] = True
            hits = in_row[shingle_ids[concat_ranges(offsets[others], sizes[others])]]
            in_row[row_shingle_ids] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            merge_labels(
                labels,
                np.append(
                    others[self.reaches(overlap, sizes[row] + sizes[others] - overlap)],
                    row,
                ),
            )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (shingles for shingles, _ in shingle_counts(texts, self.shingle_words))


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return (
        get_bytes_and_offsets(batch["registers"])[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.BUCKETS)
    )
