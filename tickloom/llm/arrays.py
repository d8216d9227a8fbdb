"""Small numpy and Arrow idioms that the task kernels share."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the ranges ``[start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs within which none of ``keys`` changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    """The slice between each bound and the next."""
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices, each of which exceeds ``budget`` by less than the size of its last item."""
    return iter_slices(find_run_offsets(lengths_to_offsets(sizes)[:-1] // budget))


def merge_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Unite, in place, the groups that ``members`` belong to under the least of their labels."""
    found = np.unique(labels[members])
    if len(found) > 1:
        labels[np.isin(labels, found[1:])] = found[0]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and each value's bounds in them. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each bound and the next."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The list of ``values`` between each bound and the next."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: object) -> pa.Array:
    """One struct per position, from equally long columns."""
    return pa.record_batch(fields).to_struct_array()


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named columns as arrays, which may be read-only."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
