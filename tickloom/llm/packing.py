"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of windows open. A piece goes into the open window with the least free space that still
fits it. If none fits, the fullest window is emitted and a new one is opened. Windows still open when the tasks finish
are hash-partitioned into bounded-size groups, and each group is repacked using best-fit decreasing. Only these leftover
windows are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import iter_slices, find_run_offsets
from tickloom.llm.dataflow import Columns, map_batches, map_groups, materialize
from tickloom.llm.tokenizing import ID_TYPE, TextEncoder, tokenizer_file

TOKENIZER_FILE = "byte_bpe_50k.json"

_WINDOW_SCHEMA = """sequence_id long, n_tokens long, ids binary, leftover boolean,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_WINDOWS_PER_BATCH = 512
_LEFTOVERS_PER_GROUP = 1024


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_TYPE.itemsize


@dataclass
class Window:
    """A sequence being packed. ``leftover`` is set if it was still open at the end of the input."""

    free: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[Window]:
    """Pack ``pieces`` in input order, keeping at most ``open_windows`` windows open at a time."""
    get_free_space = attrgetter("free")
    sorted_windows: list[Window] = []
    for piece in pieces:
        best_fit_index = bisect_left(sorted_windows, piece.length, key=get_free_space)
        window = (
            sorted_windows.pop(best_fit_index)
            if best_fit_index < len(sorted_windows)
            else Window(capacity)
        )
        window.pieces.append(piece)
        window.free -= piece.length
        if not window.free:
            yield window
            continue
        if len(sorted_windows) == open_windows:
            yield sorted_windows.pop(0)
        insort(sorted_windows, window, key=get_free_space)
    for window in sorted_windows:
        window.leftover = True
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 1,
    open_windows: int = 256,
) -> DataFrame:
    """Return one row per packed sequence with a unique ``sequence_id``, ``n_tokens``, unpadded ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only that token. A
    document is split only if it exceeds ``max_tokens``, into full sequences and a remainder. Every row is packed,
    including those with a null or duplicate ``doc_id``. ``ids`` holds little-endian unsigned 32-bit integers. Which
    documents share a sequence depends on row order and partitioning. The tokenizer file (from ``TOKENIZER_DIR`` by
    default) is read on the driver and shipped to the executors in the task closure.
    """
    if max_tokens < 1 or open_windows < 1:
        raise ValueError("max_tokens and open_windows must be positive.")
    tokenizer_json = Path(tokenizer_path or tokenizer_file(TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield from _split_into_pieces(doc_id, ids + eos_bytes, max_tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = pack_best_fit(tokenize(batches), max_tokens, open_windows)
        numbered = enumerate(
            windows, _first_sequence_id(TaskContext.get().partitionId(), merged=False)
        )
        return map(_window_columns, batched(numbered, _WINDOWS_PER_BATCH))

    def merge_leftovers(batch: pa.RecordBatch) -> Columns:
        group_ids = batch["group"].to_numpy()
        numbered = []
        for group in iter_slices(find_run_offsets(group_ids)):
            sorted_pieces = sorted(
                _iter_pieces(batch[group]),
                key=lambda piece: (-piece.length, piece.doc_id or 0),
            )
            windows = pack_best_fit(sorted_pieces, max_tokens, len(sorted_pieces))
            numbered += enumerate(
                windows, _first_sequence_id(int(group_ids[group.start]), merged=True)
            )
        return _window_columns(numbered)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    windows = materialize(map_batches(texts, pack_partition, _WINDOW_SCHEMA), "windows")
    leftovers = windows.where("leftover")
    num_groups = max(1, math.ceil(leftovers.count() / _LEFTOVERS_PER_GROUP))
    grouped_leftovers = leftovers.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    merged = map_groups(grouped_leftovers, "group", merge_leftovers, _WINDOW_SCHEMA)
    return windows.where("NOT leftover").unionByName(merged).drop("leftover")


def pad_sequences(
    sequences: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Right-pad ``ids`` to ``max_tokens``, and add a ``padding`` column with the number of pad tokens.

    Sequences whose length is a power of two are left unpadded, to be batched with others of the same length.
    """
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        max_tokens - F.col("n_tokens")
    )
    num_bytes = ((F.col("n_tokens") + padding) * ID_TYPE.itemsize).cast("int")
    padded_ids = F.rpad("ids", num_bytes, F.lit(np.array([pad_id], ID_TYPE).tobytes()))
    return sequences.withColumns({"ids": padded_ids, "padding": padding})


def explode_pieces(sequences: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per piece with its document and sequence offsets, its token ``ids`` and their CRC-32.

    ``keep`` lists additional columns of ``sequences`` to pass through.
    """
    id_size = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids",
        (F.col("offset") * id_size + 1).cast("int"),
        (F.col("length") * id_size).cast("int"),
    )
    pieces = sequences.select(
        "sequence_id", "ids", *keep, F.inline("pieces")
    ).withColumn("ids", piece_ids)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
        *keep
    )


def _first_sequence_id(partition_or_group_id: int, merged: bool) -> int:
    """Return the start of the disjoint sequence id range reserved for a partition or leftover group."""
    return (2 * partition_or_group_id + merged) << 32


def _split_into_pieces(
    doc_id: int | None, ids: bytes, max_tokens: int
) -> Iterator[Piece]:
    num_tokens = len(ids) // ID_TYPE.itemsize
    for start in range(0, num_tokens, max_tokens):
        yield Piece(doc_id, start, num_tokens, _token_slice(ids, start, max_tokens))


def _token_slice(ids: bytes, start: int, length: int) -> bytes:
    return ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]


def _iter_pieces(windows: pa.RecordBatch) -> Iterator[Piece]:
    for ids, pieces in zip(windows["ids"].to_pylist(), windows["pieces"].to_pylist()):
        for piece in pieces:
            piece_ids = _token_slice(ids, piece["offset"], piece["length"])
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids)


def _window_columns(numbered: Iterable[tuple[int, Window]]) -> Columns:
    rows = []
    for sequence_id, window in numbered:
        layout, offset = [], 0
        for piece in window.pieces:
            layout.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        rows.append(
            (
                sequence_id,
                offset,
                b"".join(piece.ids for piece in window.pieces),
                window.leftover,
                layout,
            )
        )
    return dict(
        zip(("sequence_id", "n_tokens", "ids", "leftover", "pieces"), zip(*rows))
    )
