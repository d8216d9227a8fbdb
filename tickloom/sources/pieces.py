"""Read a directory's CSV and JSON Lines files as record-aligned splits that can each be parsed independently.

Spark's built-in readers skip names that begin with ``_`` or ``.``, and split a CSV file either not at all or at any
line break, even inside quotes. Here, tasks read byte ranges through Arrow file systems (local, HDFS, S3, GCS and Azure).
Whether a block starts inside quotes depends on all preceding blocks, so blocks are scanned in parallel for both
starting states, and the results are then chained in order within each file.
"""

import io
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.frames import apply_per_group
from tickloom.session import override_settings
from tickloom.sources.files import StoragePath

BLOCK_BYTES = 8 << 20

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
QUOTED_CELL = r'"(?:[^"]++|"")*+"'
CSV_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_CELL}|")++'

_CLOSED_QUOTES = rf'(?<![^,\n]){QUOTED_CELL}|(?<=[^,\n])"'
_UNTIL_OPEN_QUOTE_PATTERN = re.compile(rf'(?:[^"]++|{_CLOSED_QUOTES})*+'.encode())
_UNTIL_RECORD_END_PATTERN = re.compile(rf'(?:[^"\n]++|{_CLOSED_QUOTES})*+\n'.encode())
_BOM_PATTERN = re.compile("\\A(?:\N{BYTE ORDER MARK})+".encode())

_FILE_SCHEMA = "path string, modified_at timestamp, size bigint"
_SCAN_SCHEMA = f"{_FILE_SCHEMA}, offset bigint, first_records array<bigint>, ends_inside array<boolean>"
_RANGE_SCHEMA = f"{_FILE_SCHEMA}, start bigint, stop bigint, header binary"
_SPLIT_SCHEMA = "path string, modified_at timestamp, content binary"

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class Directory:
    """A directory that executor tasks can access through an Arrow file system."""

    system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Directory":
        """Resolve the Spark path ``location`` to a directory."""
        return cls(
            *fs.FileSystem.from_uri(
                StoragePath(spark, location).uri.replace("s3a://", "s3://", 1)
            )
        )

    def open(self, name: str) -> io.BufferedReader:
        """Open a file in this directory for random-access reads."""
        return io.BufferedReader(self.system.open_input_file(f"{self.root}/{name}"))


def read_file_splits(
    spark: SparkSession, location: str, suffixes: Sequence[str], block_bytes: int
) -> DataFrame:
    """Read the files directly in ``location`` that match ``suffixes`` as ``path``, ``modified_at`` and ``content``.

    Each row holds about ``block_bytes`` of complete records, prefixed with the file's header for CSV.
    """
    directory = Directory.at(spark, location)
    files = [
        {"path": file.base_name, "modified_at": file.mtime, "size": file.size}
        for file in directory.system.get_file_info(fs.FileSelector(directory.root))
        if file.is_file and file.base_name.endswith(tuple(suffixes))
    ]
    total_cost_bytes = sum(file["size"] + _OPEN_COST_BYTES for file in files)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_cost_bytes / _BYTES_PER_TASK),
    )
    file_schema, scan_schema, split_schema = (
        to_arrow_schema(StructType.fromDDL(s))
        for s in (_FILE_SCHEMA, _SCAN_SCHEMA, _SPLIT_SCHEMA)
    )
    # Avoid embedding the listing in the plan as a local relation, which the optimizer would evaluate row by row.
    with override_settings(
        spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}
    ):
        listing = spark.createDataFrame(pa.Table.from_pylist(files, file_schema))

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [
                block | _scan_block(directory, block, block_bytes)
                for block in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(scanned, scan_schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for splits in _read_ranges(directory, batch.to_pylist(), block_bytes):
                yield pa.RecordBatch.from_pylist(splits, split_schema)

    is_single_block = F.col("size") <= block_bytes
    ranges = listing.where(is_single_block).selectExpr(
        "*", "0L AS start", "size AS stop", "X'' AS header"
    )
    if any(file["size"] > block_bytes for file in files):
        offsets = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes)))
        scans = (
            listing.where(~is_single_block)
            .withColumn("offset", offsets)
            .repartition(num_tasks)
            .mapInArrow(scan_blocks, _SCAN_SCHEMA)
        )
        ranges = ranges.unionByName(
            apply_per_group(
                scans,
                ["path"],
                lambda blocks: _compute_split_ranges(directory, blocks),
                _RANGE_SCHEMA,
            )
        )
    return (
        ranges.repartition(num_tasks)
        .mapInArrow(read_splits, _SPLIT_SCHEMA)
        .withColumn("content", F.col("content").cast("string"))
    )


def _read_ranges(
    directory: Directory, ranges: Sequence[dict], block_bytes: int
) -> Iterator[list[dict]]:
    """Yield the ranges with their ``content`` in batches of about ``block_bytes``, so small files share a batch."""
    splits, batch_bytes = [], 0
    for split in ranges:
        with directory.open(split["path"]) as file:
            file.seek(split["start"])
            content = split["header"] + file.read(split["stop"] - split["start"])
        splits.append(split | {"content": content})
        batch_bytes += len(content)
        if batch_bytes >= block_bytes:
            yield splits
            splits, batch_bytes = [], 0
    if splits:
        yield splits


def _scan_block(directory: Directory, block: dict, block_bytes: int) -> dict:
    """Return the offset of a block's first record and whether the block ends inside quotes.

    For CSV, both are computed for two starting states: outside quotes, then inside quotes.
    """
    with directory.open(block["path"]) as file:
        start, stop = (
            _find_line_start(file, min(block["offset"] + delta, block["size"]))
            for delta in (0, block_bytes)
        )
        if not block["path"].endswith(".csv"):
            return {"first_records": [start], "ends_inside": [False]}
        file.seek(start)
        lines = file.read(stop - start)
    variants = (lines if start else _BOM_PATTERN.sub(b"", lines), b'"' + lines)
    continuation = _UNTIL_RECORD_END_PATTERN.match(variants[1])
    return {
        "first_records": [
            start,
            start + continuation.end() - 1 if continuation else None,
        ],
        "ends_inside": [
            _UNTIL_OPEN_QUOTE_PATTERN.fullmatch(variant) is None for variant in variants
        ],
    }


def _find_line_start(file: io.BufferedReader, offset: int) -> int:
    """Return the position of the first line that starts at or after ``offset``."""
    return offset and file.seek(offset - 1) + len(file.readline())


def _compute_split_ranges(directory: Directory, blocks: pa.Table) -> pa.Table:
    """Propagate the quote state through one file's blocks and return the byte range of each split."""
    scans = blocks.sort_by("offset").to_pylist()
    file_info, bounds, in_quotes = scans[0], {scans[0]["size"]}, False
    for block in scans:
        bounds.add(block["first_records"][in_quotes])
        in_quotes = block["ends_inside"][in_quotes]
    bounds = sorted(bounds - {None})
    header = None
    if file_info["path"].endswith(".csv"):
        with directory.open(file_info["path"]) as file:
            # The header is the first record, regardless of how many blank lines precede it.
            while len(bounds) > 2 and not (
                header := _get_first_record(file.read(bounds[1] - file.tell()))
            ):
                del bounds[1]
    splits = [
        file_info
        | {
            "start": start,
            "stop": stop,
            "header": (header or b"") + b"\n" if start else b"",
        }
        for start, stop in zip(bounds, bounds[1:])
    ]
    return pa.Table.from_pylist(splits)


def _get_first_record(content: bytes) -> bytes | None:
    match = re.search(CSV_RECORD.encode(), _BOM_PATTERN.sub(b"", content))
    return match and match[0]
