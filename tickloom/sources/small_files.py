"""Helpers for tables with many small files, where per-file and per-directory overhead dominates."""

import re
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.files import StoragePath

SMALL_FILE_BYTES = 256 << 10

_BATCH_ROWS = 50_000
_UNESCAPED_PARTITION_PATTERN = re.compile(r"\w+=[\w.-]+", re.ASCII)


def decode_parquet(files: DataFrame, schema: str) -> DataFrame:
    """Decode each file's Parquet ``content`` into rows and attach its other columns. Missing columns are null."""
    output_schema = to_arrow_schema(StructType.fromDDL(schema))
    data_schema = pa.schema(
        [field for field in output_schema if field.name not in files.columns]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks, file_indices in _decode_files(batch["content"], data_schema):
                rows = pa.concat_batches(chunks)
                file_columns = batch.drop_columns("content").take(
                    np.repeat(file_indices, [len(chunk) for chunk in chunks])
                )
                columns = [
                    (rows if name in data_schema.names else file_columns)[name]
                    for name in output_schema.names
                ]
                yield pa.record_batch(columns, schema=output_schema)

    return files.mapInArrow(decode_batches, schema)


def with_partition_dir_creation(
    df: DataFrame, path: str, partition_dir: Column
) -> DataFrame:
    """Return the same rows; evaluating them also creates each ``partition_dir`` under ``path``, if that is local.

    Without its native library, Hadoop spawns a process for every directory it creates. Names that are null or
    need escaping are still left to Hadoop.
    """
    root = StoragePath(df.sparkSession, path)
    if not root.uri.startswith("file:"):
        return df
    local_root = Path(root.qualified.removeprefix("file:"))
    mode = root.folder_mode

    @F.arrow_udf("boolean")
    def create_dirs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = {None}
        for batch in batches:
            new_dirs = set(batch.unique().to_pylist()) - seen
            for name in new_dirs:
                _create_partition_dir(local_root, name.split("/"), mode)
            seen |= new_dirs
            yield pa.repeat(True, len(batch))

    return df.where(create_dirs.asNondeterministic()(partition_dir))


def _decode_files(
    contents: pa.Array, schema: pa.Schema
) -> Iterator[tuple[list[pa.RecordBatch], list[int]]]:
    """Yield decoded record batches and their source file indices, about ``_BATCH_ROWS`` rows at a time."""
    chunks, file_indices, num_rows = [], [], 0
    for index, content in enumerate(contents):
        file = pq.ParquetFile(
            content.as_buffer(),
            coerce_int96_timestamp_unit="us",
            page_checksum_verification=True,
        )
        for chunk in file.iter_batches(
            _BATCH_ROWS, columns=schema.names, use_threads=False
        ):
            columns_by_name = dict(zip(chunk.schema.names, chunk.columns))
            columns = [
                (
                    columns_by_name[name]
                    if name in columns_by_name
                    else pa.nulls(len(chunk))
                )
                for name in schema.names
            ]
            chunks.append(pa.record_batch(columns, schema=schema))
            file_indices.append(index)
            num_rows += len(chunk)
            if num_rows >= _BATCH_ROWS:
                yield chunks, file_indices
                chunks, file_indices, num_rows = [], [], 0
    if chunks:
        yield chunks, file_indices


def _create_partition_dir(parent: Path, segments: list[str], mode: int) -> None:
    if all(map(_UNESCAPED_PARTITION_PATTERN.fullmatch, segments)):
        for segment in segments:
            parent /= segment
            with suppress(FileExistsError):
                parent.mkdir(parents=True)
                parent.chmod(mode)
