"""Read historical ticks from a directory of CSV files (with headers) and JSON Lines files.

Column order may differ between CSV files. Spark's CSV reader applies the same positional schema to every file in a
scan, so this module pairs each line with its own file's header and resolves columns by name.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or, parse_number
from tickloom.functions.times import parse_iso_time
from tickloom.operators.frames import optimizer_barrier
from tickloom.operators.messages import TICK_JSON_SCHEMA, with_parsed_json
from tickloom.schemas import TICK_FIELDS, TICK_NUMERIC_FIELDS
from tickloom.sources.files import StoragePath
from tickloom.sources.pieces import (
    BLOCK_BYTES,
    CSV_RECORD,
    QUOTED_CELL,
    Directory,
    read_file_splits,
)

_CELL_AFTER_COMMA = rf",((?:{QUOTED_CELL})?[^,]*+)"
_LINE_PATTERN = r"[^\r\n]++"

# Unsafe path patterns and their percent-encoded replacements, to prevent path traversal when restoring files.
_PATH_ESCAPES = {
    "%": "%25",
    r"(?<![^/])\.(?=\.?(?![^/]))": "%2E",
    "(?<![^/])(?![^/])": "%00",
}


def read_history(
    spark: SparkSession,
    directory: str,
    extensions: Sequence[str] = (".csv", ".json"),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read records and their ``modified_at`` from the ``.csv`` and ``.json`` files directly in ``directory``.

    Missing, empty, unparseable and non-finite values become null, and all-null records are dropped. No other cleaning
    is applied. Files of any name and size are read. Each task reads about ``block_bytes`` at a time, which does not
    affect the result.
    """
    return _parse_lines(
        _split_into_lines(read_file_splits(spark, directory, extensions, block_bytes))
    )


def read_history_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Read only the CSV files. See :func:`read_history`."""
    return read_history(spark, directory, [".csv"])


def read_history_jsonl(spark: SparkSession, directory: str) -> DataFrame:
    """Read only the JSON Lines files. See :func:`read_history`."""
    return read_history(spark, directory, [".json"])


def read_archived_history(files_df: DataFrame) -> DataFrame:
    """Read a directory archived as rows of ``path``, ``modified_at`` and ``content``. See :func:`read_history`."""
    return _parse_lines(
        _split_into_lines(files_df.where(F.col("path").rlike(r"\A[^/]*\.(csv|json)\z")))
    )


def restore_directory(files_df: DataFrame, directory: str) -> None:
    """Write archived rows of ``path`` and ``content`` as files under ``directory``, which must not already exist.

    Unsafe path characters are percent-encoded to prevent path traversal.
    """
    target = StoragePath(files_df.sparkSession, directory)
    if target.exists():
        raise FileExistsError(directory)
    target.make_folder()
    output_dir = Directory.at(files_df.sparkSession, directory)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = output_dir.system
        root = output_dir.root
        created_dirs = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if (parent := f"{root}/{path}".rpartition("/")[0]) not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    path = F.col("path")
    for pattern, replacement in _PATH_ESCAPES.items():
        path = F.regexp_replace(path, pattern, replacement)
    files_df.select(path.alias("path"), "content").mapInArrow(
        write_files, "path string"
    ).count()


def _is_csv() -> Column:
    return F.col("path").endswith(".csv")


def _strip_bom(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "content", F.ltrim("content", F.lit("\N{BYTE ORDER MARK}"))
    )


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode file contents into one row per data line, each with its file's column ``positions``."""
    pattern = F.when(_is_csv(), CSV_RECORD).otherwise(_LINE_PATTERN)
    split_df = _strip_bom(files_df).withColumn(
        "lines", F.regexp_extract_all("content", pattern, 0)
    )
    with_positions_df = _with_column_positions(
        split_df.withColumn("header", F.get("lines", 0))
    )
    lines_df = with_positions_df.select(
        "path",
        "modified_at",
        "positions",
        F.posexplode("lines").alias("number", "line"),
    )
    return lines_df.where(~_is_csv() | (F.col("number") > 0)).drop("number")


def _split_csv_cells(line_column: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line_column), F.lit(_CELL_AFTER_COMMA), 1
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, r'(?s)\A"(.*)"', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _with_column_positions(files_df: DataFrame) -> DataFrame:
    """Add a ``positions`` array with each tick field's index in the CSV header, or -1 if the field is missing."""
    header_names = F.transform(_split_csv_cells("header"), _unquote)
    positions = F.transform(
        F.lit(list(TICK_FIELDS)),
        lambda field: (F.array_position(header_names, field) - 1).cast("int"),
    )
    return files_df.withColumn("positions", F.when(_is_csv(), positions))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line as CSV or JSON. The other format's values are null, so the two can be coalesced."""
    lines_df = with_parsed_json(
        lines_df.where(F.col("line").rlike(r"\S")),
        "object",
        F.when(~_is_csv(), F.col("line")),
        TICK_JSON_SCHEMA,
    )
    ordered_cells = F.transform(
        "positions", lambda position: _unquote(F.get("cells", position))
    )
    cells_by_field = {
        field: F.col("picked")[index] for index, field in enumerate(TICK_FIELDS)
    }
    fields = optimizer_barrier(
        F.nullif(F.coalesce(cells_by_field["coin"], "object.coin"), F.lit("")).alias(
            "coin"
        ),
        *[
            F.coalesce(parse_number(cells_by_field[name]), f"object.{name}").alias(name)
            for name in TICK_NUMERIC_FIELDS
        ],
        parse_iso_time(F.col("time_text")).alias("timestamp"),
    )
    return (
        lines_df.select(
            "*",
            optimizer_barrier(
                F.when(_is_csv(), _split_csv_cells("line")).alias("cells")
            ),
        )
        .withColumn("picked", ordered_cells)
        .withColumn(
            "time_text",
            F.coalesce(F.trim(cells_by_field["timestamp"]), "object.timestamp"),
        )
        .select(fields, "modified_at")
        .withColumns({name: finite_or(name, None) for name in TICK_NUMERIC_FIELDS})
        .dropna(how="all", subset=list(TICK_FIELDS))
    )
