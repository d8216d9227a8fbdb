"""Resumable pipelines: each stage is checkpointed to storage so that an interrupted run can continue."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.dataflow import write_table
from tickloom.sources.files import StoragePath


class OutputMismatchError(ValueError):
    """Raised when the output directory contains data that was not produced from this input and these stages."""


def run_stages(
    spark: SparkSession,
    input_path: str,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run ``stages`` in order on the Parquet table at ``input_path``, and return each stage's persisted result.

    A result is committed to ``output_dir/<name>`` only once it is complete, and committed stages are skipped. Partial
    output from an interrupted stage stays in a ``draft-`` staging directory that is never read. An output directory
    created with different input files or stage names is rejected. Changes to a stage's code are not detected; use a
    new output directory.
    """
    root = StoragePath(spark, output_dir)
    df = spark.read.parquet(input_path)
    results = {}
    _claim_output_dir(root, "\n".join([_files_digest(df), *stages]))
    for name, stage in stages.items():
        if not (root / name).exists():
            staging_dir = root / f"draft-{name}-{uuid.uuid4().hex}"
            write_table(stage(df), staging_dir.qualified)
            staging_dir.move_to(root / name)
        df = results[name] = spark.read.parquet((root / name).qualified)
    return results


def _files_digest(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files containing the rows, without reading data columns."""
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


def _claim_output_dir(root: StoragePath, run_signature: str) -> None:
    marker_file = root / "_origin"
    if not root.names():
        marker_file.create(run_signature)
    elif not marker_file.exists() or marker_file.read_text() != run_signature:
        raise OutputMismatchError(
            f"{root.qualified} was not begun with this input and these stages; use a new folder."
        )
