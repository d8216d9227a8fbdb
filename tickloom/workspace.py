"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tickloom.session import is_local, override_settings

# A lookup table of this many narrow rows takes about 100 MB on each executor.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum additional size of the table's variable-width columns (strings, binary and nested types).
MAX_BROADCAST_BYTES = 64 << 20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_workspace_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared workspace directory."""
    return f"{get_workspace_root(spark)}/tickloom/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared workspace directory, truncating the lineage."""
    get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df``, measure its size, and add a broadcast hint if it is small enough.

    Spark cannot estimate the size of an aggregate, and would shuffle the other side of a join before the size is
    known. A larger table gets a sort-merge join hint, so adaptive query execution can split skewed partitions.
    """
    lookup_df = materialize(lookup_df)
    variable_width_columns = [
        field.name
        for field in lookup_df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in variable_width_columns
        ),
        F.lit(0),
    )
    row_count, total_bytes = lookup_df.agg(F.count("*"), F.sum(row_bytes)).first()
    is_small = (
        row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(lookup_df) if is_small else lookup_df.hint("merge")


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    # Without this setting, a small result would be cached in as many partitions as a large one.
    with override_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
