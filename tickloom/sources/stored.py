"""Result tables: plain Parquet directories with crash-safe partition overwrites.

Spark's built-in overwrite deletes the old files before the new ones are in place, so a crash in between loses rows.
Here, new partitions are staged in ``<table>.changes`` and then swapped with the old ones by renaming. The next writer
completes an interrupted commit. A table supports one writer at a time, and any Parquet tool can read it.

Replaced files are backed up in ``<table>.changes/replaced-<time>`` for the owner to restore or expire. Only partitions
written by the current process are discarded instead, so that a stream does not leave a backup for every micro-batch.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import columns_ddl, empty_frame
from tickloom.sources.files import StoragePath
from tickloom.sources.parquet import rebalance_for_write, write_partitioned
from tickloom.workspace import cached

# Parquet readers ignore these two paths. They hold the table schema and the receipts (IDs of inputs already merged).
_SCHEMA, _RECEIPTS = "_schema", "_applied"

# Maps each partition directory committed by this process to its file names.
_owned_partitions: dict[str, list[str]] = {}


class IncompleteCommitError(RuntimeError):
    """Raised when a commit is in progress, or its job was interrupted and must be rerun."""


class ParquetTable:
    """The Parquet table at ``path``. Updates overwrite whole partitions of the first ``partition_by`` column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.path = StoragePath(spark, path).qualified
        self._root = StoragePath(spark, self.path)
        self._changes = StoragePath(spark, f"{self.path}.changes")

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return (
            (self._root / _SCHEMA).exists()
            or (self._changes / "pending").exists()
            or bool(self._root.names())
        )

    def require_settled(self) -> None:
        """Raise if a commit is pending, so that readers do not see a partial update."""
        if (self._changes / "pending").exists():
            raise IncompleteCommitError(
                f"A change to {self.path} is not complete; wait for its job, or run it again."
            )

    def read(self) -> DataFrame:
        """Read the table. The DataFrame stays valid until one of its partitions is overwritten."""
        self.require_settled()
        return self._scan(self._root)

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` and clear the record of merged inputs."""
        self._change("table", rebalance_for_write(df, self.partition_by))

    def replace_partitions(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, writing one file per task and partition.

        ``check`` receives the staged data as read back, and can raise to abort the commit.
        """
        self._change("partitions", df, check=check)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        receipts: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``changes`` with ``combine(existing rows, changes)``.

        ``receipts`` identify the input records. They are stored in the same commit, for use by :meth:`unapplied`.
        """
        self.settle()
        with cached(changes):
            merged = (
                combine(self.partitions_of(changes), changes)
                if self.exists
                else changes
            )
            self._change(
                "partitions",
                rebalance_for_write(merged, self.partition_by),
                receipts=receipts,
            )

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Insert ``changes``, replacing existing rows with the same ``key``."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            updated_keys = updates.select(F.struct(*key).alias("_key"))
            return existing.join(
                updated_keys, F.struct(*key) == F.col("_key"), "left_anti"
            ).unionByName(updates)

        self.merge(changes, apply_updates)

    def unapplied(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` on ``id_columns`` and drop rows that already have a receipt.

        Only receipts within the range of the first ID column are read, so that column should be a log offset.
        """
        self.settle()
        deduplicated = df.dropDuplicates(list(id_columns))
        offset = F.col(id_columns[0])
        if not (self._root / _RECEIPTS).exists():
            return deduplicated
        min_offset, max_offset = df.agg(F.min(offset), F.max(offset)).first()
        receipts = self.spark.read.schema(df.select(*id_columns).schema).orc(
            f"{self.path}/{_RECEIPTS}/*"
        )
        receipts_in_range = receipts.where(
            offset.between(min_offset, max_offset) | offset.isNull()
        )
        applied_ids = receipts_in_range.select(F.struct(*id_columns).alias("_receipt"))
        return deduplicated.join(
            applied_ids, F.struct(*id_columns) == F.col("_receipt"), "left_anti"
        )

    def partitions_of(self, changes: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``changes``."""
        return filter_matching_partitions(self.read(), changes, self.partition_by[0])

    def settle(self) -> None:
        """Complete the pending commit, if any. Only the table's writer may call this."""
        if (self._changes / "pending").exists():
            self._complete(is_own=False)

    def _complete(self, is_own: bool) -> None:
        pending = self._changes / "pending"
        staged_dir = pending / "partitions"
        backup_dir = pending / "old"
        discard_backup = is_own
        if (pending / "table").exists():
            discard_backup &= not self._root.exists()
            _swap_directory(pending / "table", self._root, backup_dir)
        for name in [name for name in staged_dir.names() if "=" in name]:
            target_dir = self._root / name
            discard_backup &= (
                not target_dir.exists()
                or _owned_partitions.pop(target_dir.qualified, None)
                == target_dir.names()
            )
            files = (staged_dir / name).names()
            _swap_directory(staged_dir / name, target_dir, backup_dir / name)
            if len(self.partition_by) == 1:
                _owned_partitions[target_dir.qualified] = files
        for name in [
            _SCHEMA,
            *[f"{_RECEIPTS}/{load_id}" for load_id in (staged_dir / _RECEIPTS).names()],
        ]:
            if (staged_dir / name).exists() and not (self._root / name).exists():
                (staged_dir / name).move_to(self._root / name)
        if discard_backup:
            pending.discard()
        else:
            pending.move_to(
                self._changes / f"replaced-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )

    def _change(
        self,
        scope: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        if scope == "partitions" and not self.partition_by:
            raise ValueError(f"The table at {self.path} has no partitions.")
        self.settle()
        staging_root = self._changes / f"draft-{uuid.uuid4().hex}"
        staged_dir = staging_root / scope
        write_partitioned(df, staged_dir.qualified, self.partition_by)
        (staged_dir / _SCHEMA).create(columns_ddl(df))
        if receipts is not None:
            receipts.write.orc((staged_dir / _RECEIPTS / uuid.uuid4().hex).qualified)
        if check:
            check(self._scan(staged_dir))
        staging_root.move_to(self._changes / "pending")
        self._complete(is_own=True)

    def _scan(self, directory: StoragePath) -> DataFrame:
        if not (directory / _SCHEMA).exists():
            return self.spark.read.parquet(directory.qualified)
        schema = (directory / _SCHEMA).read_text()
        return (
            self.spark.read.schema(schema)
            .parquet(directory.qualified)
            .select(*empty_frame(self.spark, schema).columns)
        )


def filter_matching_partitions(
    df: DataFrame, other_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``df`` to the partitions present in ``other_df``, using a predicate that allows partition pruning."""
    partition = F.col(column).cast("string")
    partition_values = [
        value for (value,) in other_df.select(partition).distinct().collect()
    ]
    return df.where(
        partition.isin(partition_values)
        | (partition.isNull() & F.lit(None in partition_values))
    )


def _swap_directory(
    staged_dir: StoragePath, target_dir: StoragePath, backup_dir: StoragePath
) -> None:
    if target_dir.exists():
        target_dir.move_to(backup_dir)
    staged_dir.move_to(target_dir)
