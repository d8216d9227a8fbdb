"""An index of line hashes, stored as a log-structured merge (LSM) tree (O'Neil et al., Acta Informatica 1996).

Each sorted run is a Parquet table bucketed and sorted by hash, so Spark can sort-merge join a batch against it without
shuffling the run. Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the
next. Both the number of runs joined per batch and the number of times a hash is rewritten are therefore logarithmic.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import empty_frame, optimizer_barrier, union_all
from tickloom.session import override_settings, get_shuffle_partitions
from tickloom.sources.files import StoragePath

_SCHEMA = "hash binary, owner bigint"
# Lets a sort-merge join read a run in its stored order instead of sorting it again.
_SORTED_BUCKET_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}
_RUN_NAME = re.compile(r"level(\d+)_batches(\d+)to(\d+)_buckets(\d+)_[0-9a-f]+")


class SortedRun(NamedTuple):
    """Metadata for the run in directory ``name``, which holds the hashes added by batches ``first`` to ``last``."""

    name: str
    level: int
    first: int
    last: int
    buckets: int


class LineIndex:
    """Maps every line ``hash`` seen so far to its ``owner`` document. Concurrent writers are not supported.

    A run becomes visible only once Spark has written its ``_SUCCESS`` marker, so an interrupted job is safe to rerun.
    Runs superseded by compaction are no longer read, and their cleanup is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("The fanout must be at least 2.")
        self._spark = spark
        self._path = StoragePath(spark, path).qualified
        self._fanout = fanout

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        name_matches = filter(
            None, map(_RUN_NAME.fullmatch, StoragePath(self._spark, self._path).names())
        )
        stored_runs = (
            SortedRun(match[0], *map(int, match.groups())) for match in name_matches
        )
        active_runs: list[SortedRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            is_next = run.first == (active_runs[-1].last + 1 if active_runs else 0)
            if (
                is_next
                and StoragePath(
                    self._spark, f"{self._path}/{run.name}/_SUCCESS"
                ).exists()
            ):
                active_runs.append(run)
        return active_runs

    def entries(self) -> DataFrame:
        """Return all hashes with their owners. A batch added twice has duplicate entries until it is compacted."""
        return self._read_all(self.runs())

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash`` and ``doc_id`` rows, and return its new hashes with their ``owner``.

        A hash is new if no earlier batch contained it, and its owner is the largest ``doc_id`` with that hash.
        Adding the same batch again returns the same result.
        """
        runs = self.runs()
        num_buckets = runs[0].buckets if runs else get_shuffle_partitions(self._spark)
        new_entries = (
            lines.groupBy("hash")
            .agg(F.max("doc_id").alias("owner"))
            .repartition(num_buckets, "hash")
        )
        for run in runs:
            existing_entries = (
                self._read(run).toDF("seen_hash", "seen_owner").hint("merge")
            )
            has_other_owner = (F.col("hash") == F.col("seen_hash")) & (
                F.col("owner") != F.col("seen_owner")
            )
            new_entries = new_entries.join(
                existing_entries, has_other_owner, "left_anti"
            )
        batch_id = runs[-1].last + 1 if runs else 0
        new_run = self._write(new_entries, 0, batch_id, batch_id, num_buckets)
        self._compact([*runs, new_run])
        return self._read(new_run)

    def _compact(self, runs: list[SortedRun]) -> None:
        while (
            len(latest_runs := runs[-self._fanout :]) == self._fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            first_run = latest_runs[0]
            merged = (
                self._read_all(latest_runs)
                .repartition(first_run.buckets, "hash")
                .distinct()
            )
            compacted_run = self._write(
                merged,
                first_run.level + 1,
                first_run.first,
                latest_runs[-1].last,
                first_run.buckets,
            )
            runs = [*runs[: -self._fanout], compacted_run]

    def _write(
        self,
        entries: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        num_buckets: int,
    ) -> SortedRun:
        name = f"level{level}_batches{first_batch}to{last_batch}_buckets{num_buckets}_{uuid.uuid4().hex}"
        writer = (
            entries.write.format("parquet").bucketBy(num_buckets, "hash").sortBy("hash")
        )
        with override_settings(self._spark, _SORTED_BUCKET_SCAN_SETTINGS):
            writer.option("path", f"{self._path}/{name}").saveAsTable(name)
        self._forget(name)
        return SortedRun(name, level, first_batch, last_batch, num_buckets)

    def _read_all(self, runs: list[SortedRun]) -> DataFrame:
        # Spark 4.1 incorrectly treats a union of bucketed scans as bucketed; the optimizer barrier hides the bucketing.
        return union_all(
            [
                empty_frame(self._spark, _SCHEMA),
                *[self._read(run).select(optimizer_barrier("*")) for run in runs],
            ]
        )

    def _read(self, run: SortedRun) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        location = f"{self._path}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table_name).select("hash", "owner")
        self._forget(table_name)
        return entries

    def _forget(self, table_name: str) -> None:
        """Drop the catalog entry that Spark requires for bucketing. The table is external, so its files remain."""
        self._spark.sql(f"DROP TABLE {table_name}")
