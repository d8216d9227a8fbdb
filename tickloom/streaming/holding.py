"""Streaming jobs that buffer each tick in Spark's state store until no earlier tick can still arrive.

Spark's watermark follows the fastest topic partition and drops late data from lagging ones. Here a tick is due once
*every* partition has been read past a given arrival time, and nothing is dropped. Buffered ticks are distributed across
shards (the ``lane`` column) regardless of coin, so a hot key does not overload a single task or state row.
"""

import json
import math
import uuid
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.operators.cleaning import ARRIVAL_TOLERANCE
from tickloom.operators.frames import columns_ddl
from tickloom.operators.messages import parse_ticks
from tickloom.sources.files import StoragePath
from tickloom.streaming.sinks import (
    DEFAULT_INTERVAL,
    start_foreach_batch_sink,
    get_state_partitions,
)
from tickloom.workspace import cached

_SHARDS_PER_PARTITION = 4

# A shard receives serialized ticks, each task's per-partition watermarks, and an end-of-input marker.
_SHARD_INPUT_SCHEMA = "lane int, ticks binary, reached string"
_SHARD_STATE_SCHEMA = "ticks binary, reached string, released_until double"


class HeldTickJob(ABC):
    """Base class for jobs that process each tick of a topic once, when it is due, and write results to ``output``.

    Each topic partition must be ordered by arrival time. An idle partition blocks all ticks until it resumes or
    :meth:`finish` is called. Specify ``partitions`` if some may be missing from the first micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        tolerance: timedelta = ARRIVAL_TOLERANCE,
        partitions: Sequence[int] = (),
    ):
        self.spark = spark
        self.output = output
        self.progress = progress
        self.tolerance = tolerance
        self._partitions = [str(partition_id) for partition_id in partitions]

    @abstractmethod
    def admit(self, parsed_df: DataFrame) -> DataFrame:
        """Return eligible ticks with ``topic_partition``, ``received_at`` and the arrival time they become ``due``."""

    @abstractmethod
    def store(self, ticks_df: DataFrame, batch_id: int) -> None:
        """Write the results for a micro-batch of due ticks. ``is_late`` flags arrivals behind the watermark."""

    def start(
        self, messages_df: DataFrame, every: timedelta | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``messages_df``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # count() evaluates every partition of the batch, which commits the state of each shard.
                if batch_df.count() or batch_id == 0:
                    self.store(batch_df, batch_id)

        due_df = self._when_due(self.admit(parse_ticks(messages_df)))
        return start_foreach_batch_sink(
            due_df, process_batch, self.output, f"{self.progress}/stream", every
        )

    def finish(self, messages_df: DataFrame) -> None:
        """Process the remaining messages, then flush the buffered ticks. The query must not be running."""
        self.start(messages_df, every=None).awaitTermination()
        StoragePath(self.spark, f"{self.progress}/endings/{uuid.uuid4().hex}").create(
            "ended"
        )
        self.start(messages_df, every=None).awaitTermination()

    def _when_due(self, ticks_df: DataFrame) -> DataFrame:
        num_shards = self._lanes()
        expected_partitions = self._partitions
        timestamp_columns = [
            name for name, dtype in ticks_df.dtypes if dtype == "timestamp"
        ]
        micros_df = ticks_df.withColumns(
            {name: F.unix_micros(name) for name in timestamp_columns}
        )
        end_marker_dir = StoragePath(self.spark, f"{self.progress}/endings")
        end_marker_dir.make_folder()
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias(
            "lane"
        )
        end_markers_df = ticks_df.sparkSession.readStream.text(
            end_marker_dir.qualified
        ).select(all_shards, F.col("value").alias("ended"))
        return (
            micros_df.mapInArrow(
                lambda batches: _route_to_shards(batches, num_shards),
                _SHARD_INPUT_SCHEMA,
            )
            .unionByName(end_markers_df, allowMissingColumns=True)
            .groupBy("lane")
            .applyInPandasWithState(
                lambda _, pdf_iter, state: _emit_due_ticks(
                    pdf_iter, state, expected_partitions
                ),
                f"{columns_ddl(micros_df)}, is_late boolean",
                _SHARD_STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .withColumns({name: F.timestamp_micros(name) for name in timestamp_columns})
        )

    def _lanes(self) -> int:
        """Return the number of shards, which is persisted when the query first starts."""
        shard_count_path = StoragePath(self.spark, f"{self.progress}/lanes")
        if not shard_count_path.exists():
            shard_count_path.create(
                str(_SHARDS_PER_PARTITION * get_state_partitions(self.spark))
            )
        return int(shard_count_path.read_text())


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each Arrow batch to one shard, and send the task's per-partition watermarks to all shards."""
    schema = pa.schema(
        {"lane": pa.int32(), "ticks": pa.binary(), "reached": pa.string()}
    )
    watermarks: dict[str, float] = {}
    for batch in batches:
        ticks = pa.Table.from_batches([batch])
        latest_arrivals = (
            ticks.group_by("topic_partition")
            .aggregate([("received_at", "max")])
            .to_pylist()
        )
        _advance_watermarks(
            watermarks,
            {
                str(row["topic_partition"]): row["received_at_max"] or -math.inf
                for row in latest_arrivals
            },
        )
        payload = _serialize_ticks(ticks)
        yield pa.RecordBatch.from_pylist(
            [{"lane": zlib.crc32(payload) % num_shards, "ticks": payload}], schema
        )
    if watermarks:
        watermarks_json = json.dumps(watermarks)
        yield pa.RecordBatch.from_pylist(
            [
                {"lane": shard_id, "reached": watermarks_json}
                for shard_id in range(num_shards)
            ],
            schema,
        )


def _emit_due_ticks(
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    expected_partitions: Sequence[str],
) -> Iterator[pd.DataFrame]:
    """Merge a shard's input into its state and emit the ticks that are due."""
    buffered_ticks, stored_watermarks_json, released_until = (
        state.get if state.exists else (None, "{}", -math.inf)
    )
    payloads = [buffered_ticks] if buffered_ticks else []
    watermarks = dict.fromkeys(expected_partitions, -math.inf) | json.loads(
        stored_watermarks_json
    )
    input_ended = False
    for pdf in pdf_iter:
        payloads += pdf["ticks"].dropna().tolist()
        input_ended |= pdf["ended"].notna().any()
        for watermarks_json in pdf["reached"].dropna():
            _advance_watermarks(watermarks, json.loads(watermarks_json))
    global_watermark = (
        math.inf if input_ended else float(min(watermarks.values(), default=-math.inf))
    )
    if payloads:
        ticks = pa.concat_tables(
            pa.ipc.open_stream(payload).read_all() for payload in payloads
        )
        due_times = ticks["due"].cast(pa.float64(), safe=False)
        buffered_ticks = _serialize_ticks(
            ticks.filter(pc.greater_equal(due_times, global_watermark))
        )
        yield ticks.append_column("is_late", pc.less(due_times, released_until)).filter(
            pc.less(due_times, global_watermark)
        ).to_pandas()
    state.update(
        (buffered_ticks, json.dumps(watermarks), max(released_until, global_watermark))
    )


def _advance_watermarks(
    watermarks: dict[str, float], updates: dict[str, float]
) -> None:
    for partition, arrival_time in updates.items():
        watermarks[partition] = max(
            arrival_time, watermarks.get(partition, arrival_time)
        )


def _serialize_ticks(ticks: pa.Table) -> bytes:
    stream = pa.BufferOutputStream()
    ticks = pa.table(dict(zip(ticks.column_names, ticks.combine_chunks().columns)))
    with pa.ipc.new_stream(stream, ticks.schema) as writer:
        writer.write_table(ticks)
    return stream.getvalue().to_pybytes()
