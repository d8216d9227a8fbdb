"""Streaming ingestion of tick messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.cleaning import clean_ticks
from tickloom.operators.messages import (
    JSON_WRITE_OPTIONS,
    parse_ticks,
    rejected_messages,
)
from tickloom.schemas import LAKE_COLUMNS, MESSAGE_SCHEMA, METRICS, TICK_FIELDS
from tickloom.session import override_settings
from tickloom.sources.lake import (
    APPEND_SETTINGS,
    LAKE_PARTITION_COLUMNS,
    SCAN_SETTINGS,
    repartition_for_lake,
)
from tickloom.streaming.sinks import (
    DEFAULT_INTERVAL,
    start_parquet_sink,
    create_stream_writer,
)
from tickloom.workspace import cached

PAGE_ROWS = 50_000

# Decoding costs far more per byte than a scan, so use smaller partitions to keep stragglers from leaving cores idle.
_DECODE_SETTINGS = {**SCAN_SETTINGS, "spark.sql.files.maxPartitionBytes": "16m"}


def start_ingest(
    messages: DataFrame,
    lake: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Parse and clean messages and append them to the lake exactly once, even across restarts.

    There is no watermark: a late tick is written to the partition for its event date.
    """
    ticks_df = repartition_for_lake(clean_ticks(parse_ticks(messages)), folders_at=lake)
    with override_settings(messages.sparkSession, _DECODE_SETTINGS | APPEND_SETTINGS):
        return start_parquet_sink(
            ticks_df, lake, LAKE_PARTITION_COLUMNS, progress, every
        )


def start_debug_tap(
    messages: DataFrame,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
    sink: str = "console",
    **options: str,
) -> StreamingQuery:
    """Write every parsed message to any streaming ``sink``, without cleaning or truncation.

    The console sink prints one JSON line per message. This is a separate query with its own checkpoint directory
    (``progress``), so it does not affect the lake.
    """
    parsed_df = parse_ticks(messages).select("seq", *TICK_FIELDS)
    writer = create_stream_writer(parsed_df, progress, every).options(**options)
    return (
        writer.foreachBatch(_print_in_pages)
        if sink == "console"
        else writer.format(sink)
    ).start()


def start_quarantine(
    messages: DataFrame,
    folder: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write rejected messages to ``folder`` with their raw bytes intact, partitioned by rejection reason."""
    return start_parquet_sink(
        rejected_messages(messages), folder, ["reason"], progress, every
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read quarantined messages for inspection or republishing."""
    return spark.read.schema(
        f"{MESSAGE_SCHEMA}, value_bytes bigint, reason string"
    ).parquet(folder)


def start_dedupe(
    messages: DataFrame,
    folder: str,
    progress: str,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append cleaned, deduplicated ticks to ``folder``, partitioned by date. Read the result with ``read_lake``.

    Duplicates are detected however far apart they arrive, so on-disk state grows with the number of distinct ticks.
    """
    # The state store compares bytes, so add 0.0 to normalize -0.0 to 0.0.
    ticks_df = clean_ticks(parse_ticks(messages)).withColumns(
        {name: F.col(name) + 0.0 for name in METRICS}
    )
    deduplicated_df = ticks_df.dropDuplicates(list(TICK_FIELDS)).select(*LAKE_COLUMNS)
    return start_parquet_sink(deduplicated_df, folder, ["date"], progress, every)


def _print_in_pages(batch: DataFrame, _: int) -> None:
    """Print a micro-batch one page at a time. Spark's console sink would collect all of it to the driver at once."""
    with cached(batch.select(F.to_json(F.struct("*"), JSON_WRITE_OPTIONS))) as json_df:
        for (line,) in json_df.repartition(
            json_df.count() // PAGE_ROWS + 1
        ).toLocalIterator():
            print(line)
