"""Tests for streaming jobs with restarts, replayed batches and late or duplicate input."""

import json
import random
import shutil
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, column
from tests.rows import (
    LEXICON,
    START,
    at,
    message,
    make_messages_df,
    numbered,
    random_walk,
    table,
    make_tick,
    make_ticks_df,
    make_trade,
)
from tickloom.jobs.compaction import compact_lake
from tickloom.jobs.rollups import get_rollup_table
from tickloom.operators import indicators, ledger, rollups, signals
from tickloom.operators.cleaning import clean_ticks
from tickloom.operators.messages import parse_ticks
from tickloom.operators.quotes import SOURCES
from tickloom.session import override_settings
from tickloom.sources.lake import read_lake, write_lake
from tickloom.sources.parquet import stream_parquet
from tickloom.sources.stored import ParquetTable
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import aggregates, ingest
from tickloom.streaming.candles import CandleStream
from tickloom.streaming.ordered import AlertStream, IndicatorStream
from tickloom.streaming.replay import replay
from tickloom.streaming.sinks import OutputNotEmptyError


class StreamingJobHarness:
    """Runs a streaming job, ``start_fn(stream, output, progress)``, once per input batch."""

    def __init__(self, base_dir):
        self.folder = base_dir
        self.inbox, self.output, self.progress = (
            str(base_dir / name) for name in ("inbox", "output", "progress")
        )

    def deliver(self, start_fn, *batches):
        replay(
            batches,
            self.inbox,
            lambda stream: start_fn(stream, self.output, self.progress, every=None),
        )

    def finish(self, spark, job_cls):
        """Signal end of input to flush the job's buffered ticks, and return the job."""
        buffered_job = job_cls(spark, self.output, self.progress)
        buffered_job.finish(FolderTopic(self.inbox).stream(spark))
        return buffered_job

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
        last_commit = max(
            self.folder.glob("progress/**/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def deliver_with_crashes(self, start_fn, *batches):
        for batch_df in batches:
            self.deliver(start_fn, batch_df)
            self.lose_last_commit()
            self.deliver(start_fn, batch_df.limit(0))


@pytest.fixture
def job(spark, tmp_path):
    # Limit shuffle partitions because each state store partition writes its own files in every micro-batch.
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamingJobHarness(tmp_path)


def make_ordered_job_starter(job_cls, **options):
    return lambda stream, *paths, every: job_cls(
        stream.sparkSession, *paths, **options
    ).start(stream, every)


def make_partitioned_messages_df(spark, ticks_by_partition, first_seq):
    messages = [
        {**message(row), "topic_partition": partition}
        for partition, row in ticks_by_partition.items()
    ]
    return table(spark, "tick_messages", numbered(messages, first_seq))


def test_ingest_requires_streaming_dataframe(spark, job):
    with pytest.raises(ValueError, match="stream"):
        ingest.start_ingest(make_messages_df(spark, []), job.output, job.progress)


def test_ingest_writes_exactly_once_including_late_messages(spark, job):
    first_df = make_messages_df(
        spark, [make_tick(1.0), make_tick(1.0), make_tick(-1.0), "ping"]
    )
    second_df = make_messages_df(
        spark,
        [
            make_tick(2.0, at(days=-20)),
            make_tick(3.0, None, ""),
            make_tick(4.0, START, "x" * 300),
        ],
        first=10,
    )
    job.deliver_with_crashes(ingest.start_ingest, first_df, second_df)
    lake_df = read_lake(spark, job.output)
    assert_same_table(
        lake_df,
        clean_ticks(parse_ticks(first_df.union(second_df))).select(*lake_df.columns),
    )
    assert (job.folder / "output" / "date=2024-02-18" / "coin=alpha").is_dir()


def test_read_lake_ignores_uncommitted_files(spark, job):
    job.deliver(ingest.start_ingest, make_messages_df(spark, [make_tick(1.0)]))
    (file,) = job.folder.glob("output/*/*/*.parquet")
    shutil.copy(file, file.with_name("part-unfinished.parquet"))
    assert read_lake(spark, job.output).count() == 1
    with pytest.raises(ValueError, match="belongs to a stream"):
        write_lake(clean_ticks(make_ticks_df(spark, [make_tick(1.0)])), job.output)


def test_streaming_lake_is_compacted_only_into_a_copy(spark, job):
    compacted_path = str(job.folder / "compacted")
    for seq in (1, 2):
        job.deliver(
            ingest.start_ingest, make_messages_df(spark, [make_tick(1.0)], first=seq)
        )
        compact_lake(spark, job.output, into=compacted_path)
    assert (
        column(read_lake(spark, compacted_path), "seq")
        == column(read_lake(spark, job.output), "seq")
        == [1, 2]
    )
    assert (
        read_lake(spark, compacted_path).select(F.input_file_name()).distinct().count()
        == 1
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        compact_lake(spark, job.output)


def test_debug_tap_emits_messages_before_cleaning(spark, job):
    topic = FolderTopic(job.inbox)
    topic.publish(make_messages_df(spark, [make_tick(-1.0)]))
    query = ingest.start_debug_tap(
        topic.stream(spark),
        job.progress,
        timedelta(seconds=0.1),
        "memory",
        queryName="tap",
    )
    try:
        topic.publish(make_messages_df(spark, ["ping"], first=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(spark.table("tap"), "price") == [-1, None]


def test_console_tap_paginates_without_truncation(spark, job, monkeypatch, capsys):
    monkeypatch.setattr(ingest, "PAGE_ROWS", 3)
    topic = FolderTopic(job.inbox)
    topic.publish(make_messages_df(spark, [make_tick(1.0, coin="x" * 500)] * 10))
    ingest.start_debug_tap(
        topic.stream(spark), job.progress, every=None
    ).awaitTermination()
    printed_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert sorted((row["seq"], len(row["coin"])) for row in printed_rows) == [
        (seq, 500) for seq in range(1, 11)
    ]


def test_deduplicates_across_restarts(spark, job):
    first_df = make_messages_df(
        spark, [make_tick(1.0), make_tick(1.0), make_tick(2.0, None, None)]
    )
    equivalent_json = '{"timestamp": "2024-03-08T22:00:00-02:00", "sentiment": -0.0, "price": 1, "coin": "alpha", "x": 1}'
    later_messages = [
        message(value, at(hours=1))
        for value in (
            equivalent_json,
            make_tick(2.0, None, ""),
            make_tick(3.0, at(days=-99)),
        )
    ]
    job.deliver_with_crashes(
        ingest.start_dedupe,
        first_df,
        table(spark, "tick_messages", numbered(later_messages, 10)),
    )
    assert column(read_lake(spark, job.output), "price", "price") == [1, 2, 3]
    assert any(job.folder.glob("progress/state/**/*.changelog"))


def test_late_tick_updates_its_rollup_windows(spark, job):
    first_batch = [
        make_tick(1.0),
        make_tick(2.0, at(hours=1)),
        make_tick(9.0, at(days=30)),
    ]
    second_batch = [make_tick(4.0, at(minutes=5))]
    job.deliver_with_crashes(
        aggregates.start_rollups,
        make_messages_df(spark, first_batch),
        make_messages_df(spark, second_batch),
    )
    for period, rollup_fn in {"1h": rollups.agg_1h, "24h": rollups.agg_24h}.items():
        rollup_df = get_rollup_table(spark, job.output, period).read().drop("date")
        assert_same_table(
            rollup_df, rollup_fn(make_ticks_df(spark, first_batch + second_batch))
        )


def test_routes_every_valid_tick_to_candles_or_late_output(spark, job):
    def run_batch(*messages):
        job.deliver_with_crashes(
            make_ordered_job_starter(CandleStream),
            table(spark, "tick_messages", numbered(messages)),
        )
        return (
            CandleStream(spark, job.output, job.progress)
            .read()
            .select("open", "close", "ticks")
            .collect()
        )

    early = message(make_tick(5.0, at(minutes=34)), at(minutes=24))
    future_dated = message(make_tick(9.0, at(days=9)), START)
    assert run_batch(message(make_tick(1.0)), future_dated, early) == []
    on_time, late = (
        message(make_tick(2.0, at(minutes=1)), at(minutes=minute))
        for minute in (25, 26)
    )
    assert run_batch(on_time, late) == [(1, 2, 2)]
    assert run_batch(message(make_tick(3.0, at(minutes=2)))) == [(1, 2, 2)]
    finished_job = job.finish(spark, CandleStream)
    assert column(finished_job.read(), "close", "period_start") == [2, 5, 9]
    assert column(finished_job.read_late(), "price", "price") == [2, 3]


def test_price_board_uses_late_tick_as_previous_price(spark, job):
    first_df = make_messages_df(
        spark,
        [make_tick(1.0), make_tick(6.0, at(hours=2)), make_tick(7.0, coin="single")],
    )
    job.deliver_with_crashes(
        aggregates.start_price_board,
        first_df,
        make_messages_df(spark, [make_tick(4.0, at(hours=1))], first=9),
    )
    board_df = aggregates.read_price_board(spark, job.output).drop("timestamp")
    assert sorted(board_df.collect()) == [
        ("alpha", 2, 6, 2, 50),
        ("single", 3, 7, 0, 0),
    ]


def test_consensus_prices_are_matched_and_updated_across_batches(spark, job):
    coins_df = table(spark, "coins", [])
    markets_df = table(spark, "markets", [{"pair": "ALPHA/USDT"}])
    input_dirs = {source: job.folder / source for source in ("aggregator", "exchange")}

    def process_response(response_id, source, body):
        response = {
            "response_id": response_id,
            "source": source,
            "coin": "alpha",
            "polled_at": START,
        }
        batch_df = table(
            spark, "price_responses", [{**response, "body": json.dumps(body)}]
        )
        batch_df.write.mode("append").parquet(str(input_dirs[source]))
        streams = [
            stream_parquet(spark, str(input_dir), SCHEMAS["price_responses"])
            for input_dir in input_dirs.values()
        ]
        aggregates.start_consensus_prices(
            *streams, coins_df, markets_df, job.output, job.progress, None
        ).awaitTermination()
        return [
            row[2:]
            for row in aggregates.read_consensus_prices(spark, job.output).collect()
        ]

    input_dirs["aggregator"].mkdir()
    assert process_response(5, "exchange", {"last": 4}) == [(None, 4, 4)]
    assert process_response(7, "aggregator", {"alpha": {"usd": 2}}) == [(2, 4, 3)]
    assert process_response(1, "exchange", {"last": 99}) == [(2, 4, 3)]
    assert process_response(8, "exchange", {}) == [(2, None, 2)]
    assert process_response(9, "aggregator", {}) == []


def run_consensus_stream(spark, job, *responses):
    """Run the consensus stream on one batch of synthetic responses."""
    fields = ("response_id", "source", "coin", "polled_at", "body")
    batch_df = table(
        spark,
        "price_responses",
        [dict(zip(fields, response)) for response in responses],
    )
    batch_df.write.mode("append").parquet(job.inbox)
    response_stream = stream_parquet(spark, job.inbox, batch_df.schema)
    streams = [response_stream.where(F.col("source") == source) for source in SOURCES]
    lookups = table(spark, "coins", []), table(
        spark, "markets", [{"pair": "ALPHA/USDT"}]
    )
    query = aggregates.start_consensus_prices(
        *streams, *lookups, job.output, job.progress, None
    )
    query.awaitTermination()
    return query


def test_revised_poll_updates_one_state_row(spark, job):
    run_consensus_stream(spark, job, (1, "exchange", "alpha", START, '{"last": 4}'))
    query = run_consensus_stream(
        spark, job, (2, "exchange", "alpha", START, '{"last": 6}')
    )
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [1]
    assert column(
        aggregates.read_consensus_prices(spark, job.output), "price", "price"
    ) == [6]


def test_consensus_stream_writes_one_file_per_hour_in_first_batch(spark, job):
    run_consensus_stream(
        spark,
        job,
        *[(n, "exchange", "alpha", at(minutes=n), '{"last": 4}') for n in range(120)],
    )
    prices_df = aggregates.read_consensus_prices(spark, job.output)
    assert prices_df.count() == 120 and len(prices_df.inputFiles()) == 2


def test_consensus_stream_handles_null_keys_duplicates_and_empty_batches(spark, job):
    duplicates = [(1, "exchange", "alpha", START, '{"last": 4}')] * 2
    null_key_responses = [
        (2, "exchange", "alpha", None, '{"last": 5}'),
        (3, "exchange", None, START, '{"last": 6}'),
    ]
    malformed_responses = [
        (4, "aggregator", "alpha", START, None),
        (5, "aggregator", "beta", START, ""),
    ]
    run_consensus_stream(spark, job)
    assert aggregates.read_consensus_prices(spark, job.output).isEmpty()
    run_consensus_stream(
        spark, job, *duplicates, *null_key_responses, *malformed_responses
    )
    run_consensus_stream(
        spark,
        job,
        *duplicates,
        (6, "exchange", "alpha", None, '{"last": 7}'),
        (7, None, "alpha", START, "{}"),
    )
    assert column(
        aggregates.read_consensus_prices(spark, job.output), "price", "price"
    ) == [4, 7]


def test_hourly_sentiment_counts_each_post_once_by_event_time(spark, job):
    def start_sentiment(stream, *paths, every):
        return aggregates.start_hourly_sentiment(
            stream, table(spark, "lexicon", LEXICON), *paths, every
        )

    positive, negative, undated = (
        {"post_id": post_id, "coin": "alpha", "text": text, "created": created}
        for post_id, text, created in [
            (1, "good", START),
            (2, "bad", at(minutes=59)),
            (3, "good", None),
        ]
    )
    job.deliver_with_crashes(
        start_sentiment,
        table(spark, "posts", [positive, undated]),
        table(spark, "posts", [positive, negative, negative]),
    )
    hourly_df = aggregates.read_hourly_sentiment(spark, job.output)
    assert hourly_df.select("posts", "positive", "negative").collect() == [(2, 1, 1)]


def test_positions_deduplicate_trades_across_batches(spark, job):
    first_batch = [make_trade(5, "BUY", 3, 10), make_trade(6, "BUY", 1, 1, None)]
    second_batch = [
        *first_batch,
        make_trade(1, "SELL", 3, 20),
        make_trade(7, "GIFT", 1, 1),
    ]
    job.deliver_with_crashes(
        aggregates.start_positions,
        table(spark, "trades", first_batch),
        table(spark, "trades", second_batch),
    )
    assert_same_table(
        aggregates.read_positions(spark, job.output),
        ledger.positions(table(spark, "trades", second_batch)),
    )
    assert spark.read.parquet(job.output, recursiveFileLookup=True).count() == 2


def test_rejects_new_checkpoint_for_non_empty_output(spark, job):
    job.deliver(
        aggregates.start_positions,
        table(spark, "trades", [make_trade(1, "BUY", 3, 10)]),
    )
    job.progress += "-fresh"
    with pytest.raises(OutputNotEmptyError):
        job.deliver(
            aggregates.start_positions,
            table(spark, "trades", [make_trade(2, "BUY", 1, 10)]),
        )
    with pytest.raises(OutputNotEmptyError):
        job.deliver(ingest.start_ingest, make_messages_df(spark, []))


@pytest.mark.parametrize(
    ("kind", "batch_job"),
    [
        (IndicatorStream, partial(indicators.technical_indicators, min_rows=0)),
        (AlertStream, signals.trade_alerts),
    ],
    ids=["indicators", "alerts"],
)
def test_out_of_order_stream_matches_batch_result(
    spark, job, any_chunks, kind, batch_job
):
    rng = random.Random(8)
    on_time_ticks = random_walk(700, gaps=[0, 5, 20]) + random_walk(
        30, "beta", gaps=[200]
    )
    on_time_ticks += [make_tick(1.0, coin="single"), make_tick(500.0, at(hours=3))]
    lags = rng.choices([-600, 0, 3, 300, 600], k=len(on_time_ticks))
    messages = [
        message(row, row["timestamp"] + timedelta(seconds=lag))
        for row, lag in zip(on_time_ticks, lags)
    ]
    messages = numbered([*messages, message(make_tick(999.0), at(seconds=601))])
    sorted_messages = sorted(messages, key=lambda row: row["received_at"])
    batches = (sorted_messages[:9], sorted_messages[9:400], sorted_messages[400:])
    first_df, second_df, third_df = (
        table(spark, "tick_messages", batch) for batch in batches
    )
    job.deliver(make_ordered_job_starter(kind), first_df, second_df)
    job.lose_last_commit()
    job.deliver(make_ordered_job_starter(kind), third_df)

    count_before_flush = kind(spark, job.output, job.progress).read().count()
    finished_job = job.finish(spark, kind)
    assert 0 < count_before_flush < finished_job.read().count()
    assert_same_table(
        finished_job.read(),
        batch_job(make_ticks_df(spark, on_time_ticks)).select(
            *finished_job.read().columns
        ),
    )


def test_buffers_ticks_when_partition_is_missing_from_batch(spark, job):
    batches = [
        {0: make_tick(10.0), 1: make_tick(30.0, at(hours=2))},
        {1: make_tick(40.0, at(hours=5))},
        {0: make_tick(20.0, at(hours=1))},
    ]
    job.deliver(
        make_ordered_job_starter(IndicatorStream),
        *[
            make_partitioned_messages_df(spark, batch, 10 * n)
            for n, batch in enumerate(batches)
        ],
    )
    assert column(job.finish(spark, IndicatorStream).read(), "ma_7", "timestamp") == [
        10,
        15,
        20,
        25,
    ]


def test_buffers_ticks_until_all_configured_partitions_have_messages(spark, job):
    first_df = make_messages_df(
        spark,
        [make_tick(1.0), make_tick(2.0, at(hours=2)), make_tick(2.0, at(hours=5))],
    )
    job.deliver(
        make_ordered_job_starter(AlertStream, partitions=[0, 1]),
        first_df,
        make_partitioned_messages_df(spark, {1: make_tick(2.0, at(hours=1))}, 4),
    )
    assert column(job.finish(spark, AlertStream).read(), "seq") == [4]


def test_crash_between_output_and_context_writes_leaves_no_duplicates_or_stale_context(
    spark, job, monkeypatch
):
    def fail_on_context_write(parquet_table, df):
        if parquet_table.path.endswith("context"):
            raise InterruptedError("stopped")
        original_replace(parquet_table, df)

    original_replace = ParquetTable.replace_partitions
    rows = [make_tick(float(hour), at(hours=hour)) for hour in range(1, 6)]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(ParquetTable, "replace_partitions", fail_on_context_write)
        job.deliver(
            make_ordered_job_starter(IndicatorStream), make_messages_df(spark, rows[:2])
        )
    job.deliver(
        make_ordered_job_starter(IndicatorStream),
        make_messages_df(spark, rows[2:3], first=3),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(ParquetTable, "replace_partitions", fail_on_context_write)
        job.finish(spark, IndicatorStream)
    job.deliver(
        make_ordered_job_starter(IndicatorStream),
        make_messages_df(spark, rows[3:], first=4),
    )

    result_df = job.finish(spark, IndicatorStream).read()
    assert column(result_df, "macd") == column(
        indicators.macd(make_ticks_df(spark, rows)), "macd"
    )
    assert len({file.parent for file in job.folder.glob("progress/**/*.parquet")}) == 1
