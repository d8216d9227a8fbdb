"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import (
    compaction,
    dashboard,
    exports,
    flow,
    merges,
    publishing,
    report,
    rollups,
)
from tickloom.operators.cleaning import usable_ticks
from tickloom.operators.messages import parse_ticks
from tickloom.operators.portfolio import dashboard_header
from tickloom.operators.rollups import TIMEFRAMES
from tickloom.operators.rule_sentiment import SCORERS
from tickloom.plans.catalog import all_queries
from tickloom.session import get_spark
from tickloom.sources.history import read_history
from tickloom.sources.lake import read_lake
from tickloom.sources.parquet import stream_parquet
from tickloom.sources.tables import SCHEMAS, read_table, read_tables
from tickloom.sources.topics import open_topic
from tickloom.streaming import aggregates, candles, ingest, ordered
from tickloom.streaming.holding import HeldTickJob
from tickloom.streaming.sinks import DEFAULT_INTERVAL

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]


def _seconds(text: str) -> timedelta | None:
    return timedelta(seconds=float(text)) or None


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "topic": {"type": open_topic, "help": "kafka://host:port/name, or a folder"},
    "tables": {"help": "the folder of input tables"},
    "history": {"help": "the directory of CSV and JSON Lines history files"},
    "inbox": {"help": "a folder into which Parquet files are delivered"},
    "aggregator": {
        "help": "the folder into which the aggregator's responses are delivered"
    },
    "exchange": {
        "help": "the folder into which the exchange's responses are delivered"
    },
    "lake": {"help": "the tick lake"},
    "warehouse": {
        "help": "the folder that holds the lake as raw, and the rollups beside it"
    },
    "progress": {"help": "where the stream keeps its offsets and state"},
    "output": {"help": "where the result is stored"},
    "statement": {"help": "SQL over the views raw_crypto, agg_1h and agg_24h"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the reporting time, UTC if zoneless (default: now)",
    },
    "--coins": {"nargs": "+", "help": "only these coins"},
    "--every": {
        "type": _seconds,
        "default": DEFAULT_INTERVAL,
        "help": "seconds between batches; 0 drains and stops",
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended: drain it, emit the waiting ticks and stop",
    },
    "--partitions": {
        "type": int,
        "nargs": "+",
        "default": [],
        "help": "the topic's partitions, to wait for all",
    },
    "--start": {"type": date.fromisoformat, "help": "the first day to show"},
    "--end": {"type": date.fromisoformat, "help": "the last day to show"},
    "--timeframe": {"choices": list(TIMEFRAMES), "help": "the length of the candles"},
    "--scorer": {
        "choices": list(SCORERS),
        "default": "plain",
        "help": "how posts are scored (default: plain)",
    },
    "--plain": {
        "action": "store_false",
        "dest": "compress",
        "help": "write .json files instead of .json.gz",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "leave this day and later ones alone",
    },
    "--into": {
        "help": "keep the compacted copy here and the lake as it is; needed for a stream's lake"
    },
    "--param": {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "help": "NAME=VALUE, bound to :NAME",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}

_COMMANDS: list[tuple[Handler, Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a handler as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, arguments))
        return handler

    return register


@_register_command("tables", "topic", "--scorer")
def _produce(spark: SparkSession, args: Arguments) -> None:
    """Publish one tick per stored poll."""
    publishing.produce(spark, args.tables, args.topic, SCORERS[args.scorer])


@_register_command("history", "topic")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish every record of the history files."""
    publishing.backfill(spark, args.history, args.topic)


@_register_command("topic", "lake", "progress", "--every")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Clean the topic's messages and write them to the lake."""
    ingest.start_ingest(
        args.topic.stream(spark), args.lake, args.progress, args.every
    ).awaitTermination()


@_register_command("topic", "progress", "--every")
def _tap(spark: SparkSession, args: Arguments) -> None:
    """Print the topic's decoded messages."""
    ingest.start_debug_tap(
        args.topic.stream(spark), args.progress, args.every
    ).awaitTermination()


@_register_command("lake", "output", "--as-of")
def _report(spark: SparkSession, args: Arguments) -> int:
    """Write and show the three market reports."""
    return _show_reports(
        report.run_market_report(spark, args.lake, args.output, args.as_of)
    )


@_register_command("history", "topic", "lake", "progress", "output", "--as-of")
def _flow(spark: SparkSession, args: Arguments) -> int:
    """Run backfill, ingest and report once."""
    reports = flow.run_flow(
        spark,
        args.history,
        args.topic,
        args.lake,
        args.progress,
        args.output,
        args.as_of,
    )
    return _show_reports(reports)


@_register_command(
    "lake", "output", "--as-of", "--coins", "--start", "--end", "--timeframe"
)
def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the coin list, market panel, charts and alerts from the lake, and show the panel."""
    dashboard_filter = dashboard.Selection(
        args.as_of, args.coins, args.start, args.end, args.timeframe
    )
    dashboard.refresh_dashboard(spark, args.lake, args.output, dashboard_filter)[
        "market_panel"
    ].show(truncate=False)


@_register_command("tables", "lake", "--save")
def _header(spark: SparkSession, args: Arguments) -> None:
    """Show the dashboard's header metrics for all coins and accounts."""
    trades_df, accounts_df = read_tables(spark, args.tables, "trades", "accounts")
    _write_or_show(
        dashboard_header(
            trades_df, accounts_df, usable_ticks(read_lake(spark, args.lake))
        ),
        args.save,
    )


@_register_command(
    "lake", "output", "--coins", "--timeframe", "--start", "--end", "--plain"
)
def _export_candles(spark: SparkSession, args: Arguments) -> None:
    """Export each coin's candles and their indicators as JSON records."""
    ticks_df = read_lake(spark, args.lake)
    exports.export_candles(
        ticks_df,
        args.output,
        args.coins,
        args.timeframe,
        args.start,
        args.end,
        args.compress,
    )


@_register_command("lake", "output", "--coins", "--start", "--end", "--plain")
def _export_market_data(spark: SparkSession, args: Arguments) -> None:
    """Export each coin's history and indicators as JSON records."""
    exports.export_market_data(
        read_lake(spark, args.lake),
        args.output,
        args.coins,
        args.start,
        args.end,
        args.compress,
    )


@_register_command("tables", "lake", "output")
def _export_portfolios(spark: SparkSession, args: Arguments) -> None:
    """Export each account's portfolio as a JSON record."""
    trades_df, accounts_df = read_tables(spark, args.tables, "trades", "accounts")
    exports.export_portfolios(
        trades_df, accounts_df, read_lake(spark, args.lake), args.output
    )


@_register_command("tables", "output", "--scorer")
def _export_posts(spark: SparkSession, args: Arguments) -> None:
    """Export each coin's latest forum posts as JSON records."""
    responses_df, lexicon_df = read_tables(
        spark, args.tables, "post_responses", "lexicon"
    )
    exports.export_post_feed(
        responses_df, lexicon_df, args.output, SCORERS[args.scorer]
    )


@_register_command("warehouse")
def _build_rollups(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the hourly and daily rollups."""
    rollups.build_rollups(spark, args.warehouse)


@_register_command("inbox", "warehouse")
def _refresh_rollup(spark: SparkSession, args: Arguments) -> None:
    """Merge a directory of messages into the rollups, skipping those already merged."""
    ticks_df = usable_ticks(parse_ticks(open_topic(args.inbox).read(spark)))
    rollups.refresh_hourly_rollup(ticks_df, args.warehouse)


@_register_command("history", "output")
def _upsert_history(spark: SparkSession, args: Arguments) -> None:
    """Merge history files into a table with one tick per coin and time."""
    merges.upsert_history(read_history(spark, args.history), args.output)


@_register_command("tables", "output")
def _archive_posts(spark: SparkSession, args: Arguments) -> None:
    """Upsert stored forum responses into the post archive."""
    merges.upsert_post_archive(
        read_table(spark, args.tables, "post_responses"), args.output
    )


@_register_command("lake", "--before", "--into")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the lake's small files into larger ones."""
    compaction.compact_lake(spark, args.lake, before=args.before, into=args.into)


@_register_command("warehouse", "statement", "--param", "--save")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over the lake and its rollups."""
    ticks_df = read_lake(spark, rollups.get_lake_path(args.warehouse))
    _write_or_show(
        rollups.run_sql(ticks_df, args.statement, dict(args.param), args.warehouse),
        args.save,
    )


@_register_command("name", "tables", "--save")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args.save)


@_register_command("topic", "output", "progress", "--every")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the topic's invalid messages."""
    _run_stream(ingest.start_quarantine, args, args.topic.stream(spark))


@_register_command("topic", "output", "progress", "--every")
def _stream_dedupe(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate and write the topic's ticks."""
    _run_stream(ingest.start_dedupe, args, args.topic.stream(spark))


@_register_command("topic", "output", "progress", "--every")
def _stream_rollups(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the hourly and daily rollups."""
    _run_stream(aggregates.start_rollups, args, args.topic.stream(spark))


@_register_command("topic", "output", "progress", "--every", "--finish", "--partitions")
def _stream_candles(spark: SparkSession, args: Arguments) -> None:
    """Append each 15-minute candle once it is final."""
    _run_ordered_stream(candles.CandleStream, spark, args)


@_register_command("topic", "output", "progress", "--every")
def _stream_prices(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the live price board."""
    _run_stream(aggregates.start_price_board, args, args.topic.stream(spark))


@_register_command("topic", "output", "progress", "--every", "--finish", "--partitions")
def _stream_indicators(spark: SparkSession, args: Arguments) -> None:
    """Append technical indicators for each new tick."""
    _run_ordered_stream(ordered.IndicatorStream, spark, args)


@_register_command("topic", "output", "progress", "--every", "--finish", "--partitions")
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Append RSI and price-jump alerts."""
    _run_ordered_stream(ordered.AlertStream, spark, args)


@_register_command("aggregator", "exchange", "tables", "output", "progress", "--every")
def _stream_consensus(spark: SparkSession, args: Arguments) -> None:
    """Maintain one consensus price per poll from the two price sources."""
    streams = [
        stream_parquet(spark, input_dir, SCHEMAS["price_responses"])
        for input_dir in (args.aggregator, args.exchange)
    ]
    _run_stream(
        aggregates.start_consensus_prices,
        args,
        *streams,
        *read_tables(spark, args.tables, "coins", "markets")
    )


@_register_command("inbox", "tables", "output", "progress", "--every")
def _stream_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Score incoming posts and incrementally update hourly sentiment."""
    posts_df = stream_parquet(spark, args.inbox, SCHEMAS["posts"])
    _run_stream(
        aggregates.start_hourly_sentiment,
        args,
        posts_df,
        read_table(spark, args.tables, "lexicon"),
    )


@_register_command("inbox", "output", "progress", "--every")
def _stream_positions(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update positions from incoming trades."""
    _run_stream(
        aggregates.start_positions,
        args,
        stream_parquet(spark, args.inbox, SCHEMAS["trades"]),
    )


def _run_stream(
    start_fn: Callable[..., StreamingQuery], args: Arguments, *input_dfs: DataFrame
) -> None:
    start_fn(*input_dfs, args.output, args.progress, args.every).awaitTermination()


def _run_ordered_stream(
    job_cls: type[HeldTickJob], spark: SparkSession, args: Arguments
) -> None:
    job = job_cls(spark, args.output, args.progress, partitions=args.partitions)
    if args.finish:
        job.finish(args.topic.stream(spark))
    else:
        job.start(args.topic.stream(spark), args.every).awaitTermination()


def _show_reports(reports: Mapping[str, DataFrame]) -> int:
    for name, report_df in reports.items():
        print(name)
        report_df.orderBy(report.FIGURES[name], ascending=False).show(truncate=False)
    return 0 if reports.keys() == report.FIGURES.keys() else 1


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand specified in ``argv`` and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler, arguments in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    return args.handler(SparkSession.getActiveSession() or get_spark(), args) or 0
