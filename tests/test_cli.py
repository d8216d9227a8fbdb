"""The command line, from stored responses and history files through to reports and exports."""

import pytest

from tests.stated_results import REFERENCE_SQL
from tickloom.cli import main
from tickloom.plans.catalog import all_queries
from tickloom.sources.lake import read_lake
from tickloom.streaming.aggregates import read_price_board


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_pipeline_runs_end_to_end(spark, data_root, tmp_path, capsys):
    data_dir = f"{data_root}/sf0.001"
    topic_dir = tmp_path / "topic"
    lake_dir = tmp_path / "raw"
    history_dir = tmp_path / "history"
    history_dir.mkdir()
    (history_dir / "old.csv").write_text(
        "coin,price,market_cap,timestamp\ngiant,7,1e20,2024-01-30T12:00:00Z\n"
    )

    run("produce", data_dir, topic_dir, "--scorer", "full")
    run("backfill", history_dir, topic_dir)
    run("ingest", topic_dir, lake_dir, tmp_path / "progress", "--every", 0)
    run("compact", lake_dir, "--into", tmp_path / "compacted")
    run("report", tmp_path / "compacted", tmp_path / "reports", "--as-of", "2024-01-31")
    assert "giant" in capsys.readouterr().out

    run(
        "dashboard",
        lake_dir,
        tmp_path / "dashboard",
        "--coins",
        "giant",
        "--start",
        "2024-01-30",
        "--timeframe",
        "1D",
    )
    assert "giant" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "dashboard" / "market_panel")).first()[
        :2
    ] == ("giant", 7)
    run("header", data_dir, lake_dir, "--save", tmp_path / "header")
    assert (
        spark.read.parquet(str(tmp_path / "header"))
        .where("coin = 'giant'")
        .first()
        .value_text
        == "$7.00"
    )
    run(
        "export-candles",
        lake_dir,
        tmp_path / "candles",
        "--coins",
        "giant",
        "--timeframe",
        "1W",
        "--end",
        "2024-01-29",
    )
    assert spark.read.json(str(tmp_path / "candles")).select("close").collect() == [
        (7,)
    ]

    run("build-rollups", tmp_path)
    run(
        "sql",
        tmp_path,
        "SELECT rolling_avg_24h FROM agg_24h WHERE coin = :coin",
        "--param",
        "coin=giant",
    )
    assert "7.0" in capsys.readouterr().out

    run("export-market-data", lake_dir, tmp_path / "market", "--coins", "giant")
    run("export-portfolios", data_dir, lake_dir, tmp_path / "portfolios")
    assert spark.read.json(str(tmp_path / "market")).select(
        "coin", "position"
    ).collect() == [("giant", 1)]
    assert "holdings" in spark.read.json(str(tmp_path / "portfolios")).columns

    run(
        "stream-prices",
        topic_dir,
        tmp_path / "board",
        tmp_path / "board-progress",
        "--every",
        0,
    )
    coins_df = read_lake(spark, str(lake_dir)).select("coin").distinct()
    assert read_price_board(spark, str(tmp_path / "board")).count() == coins_df.count()


def test_saves_result_of_named_query(spark, data_root, tmp_path):
    run("query", "top_market_cap", f"{data_root}/sf0.001", "--save", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    assert set(REFERENCE_SQL) < set(all_queries().values())


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "tables"])
    assert "top_market_cap" in capsys.readouterr().err
