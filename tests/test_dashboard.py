"""Tests for the lake-backed dashboard, candle indicators, header formatting, market index and value at risk."""

from datetime import date

import pandas as pd
import pytest
from pytest import approx

from tests.compare import assert_same_table, column
from tests.rows import (
    at,
    make_price_series,
    random_walk,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
    make_trade,
)
from tickloom.functions.times import DAY, HOUR
from tickloom.jobs.dashboard import Selection, refresh_dashboard
from tickloom.jobs.exports import export_candles
from tickloom.operators.candle_series import candle_indicators
from tickloom.operators.cleaning import clean_ticks
from tickloom.operators.indicators import chart_series
from tickloom.operators.market import market_panel
from tickloom.operators.market_index import market_betas, market_index
from tickloom.operators.portfolio import dashboard_header
from tickloom.operators.value_at_risk import portfolio_value_at_risk
from tickloom.sources.lake import write_lake


def test_filter_excludes_rows_but_preserves_indicator_warm_up(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark,
        random_walk(120, gaps=[3600])
        + make_price_series([1, 2], "gone")
        + make_price_series(range(1, 9), "other", DAY),
    )
    write_lake(clean_ticks(ticks_df), str(tmp_path / "lake"))
    dashboard_filter = Selection(
        as_of=at(hours=80),
        coins=["alpha", "gone"],
        start=date(2024, 3, 11),
        end=date(2024, 3, 13),
    )
    for _ in range(2):
        views = refresh_dashboard(
            spark, str(tmp_path / "lake"), str(tmp_path / "out"), dashboard_filter
        )
    as_of_df = ticks_df.where("seq <= 80")
    assert views["coins"].collect() == [("alpha", 33)]
    assert_same_table(views["market_panel"], market_panel(as_of_df))
    assert_same_table(views["charts"], chart_series(as_of_df).where("seq >= 48"))
    assert set(column(views["alerts"], "seq")) <= set(range(48, 81))

    daily_filter = Selection(
        coins=["other"], start=date(2024, 3, 11), end=date(2024, 3, 12), timeframe="1D"
    )
    charts_df = refresh_dashboard(
        spark, str(tmp_path / "lake"), str(tmp_path / "out"), daily_filter
    )["charts"]
    assert column(charts_df, "close", "period_start") == [3, 4]


@pytest.mark.parametrize("name", ["missing", "lake"])
def test_missing_lake_or_unknown_coin_returns_empty_views(spark, tmp_path, name):
    write_lake(
        clean_ticks(make_ticks_df(spark, make_price_series([1]))),
        str(tmp_path / "lake"),
    )
    views = refresh_dashboard(
        spark, str(tmp_path / name), str(tmp_path / "out"), Selection(coins=["unknown"])
    )
    assert [df.count() for df in views.values()] == [0] * 4


def test_candle_indicators_use_close_prices_and_are_unaffected_by_date_filter(
    spark, tmp_path
):
    ticks_df = make_ticks_df(spark, random_walk(300, gaps=[600, 3600, 30_000]))
    all_candles_df = candle_indicators(ticks_df)
    candles_pdf = pd.DataFrame(
        collect_records(all_candles_df.where("timeframe = '4H'"), "period_start")
    )
    assert candles_pdf["ma_7"].tolist() == approx(
        candles_pdf["close"].rolling(7, min_periods=1).mean().tolist()
    )
    assert set(
        column(all_candles_df.where("timeframe = '1W'"), "macd", "period_start")
    ) == {None}

    wednesday = date(2024, 3, 20)
    exported_df = export_candles(
        ticks_df, str(tmp_path / "day"), ["alpha"], start=wednesday, end=wednesday
    )
    assert exported_df.exceptAll(all_candles_df).isEmpty()
    long_timeframe_candles = collect_records(
        exported_df.where("timeframe IN ('1D', '1W', '1M')"), "period_start"
    )
    assert [row["period_start"] for row in long_timeframe_candles] == [
        at(days=-8),
        at(days=9),
        at(days=11),
    ]
    assert export_candles(ticks_df, str(tmp_path / "none"), ["unknown"], "1H").isEmpty()


def test_dashboard_header_formats_values(spark):
    accounts_df = table(
        spark,
        "accounts",
        [{"account_id": 1, "initial_balance": 1000.0}, {"account_id": 2}],
    )
    trades_df = table(
        spark,
        "trades",
        [make_trade(1, "BUY", 2, 1200), make_trade(2, "SELL", 0.5, 2, "unquoted")],
    )
    ticks_df = make_ticks_df(
        spark,
        make_price_series([7, 1234.51, 1234.5]) + make_price_series([3], "single"),
    )
    assert set(dashboard_header(trades_df, accounts_df, ticks_df).collect()) == {
        ("price", None, "alpha", "$1,234.50", "-0.00%"),
        ("price", None, "single", "$3.00", "+0.00%"),
        ("portfolio_value", 1, None, "$1,070.00", "+7.00%"),
        ("portfolio_value", 2, None, "$100,000.00", "+0.00%"),
        ("balance", 1, None, "$-1,399.00", None),
        ("balance", 2, None, "$100,000.00", None),
        ("holdings", 1, "alpha", "2.000000", "$2,469.00"),
        ("holdings", 1, "unquoted", "-0.500000", "$0.00"),
    }


def test_market_index_forward_fills_missing_prices_and_skips_empty_hours(spark):
    rows = [
        make_tick(10.0, market_cap=300.0),
        make_tick(1.0, coin="silent", market_cap=100.0),
        make_tick(1.0, coin="capless"),
    ]
    rows += [
        make_tick(12.0, at(hours=1)),
        make_tick(6.0, at(hours=5), market_cap=1.0),
        make_tick(9.0, at(hours=5), "capless"),
    ]
    assert [
        tuple(row.values())
        for row in collect_records(
            market_index(make_ticks_df(spark, rows)), "hour_start"
        )
    ] == [
        (at(hours=0), 0, 0, 100, 0, 0),
        (at(hours=1), 2, approx(0.15), approx(115), 1, 0),
        (at(hours=5), 2, approx(-0.375), approx(71.875), 0, 1),
    ]
    assert market_index(make_ticks_df(spark, [])).isEmpty()


def test_beta_is_two_when_returns_are_double_the_market(spark):
    market_ticks = [
        {**row, "market_cap": 5.0}
        for row in make_price_series([100, 110, 99, 99], "market", HOUR)
    ]
    ticks_df = make_ticks_df(
        spark,
        market_ticks
        + make_price_series([100, 120, 96, 96], "levered", HOUR)
        + make_price_series([1, 2], "new", HOUR),
    )
    expected = [
        (coin, 3, approx(beta), approx(0), approx(1))
        for coin, beta in [("levered", 2), ("market", 1)]
    ]
    assert sorted(market_betas(ticks_df).collect()) == expected


def test_value_at_risk_uses_worst_five_percent_of_hours(spark):
    rows = make_price_series([100] * 19 + [50, 40, 50], step=HOUR) + make_price_series(
        [10], "still"
    )
    trade_rows = [
        make_trade(1, "BUY", 2, 1),
        make_trade(1, "SELL", 4, 1, account_id=2),
        make_trade(1, "BUY", 1, 1, None, account_id=3),
    ]
    trades_df = table(
        spark,
        "trades",
        [*trade_rows, trade_rows[0], make_trade(2, "BUY", 9, 1, "still")],
    )
    result_df = portfolio_value_at_risk(trades_df, make_ticks_df(spark, rows))
    assert sorted(result_df.collect()) == [
        (1, approx(20), approx(35)),
        (2, 0, approx(25)),
        (3, 0, 0),
    ]
    assert sorted(
        portfolio_value_at_risk(trades_df, make_ticks_df(spark, [])).collect()
    ) == [(n, None, None) for n in (1, 2, 3)]
