"""Tests for ledger, portfolio and order metrics against worked examples and brute-force references."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pytest import approx

from tests.compare import column, run_duckdb
from tests.rows import (
    INF,
    NAN,
    START,
    at,
    make_price_series,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
    make_trade,
)
from tickloom.functions.text import money_text, percent_text, quantity_text
from tickloom.operators import ledger, orders, portfolio
from tickloom.plans import accounts, accounts_sql


def make_accounts_df(spark, *balances):
    rows = [
        {"account_id": index, "initial_balance": balance}
        for index, balance in enumerate(balances, 1)
    ]
    return table(spark, "accounts", rows)


def order(seq, limit_price=None, timestamp=START, kind="BUY_LIMIT"):
    limit_fields = (
        {"coin": "alpha", "limit_price": limit_price, "total_usd": 1000.0}
        if kind == "BUY_LIMIT"
        else {}
    )
    return {
        "account_id": 1,
        "seq": seq,
        "timestamp": timestamp,
        "type": kind,
        **limit_fields,
    }


def test_portfolio_metrics_after_buy_and_sell(spark):
    buy = make_trade(1, "BUY", 0.02, 50_000)
    sell = make_trade(2, "SELL", 0.01, 60_000)
    invalid_trades = [
        make_trade(3, "buy", 1, 1),
        make_trade(4, "BUY", NAN, 1),
        make_trade(5, "SELL", 1, INF),
        {**buy, "account_id": 9},
    ]
    trades_df = table(spark, "trades", [buy, buy, sell, *invalid_trades])
    input_dfs = (
        trades_df,
        make_accounts_df(spark, NAN, 0.0),
        make_ticks_df(spark, make_price_series([55_000])),
    )
    active_account, idle_account = (
        portfolio.portfolio_summary(*input_dfs).orderBy("account_id").collect()
    )
    assert active_account[1:] == approx((99_600, 550, 100_150, 150, 0.15))
    assert idle_account[1:] == (0, 0, 0, 0, 0)
    assert column(portfolio.allocation(*input_dfs), "allocation", "coin") == approx(
        [0.549176], abs=1e-6
    )
    assert portfolio.holdings_panel(*input_dfs).collect() == [
        (1, "alpha", "ALPHA", "0.010000", "$550.00", "0.5%")
    ]
    assert column(ledger.trade_count(*input_dfs[:2]), "trade_count", "account_id") == [
        2,
        0,
    ]


def test_handles_unpriced_closed_and_null_coin_holdings(spark):
    rows = [
        make_trade(1, "BUY", 1, 10),
        make_trade(2, "SELL", 1, 10),
        make_trade(3, "BUY", 2, 5, "beta"),
        make_trade(4, "BUY", 1, 7, None),
    ]
    input_dfs = (
        table(spark, "trades", rows),
        make_accounts_df(spark, 100.0),
        make_ticks_df(spark, make_price_series([3])),
    )
    assert [row[1:5] for row in portfolio.allocation(*input_dfs).collect()] == [
        ("alpha", 0, 3, 0),
        ("beta", 2, None, 0),
    ]
    assert column(
        portfolio.allocation(*input_dfs, include_closed=False), "coin", "coin"
    ) == ["beta"]
    assert ledger.cash_balance(*input_dfs[:2]).collect() == [(1, 83)]


def test_formats_money_percent_and_quantity(spark):
    values = [1234.5, -1234.5, 0.0, -0.0, -0.001]
    formatted_cols = [
        F.array(*[formatter(F.lit(value)) for value in values])
        for formatter in (money_text, percent_text, quantity_text)
    ]
    money, percent, quantity = spark.range(1).select(*formatted_cols).first()
    assert money == ["+$1,234.50", "$-1,234.50", "$0.00", "$0.00", "$-0.00"]
    assert percent == ["+1234.50%", "-1234.50%", "+0.00%", "+0.00%", "-0.00%"]
    assert quantity[-2:] == ["0.000000", "-0.001000"]


def test_account_panel_formats_pnl_for_each_account(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected_by_account = {
        row["account_id"]: row
        for row in run_duckdb(data_dir, accounts_sql.PORTFOLIO_SUMMARY).to_pylist()
    }
    panel = collect_records(accounts.dashboard_account_panel(spark, data_dir))
    assert len(panel) == len(expected_by_account)
    for row in panel:
        pnl, pnl_pct = (
            expected_by_account[row["account_id"]][name]
            for name in ("total_pnl", "total_pnl_pct")
        )
        assert float(row["pnl_text"].replace("$", "").replace(",", "")) == approx(
            pnl, abs=0.005001
        )
        assert float(row["return_text"].removesuffix("%")) == approx(
            pnl_pct, abs=0.005001
        )
        if abs(pnl) > 1e-6 or not row["trade_count"]:
            assert row["pnl_class"] == (
                "profit" if pnl > 0 else "loss" if pnl < 0 else "neutral"
            )


def test_slippage_is_positive_when_trade_price_is_worse_than_market(spark):
    rows = [
        make_trade(1, "BUY", 2, 101),
        make_trade(2, "SELL", 1, 90),
        make_trade(3, "BUY", 1, 1, timestamp=at(seconds=-1)),
    ]
    rows += [
        make_trade(4, "BUY", 1, NAN, total_usd=5.0),
        make_trade(5, "SELL", 1, INF, total_usd=5.0),
    ]
    result_df = portfolio.trade_slippage(
        table(spark, "trades", rows),
        make_ticks_df(spark, make_price_series([100, 500])),
    )
    assert result_df.first() == approx((1, 2, 2, 1, 0.055, 12))


def test_equal_returns_share_a_rank(spark, any_chunks):
    gains = [5.0] * 150 + [1.00001, 1.00002] + [0.0] * 100 + [9.0]
    rows = [
        make_trade(1, "SELL", 1, gain, None, account_id=index)
        for index, gain in enumerate(gains, 1)
    ]
    leaderboard_df = portfolio.account_leaderboard(
        table(spark, "trades", rows),
        make_accounts_df(spark, *[100.0] * 300),
        make_ticks_df(spark, []),
    )
    assert column(leaderboard_df, "rank", "account_id") == [2] * 150 + [152, 152] + [
        154
    ] * 100 + [1]
    assert column(leaderboard_df, "top_share", "account_id")[-1] == 1 / len(gains)


def test_audit_flags_only_trades_exceeding_cash_or_holdings(spark):
    rows = [
        make_trade(1, "BUY", 1, 100, timestamp=at(days=1)),
        make_trade(2, "BUY", 1, 1),
        make_trade(3, "SELL", 2, 1),
    ]
    rows += [
        make_trade(4, "SELL", 1, 1),
        make_trade(5, "SELL", 1, 1, None),
        make_trade(6, "BUY", 1, 5, account_id=9),
    ]
    audit_df = ledger.audit_ledger(
        table(spark, "trades", rows), make_accounts_df(spark, 100.0)
    ).orderBy("seq")
    assert [row[4:] for row in audit_df.collect()] == [
        (100, 0, False, False),
        (0, 1, True, False),
        (-1, 2, False, False),
        (1, 0, False, True),
        (2, 0, False, True),
        (100_000, 0, False, False),
    ]


def test_realized_pnl_matches_brute_force_fifo(spark, any_chunks):
    rng = random.Random(5)
    rows = []
    unit_prices = defaultdict(list)
    for seq in range(900):
        coin = rng.choice(["long", "short"])
        side = rng.choice(["BUY", "SELL", "BUY" if coin == "long" else "SELL"])
        amount = rng.randint(-1, 9)
        price = rng.uniform(1, 50)
        rows.append(make_trade(seq, side, amount, price, coin))
        unit_prices[coin, side] += [price] * amount
    for row in ledger.realized_pnl(table(spark, "trades", rows + rows[:50])).collect():
        buy_prices, sell_prices = (
            unit_prices[row["coin"], "BUY"],
            unit_prices[row["coin"], "SELL"],
        )
        matched_units = min(len(buy_prices), len(sell_prices))
        expected_pnl = sum(
            sell_price - buy_price
            for buy_price, sell_price in zip(buy_prices, sell_prices)
        )
        assert row[2:] == approx(
            (
                matched_units,
                expected_pnl,
                len(buy_prices) - matched_units,
                sum(buy_prices[matched_units:]),
            )
        )


def test_equity_curve_carries_forward_earlier_trades_and_prices(spark):
    rows = [
        make_trade(1, "BUY", 2, 10, timestamp=at(days=-5)),
        make_trade(2, "SELL", 1, 30, timestamp=at(days=2)),
    ]
    rows.append(make_trade(3, "SELL", 1, 99, timestamp=at(days=3)))
    ticks_df = make_ticks_df(
        spark,
        [
            make_tick(11.0, at(days=-9)),
            make_tick(20.0, at(days=1)),
            make_tick(99.0, at(days=3)),
        ],
    )
    input_dfs = (table(spark, "trades", rows), make_accounts_df(spark, 100.0), ticks_df)
    equity_df = portfolio.daily_equity(
        *input_dfs, START.date(), at(days=2).date()
    ).orderBy("date")
    assert [row[2:] for row in equity_df.collect()] == [
        (80, 22, 102, 2),
        (80, 40, 120, 20),
        (110, 20, 130, 30),
    ]


def test_recent_trades_ignores_duplicates_when_applying_limit(spark):
    rows = [
        make_trade(seq, "GIFT", NAN, 1, timestamp=at(hours=17, seconds=309.9))
        for seq in range(12)
    ]
    recent = collect_records(
        ledger.recent_trades(table(spark, "trades", rows + rows[-1:] * 30)), "position"
    )
    assert [(row["position"], row["seq"]) for row in recent] == list(
        enumerate(range(2, 12), 1)
    )
    assert recent[0]["time_text"] == "17:05:09"


def test_only_orders_after_last_cancel_are_open(spark):
    events = [order(1, 1.0, at(days=1)), order(2, kind="CANCEL_ALL")]
    events += [order(3, 40_000.0), order(3, 40_000.0), order(4, 0.0), order(5, INF)]
    assert column(
        orders.open_orders(table(spark, "order_events", events)), "amount"
    ) == [0.025, None, None]


def test_first_touch_is_strictly_between_order_placement_and_cancellation(spark):
    events = [
        order(1, 5.0),
        order(2, 4.0),
        order(3, kind="CANCEL_ALL", timestamp=at(minutes=3)),
        order(4, 4.0),
    ]
    first_touch_df = orders.limit_order_first_touch(
        table(spark, "order_events", events),
        make_ticks_df(spark, make_price_series([1, 9, 5, 4])),
    )
    assert column(first_touch_df, "touch_price") == [5, None, 4]


def test_active_trader_estimates_are_close_to_exact_counts(spark):
    rng, days = random.Random(6), (0, 1, 6, 7, 20)
    traders_by_day = {
        day: rng.sample(range(40_000), 3 if day == 20 else 9000) for day in days
    }
    rows = [
        make_trade(day, "BUY", 1, 1, account_id=account_id, timestamp=at(days=day))
        for day in days
        for account_id in traders_by_day[day]
    ]
    estimates_df = ledger.active_traders(
        table(spark, "trades", rows + rows[:999] + [make_trade(99, "BUY", 1, 1, None)])
    )
    weekly_counts = [
        len(
            {
                account_id
                for trade_day in days
                if 0 <= day - trade_day < 7
                for account_id in traders_by_day[trade_day]
            }
        )
        for day in days
    ]
    assert column(estimates_df, "traders_1d", "date") == approx(
        [len(traders_by_day[day]) for day in days], rel=0.03
    )
    assert column(estimates_df, "traders_7d", "date") == approx(weekly_counts, rel=0.03)
