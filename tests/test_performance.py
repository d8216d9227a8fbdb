"""Tests for account risk metrics and trade markouts using worked examples."""

import statistics

from pytest import approx

from tests.rows import at, collect_records, table, make_tick, make_ticks_df, make_trade
from tickloom.operators.performance import account_risk, trade_markouts


def test_risk_metrics_for_volatile_flat_and_insolvent_accounts(spark):
    equity_curves = {
        1: [100.0, 120.0, 90.0, 99.0],
        2: [50.0, 50.0, 50.0],
        3: [0.0, -5.0],
    }
    rows = [
        {"account_id": account_id, "date": at(days=day).date(), "total_value": value}
        for account_id, values in equity_curves.items()
        for day, value in enumerate(values)
    ]
    equity_df = table(spark, "account_id bigint, date date, total_value double", rows)
    volatile, flat, insolvent = (
        list(row.values())[1:]
        for row in collect_records(account_risk(equity_df), "account_id")
    )
    mean = statistics.mean([0.2, -0.25, 0.1])
    stddev = statistics.stdev([0.2, -0.25, 0.1])
    assert volatile == approx([3, mean, stddev, mean / stddev * 365**0.5, 0.25])
    assert flat == [2, 0, 0, None, 0]
    assert insolvent == [0, None, None, None, None]


def test_markouts_require_prior_tick_and_new_tick_within_one_hour(spark):
    ticks_df = make_ticks_df(
        spark,
        [
            make_tick(100.0),
            make_tick(110.0, at(hours=1)),
            make_tick(500.0, at(hours=3)),
        ],
    )
    buy = make_trade(1, "BUY", 3, 1)
    sell = make_trade(2, "SELL", 1, 1)
    unmatched_trades = [
        make_trade(1, "BUY", 1, 1, account_id=2, timestamp=at(minutes=-1)),
        make_trade(2, "BUY", 1, 1, account_id=2, timestamp=at(minutes=70)),
        make_trade(3, "BUY", 1, 1, account_id=2, coin=None),
    ]
    result_df = trade_markouts(
        table(
            spark,
            "trades",
            [buy, buy, make_trade(3, "BUY", 2, 1), sell, *unmatched_trades],
        ),
        ticks_df,
    )
    matched_stats, unmatched_stats = (
        list(row.values())[1:] for row in collect_records(result_df, "account_id")
    )
    assert matched_stats == approx([3, 3, 2, 0.1 / 3, 40])
    assert unmatched_stats == [3, 0, 0, None, None]
