"""Tests for indicators, signals and risk metrics: worked examples and brute-force checks on irregular time series."""

import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.compare import assert_same_table, column
from tests.rows import (
    at,
    numbered,
    make_price_series,
    random_walk,
    collect_records,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.times import DAY, HOUR
from tickloom.operators import indicators, risk, signals


def test_recursive_and_adjusted_ema(spark):
    ticks_df = make_ticks_df(spark, make_price_series([10, 20, 30]))
    assert column(indicators.ema_recursive(ticks_df, "price", 3), "ema_3") == [
        10,
        15,
        22.5,
    ]
    assert column(
        indicators.ema_adjusted(ticks_df, "price", 3), "ema_adjusted_3"
    ) == approx([10, 16.666667, 24.285714])


def test_indicators_on_rising_series(spark):
    rows = collect_records(
        indicators.technical_indicators(
            make_ticks_df(spark, make_price_series(range(1, 21)))
        ),
        "seq",
    )
    last_values = [
        rows[-1][name] for name in ("ma_7", "ma_20", "ma_50", "bb_upper", "bb_lower")
    ]
    assert last_values == approx([17, 10.5, 10.5, 22.332160, -1.332160])
    assert [row["rsi"] for row in rows] == [None] * 13 + [100] * 7
    assert [row["bb_middle"] for row in rows] == [None] * 19 + [10.5]
    assert [row["macd"] for row in rows[:2]] == approx([0, 0.079772], abs=1e-6)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (range(20, 0, -1), [0] * 7),
        ([10, 12] * 10, [53.846154] + [50] * 6),
        ([5] * 20, [None] * 7),
    ],
)
def test_rsi_starts_at_fourteenth_tick(spark, values, expected):
    assert column(
        indicators.rsi(make_ticks_df(spark, make_price_series(values))), "rsi"
    ) == approx([None] * 13 + expected)


def test_short_series_has_null_indicator_columns(spark):
    result_df = indicators.technical_indicators(
        make_ticks_df(spark, make_price_series(range(1, 20)))
    )
    assert {
        row[name]
        for row in collect_records(result_df)
        for name in indicators.indicator_names()
    } == {None}
    assert (
        indicators.technical_indicators(make_ticks_df(spark, [])).toArrow().schema
        == result_df.toArrow().schema
    )


def test_flat_series_produces_no_signals(spark):
    flat_df = make_ticks_df(spark, make_price_series([0.1] * 60))
    assert (
        column(indicators.volatility(flat_df), "volatility") == [None] * 20 + [0] * 40
    )
    for detect_signals in (
        signals.trade_alerts,
        signals.indicator_crossovers,
        signals.bollinger_breakouts,
    ):
        assert detect_signals(flat_df).isEmpty()
    assert signals.price_anomalies(
        make_ticks_df(spark, make_price_series([0.1] * 20 + [9]))
    ).isEmpty()


@pytest.mark.parametrize("adjust", [False, True])
def test_indicators_match_pandas_across_chunks(spark, tiny_chunks, adjust):
    rows = random_walk(700)
    rows[100]["price"] = 1e30
    result_df = indicators.technical_indicators(
        make_ticks_df(spark, rows), ma_windows=(7, 200), min_rows=500, adjust=adjust
    )
    actual_pdf = pd.DataFrame(collect_records(result_df, "seq"))
    prices = pd.Series([row["price"] for row in rows])
    expected_macd = (
        prices.ewm(span=12, adjust=adjust).mean()
        - prices.ewm(span=26, adjust=adjust).mean()
    )
    np.testing.assert_allclose(actual_pdf["macd"], expected_macd, rtol=1e-9, atol=1e-10)
    np.testing.assert_allclose(
        actual_pdf["macd_signal"],
        expected_macd.ewm(span=9, adjust=adjust).mean(),
        rtol=1e-9,
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual_pdf["ma_200"],
        [prices[max(0, end - 200) : end].mean() for end in range(1, 701)],
    )
    assert actual_pdf["rsi"].dropna().between(0, 100).all()
    assert (actual_pdf["bb_lower"] <= actual_pdf["bb_upper"])[19:].all()


def test_indicators_are_independent_of_input_order(spark):
    rows = numbered(random_walk(80) + random_walk(30, "beta", seed=2))
    ordered_df = make_ticks_df(spark, rows)
    shuffled_df = make_ticks_df(spark, reversed(rows)).repartition(5)
    assert_same_table(
        indicators.technical_indicators(shuffled_df),
        indicators.technical_indicators(ordered_df),
    )


def test_alerts_on_rsi_zone_entry_and_price_jump_above_ten_percent(spark):
    alerts_df = signals.trade_alerts(
        make_ticks_df(spark, make_price_series([100, 110, 50, 56, *range(57, 80)]))
    )
    assert [
        (row["seq"], row["reason"]) for row in collect_records(alerts_df, "seq")
    ] == [
        (4, "price_jump"),
        (16, "oversold"),
        (17, "overbought"),
    ]


def test_crossover_strategy_applies_signal_to_next_return(spark):
    ticks_df = make_ticks_df(spark, make_price_series([10, 10, 20, 30, 15, 15, 60]))
    assert signals.crossover_returns(ticks_df, short=1, long=2).first()[1:] == approx(
        (2, 2, -0.25, 5)
    )


def test_breakout_spanning_chunks_is_single_run(spark, any_chunks):
    (breakout,) = collect_records(
        signals.bollinger_breakouts(
            make_ticks_df(spark, make_price_series(1.5**step for step in range(300)))
        )
    )
    assert (
        breakout["first_seq"],
        breakout["side"],
        breakout["ticks"],
        breakout["extreme_price"],
    ) == (20, "above", 281, 1.5**299)


def test_trailing_stats_match_brute_force(spark, any_chunks):
    rows = random_walk(400, gaps=[0, 0, 3600, 3600, 3600, 7200] * 8 + [86_400, 400_000])

    def compute_expected_stats(row):
        window_start = row["timestamp"] - DAY
        window_prices = [
            tick["price"]
            for tick in rows
            if window_start < tick["timestamp"] <= row["timestamp"]
        ]
        prior_prices = [
            tick["price"] for tick in rows if tick["timestamp"] <= window_start
        ]
        return (
            max(window_prices),
            min(window_prices),
            (
                approx(100 * (row["price"] / prior_prices[-1] - 1))
                if prior_prices
                else None
            ),
        )

    stats = collect_records(risk.trailing_24h_stats(make_ticks_df(spark, rows)), "seq")
    assert [
        (row["high_24h"], row["low_24h"], row["own_change_24h"]) for row in stats
    ] == [compute_expected_stats(row) for row in rows]


def test_max_drawdown_uses_first_peak_and_first_trough(spark):
    rows = (
        make_price_series([8, 10, 10, 5, 7, 5, 10, 12])
        + make_price_series([1, 1, 2], "rising")
        + make_price_series([4, 1], "sunk")
    )
    recovered, rising, unrecovered = collect_records(
        risk.max_drawdown(make_ticks_df(spark, rows)), "coin"
    )
    assert list(recovered.values()) == [
        "alpha",
        0.5,
        10,
        at(minutes=1),
        5,
        at(minutes=3),
        at(minutes=6),
    ]
    assert list(rising.values()) == ["rising", 0, None, None, None, None, None]
    assert (unrecovered["max_drawdown"], unrecovered["recovered_at"]) == (0.75, None)


def test_return_quantiles_are_within_rank_tolerance(spark):
    rows = random_walk(3000)
    returns = sorted(
        (current["price"] - previous["price"]) / previous["price"]
        for previous, current in zip(rows, rows[1:])
    )
    (actual,) = collect_records(
        risk.return_quantiles(
            make_ticks_df(spark, [*rows, make_tick(1.0, coin="single")])
        )
    )
    assert actual["return_count"] == len(returns)
    for percentile in (1, 5, 50, 95, 99):
        rank = len(returns) * percentile // 100
        assert actual[f"p{percentile:02d}"] in returns[rank - 2 : rank + 2]


def test_clipped_volatility_iterates_until_no_outliers_remain(spark):
    returns = [0.001, -0.001] * 40 + [0.02, 0.3, 5.0]
    closes = np.cumprod([1.0, *[1 + hourly_return for hourly_return in returns]])
    rows = (
        make_price_series(closes, step=HOUR)
        + make_price_series([3] * 5, "flat", HOUR)
        + make_price_series([1, 2], "short", HOUR)
    )
    rows += make_price_series([1, 2, 3, 4], "sparse", timedelta(hours=2))
    clipped, flat = collect_records(
        risk.clipped_volatility(make_ticks_df(spark, rows)), "coin"
    )
    assert (clipped["kept"], clipped["removed"], clipped["rounds"]) == (80, 3, 3)
    assert clipped["volatility"] == approx(statistics.stdev(returns[:80]))
    assert list(flat.values()) == ["flat", 4, 0, 0, 0, 0]
