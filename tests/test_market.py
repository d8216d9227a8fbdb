"""Edge case tests for market rankings, panels, rollups and feed quality."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import column
from tests.rows import (
    NAN,
    START,
    at,
    message,
    numbered,
    make_price_series,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.times import HOUR
from tickloom.operators import market, quality, rollups
from tickloom.operators.messages import parse_ticks


def test_market_cap_window_has_inclusive_start_and_no_upper_bound(spark):
    rows = [
        make_tick(1.0, at(microseconds=-1), "stale", market_cap=99.0),
        make_tick(1.0, START, "beta", market_cap=4.0),
        make_tick(1.0, at(days=2), "beta", market_cap=0.0),
        make_tick(1.0, START, "alpha", market_cap=2.0),
        make_tick(1.0, START, "small", market_cap=1.0),
    ]
    assert market.top_market_cap(
        make_ticks_df(spark, rows), at(days=1), n=2
    ).collect() == [("alpha", 2), ("beta", 2)]


def test_high_change_requires_gain_above_ten_percent(spark):
    new_prices = {"exact": 110.0, "over": 111.0, "fall": 50.0}
    rows = [make_tick(100.0, at(days=-9), coin) for coin in new_prices] + [
        make_tick(price, START, coin) for coin, price in new_prices.items()
    ]
    rows += [
        make_tick(1.0, at(days=-9), "earlier"),
        make_tick(2.0, at(hours=-2), "earlier"),
        make_tick(2.0, START, "earlier"),
    ]
    assert market.high_change_coins(make_ticks_df(spark, rows), START).collect() == [
        ("over", 0.11)
    ]


def test_high_change_uses_existing_pct_change_column(spark):
    ticks_df = make_ticks_df(spark, [make_tick(1.0, change_24h=25.0)]).withColumn(
        "pct_change", F.col("change_24h") / 100
    )
    assert market.high_change_coins(ticks_df, START).collect() == [("alpha", 0.25)]


def test_correlation_is_null_for_constant_input(spark):
    constant_sentiment = [
        {**row, "sentiment": 0.1} for row in make_price_series([1, 3, 2, 5, 4])
    ]
    constant_price = [
        {**row, "sentiment": index / 10}
        for index, row in enumerate(make_price_series([7] * 4, "flat"))
    ]
    assert market.sentiment_price_corr(
        make_ticks_df(spark, constant_sentiment)
    ).collect() == [(None,)]
    assert market.sentiment_price_corr(make_ticks_df(spark, [])).collect() == [(None,)]
    fits_df = market.sentiment_price_fit(
        make_ticks_df(
            spark, [*constant_sentiment, *constant_price, make_tick(1.0, coin="single")]
        )
    )
    assert sorted(fits_df.collect()) == [
        ("alpha", 4, None, None, None),
        ("flat", 3, None, 0, 0),
        ("single", 0, None, None, None),
    ]


def test_market_panel_handles_long_short_and_single_tick_series(spark):
    ticks_df = make_ticks_df(
        spark,
        make_price_series(range(1, 31))
        + make_price_series([100, 110], "pair")
        + make_price_series([5], "single"),
    )
    long_row, pair_row, single_row = sorted(market.market_panel(ticks_df).collect())
    assert long_row[4:] == (30, 7, 100, "Overbought")
    assert pair_row[1:] == (110, 10, 10, 110, 100, None, None)
    assert single_row[1:] == (5, 0, 0, None, None, None, None)
    assert column(market.recent_high_low(ticks_df), "coin", "coin") == ["alpha", "pair"]


def test_seq_breaks_timestamp_ties(spark):
    ticks_df = make_ticks_df(
        spark, [make_tick(3.0), make_tick(2.0), make_tick(9.0, at(hours=-1))]
    )
    assert market.latest_price(ticks_df).collect() == [("alpha", 2)]
    assert column(market.coin_history(ticks_df, ["alpha"]), "position") == [2, 3, 1]
    assert market.coin_history(ticks_df, ["Alpha", "alpha' OR ''='"]).isEmpty()


def test_rank_change_requires_previous_calendar_day(spark):
    caps_by_day = {0: (2.0, 1.0), 1: (1.0, 3.0), 3: (0.0, 0.0)}
    rows = [
        make_tick(1.0, at(days=day), coin, market_cap=cap)
        for day in caps_by_day
        for coin, cap in zip("ab", caps_by_day[day])
    ]
    ranks = collect_records(
        market.daily_market_cap_ranks(make_ticks_df(spark, rows)), "date", "coin"
    )
    assert [row["rank_change"] for row in ranks] == [None, None, -1, 1, None, None]
    assert [row["share"] for row in ranks[2:]] == [0.25, 0.75, None, None]


def test_rollup_windows_include_start_and_exclude_end(spark):
    ticks_df = make_ticks_df(
        spark,
        [make_tick(1.0), make_tick(2.0, at(minutes=59)), make_tick(9.0, at(hours=1))],
    )
    assert column(
        rollups.join_rollup(ticks_df, rollups.agg_1h(ticks_df)), "rolling_avg_1h"
    ) == [1.5, 1.5, 9]
    assert rollups.agg_24h(ticks_df).first()["rolling_avg_24h"] == 4
    assert column(
        rollups.agg_24h(ticks_df, slide=HOUR), "ticks", "window_start_24h"
    ) == [2, *[3] * 23, 1]
    assert column(
        rollups.agg_1h(ticks_df, slide=HOUR / 2), "ticks", "window_start_1h"
    ) == [1, 2, 2, 1]


def test_candle_periods_align_to_utc_calendar(spark):
    candles = collect_records(
        rollups.resample(
            make_ticks_df(
                spark, [make_tick(1.0, datetime(1969, 12, 31, 23, 59, tzinfo=UTC))]
            )
        )
    )
    period_starts = {
        row["timeframe"]: row["period_start"].astimezone(UTC).strftime("%d %H")
        for row in candles
    }
    assert period_starts == {
        "1H": "31 23",
        "4H": "31 20",
        "1D": "31 00",
        "1W": "29 00",
        "1M": "01 00",
    }
    with pytest.raises(ValueError, match="5m"):
        rollups.resample(make_ticks_df(spark, []), ["5m"])


def test_hourly_grid_forward_fills_and_time_weights_prices(spark):
    rows = [
        make_tick(10.0, at(days=-3)),
        make_tick(99.0, at(minutes=75)),
        make_tick(20.0, at(minutes=75)),
        make_tick(1.0, at(hours=3)),
    ]
    rows += [
        make_tick(2.0, at(minutes=150), "late"),
        make_tick(4.0, at(minutes=165), "late"),
    ]
    grid_df = rollups.hourly_price_grid(
        make_ticks_df(spark, rows), START, at(hours=3)
    ).orderBy("coin", "hour_start")
    assert [row[2:] for row in grid_df.collect()] == [
        (0, 10, 10),
        (2, 20, 17.5),
        (0, 20, 20),
        (2, 4, 3),
    ]


def test_downsampling_preserves_extremes_over_long_time_span(spark):
    rows = [
        *make_price_series([5, 6, 9, 9, 1, 1, 6, 5]),
        make_tick(7.0, datetime(9000, 1, 1, tzinfo=UTC)),
    ]
    downsampled = collect_records(
        rollups.chart_downsample(make_ticks_df(spark, rows)).drop("timestamp"), "seq"
    )
    assert [(row["seq"], row["bucket"]) for row in downsampled] == [
        (1, 0),
        (3, 0),
        (5, 0),
        (8, 0),
        (9, 499),
    ]


def test_feed_gap_must_exceed_one_hour(spark):
    timestamps = [
        START,
        at(hours=1),
        at(hours=2, microseconds=1),
        at(hours=2, microseconds=1),
    ]
    gaps = collect_records(
        quality.feed_gaps(
            make_ticks_df(spark, [make_tick(1.0, ts) for ts in timestamps]), at(hours=4)
        ),
        "gap_start",
    )
    assert [(row["gap_seconds"], row["still_open"]) for row in gaps] == [
        (3600.000001, False),
        (7199.999999, True),
    ]


def test_quality_counts_cover_only_valid_ticks(spark):
    rows = [
        make_tick(-1.0, at(days=5)),
        make_tick(1.0),
        make_tick(1.0, at(days=1)),
        make_tick(2.0, vol_24h=NAN),
        make_tick(NAN, vol_24h=None),
    ]
    rows += [
        make_tick(1.0, at(hours=1), None),
        make_tick(1.0, START, None),
        make_tick(1.0, START, None),
    ]
    report_df = quality.tick_quality_report(make_ticks_df(spark, rows))
    counts = {(row["date"].day, row["coin"]): row[2:] for row in report_df.collect()}
    assert counts[9, "alpha"] == (3, 1, 1, 1, 1)
    assert counts[9, None] == (3, 0, 0, 0, 0)


def test_lag_quantiles_include_negative_lags(spark):
    lags = [-0.5, *range(1, 98), 600, 600.5]
    messages = [
        message(make_tick(None, START - timedelta(seconds=lag)), START) for lag in lags
    ] + [message(make_tick(1.0, None))]
    (row,) = quality.ingest_lag_quantiles(
        parse_ticks(table(spark, "tick_messages", numbered(messages)))
    ).collect()
    assert row[2:] == approx((100, 1, 49, 94, 600))
