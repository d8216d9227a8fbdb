"""Test chunked series, the as-of join and the first-passage search against plain Python references."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import column
from tests.rows import (
    INF,
    NAN,
    START,
    at,
    numbered,
    random_walk,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
)
from tickloom.operators.asof import asof_join
from tickloom.operators.first_passage import first_at_or_below, first_tick_at_or_below
from tickloom.operators.series import (
    CHUNK,
    MAX_CHUNK_ROWS_SETTING,
    SAMPLES_PER_CHUNK,
    Series,
)
from tickloom.operators.smoothing import Ema, Macd
from tickloom.session import override_settings


def chunk_sizes(series: Series) -> list[int]:
    return column(
        series.rows.groupBy(*series.chunk_key).count(), "count", series.chunk_key
    )


def test_short_series_are_not_chunked(spark):
    assert not Series.of(make_ticks_df(spark, random_walk(500))).is_cut
    assert not Series.of(make_ticks_df(spark, [])).is_cut


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    is_hot_key = F.col("id") % 3 == 0
    skewed_df = spark.range(900_000).select(
        F.col("id").alias("seq"),
        F.when(is_hot_key, "hot")
        .otherwise((F.col("id") % 100).cast("string"))
        .alias("coin"),
        F.timestamp_seconds(F.when(is_hot_key, 0).otherwise(F.col("id"))).alias(
            "timestamp"
        ),
    )
    sizes = chunk_sizes(Series.of(skewed_df))
    assert sum(sizes) == 900_000
    assert max(sizes) < 900_000 / 7


@pytest.mark.parametrize("limit", [128, 1000, 5000])
def test_no_chunk_exceeds_row_limit(spark, limit):
    df = spark.range(60_000).selectExpr(
        "id AS seq", "string(floor(log2(id + 1))) AS coin"
    )
    with override_settings(spark, {MAX_CHUNK_ROWS_SETTING: str(limit)}):
        assert max(chunk_sizes(Series.of(df, order=["seq"]))) <= limit


def test_unsatisfiable_chunk_limit_logs_or_raises(
    spark, tiny_chunks, monkeypatch, caplog
):
    ticks_df = make_ticks_df(spark, random_walk(500))
    Series.of(ticks_df)
    assert "up to 127 rows" in caplog.text
    monkeypatch.setattr("tickloom.operators.series.MAX_CUTS", 3)
    with pytest.raises(ValueError, match=MAX_CHUNK_ROWS_SETTING):
        Series.of(ticks_df)


def test_chunks_follow_sort_order_regardless_of_partitioning(spark, tiny_chunks):
    ticks_df = make_ticks_df(spark, random_walk(1000))
    series = Series.of(ticks_df)
    chunk_ids = column(series.rows, CHUNK)
    assert chunk_ids == sorted(chunk_ids) and chunk_ids[-1] > 10
    assert min(chunk_sizes(series)) >= SAMPLES_PER_CHUNK
    assert column(Series.of(ticks_df.repartition(5)).rows, CHUNK) == chunk_ids


@pytest.mark.parametrize("reach", [1, 63, 64, 150])
def test_trailing_windows_span_chunk_boundaries(spark, tiny_chunks, reach):
    def add_rolling_sum(df, window):
        return df.withColumn("total", F.sum("seq").over(window.rowsBetween(-reach, 0)))

    result_df = (
        Series.of(make_ticks_df(spark, random_walk(500)))
        .trailing(reach, add_rolling_sum)
        .result()
    )
    assert column(result_df, "total") == [
        sum(range(max(1, seq - reach), seq + 1)) for seq in range(1, 501)
    ]


@pytest.mark.parametrize("coin", ["alpha", None])
def test_running_aggregates_in_both_directions(spark, any_chunks, coin):
    rows = random_walk(400, coin)
    prices = [row["price"] for row in rows]
    result_df = (
        Series.of(make_ticks_df(spark, rows))
        .running({"peak": (F.max, F.col("price"))})
        .running(
            {"later_low": (F.min, F.col("price"))},
            include_current=False,
            backwards=True,
        )
        .numbered()
        .sized("size")
        .result()
    )
    actual = pd.DataFrame(collect_records(result_df, "seq"))
    assert actual["peak"].tolist() == list(accumulate(prices, max))
    assert actual["later_low"].tolist()[:-1] == [
        min(prices[index + 1 :]) for index in range(399)
    ]
    assert actual["position"].tolist() == list(range(1, 401))
    assert set(actual["size"]) == {400}


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_linear_scan(spark, any_chunks, forward):
    ticks = numbered(random_walk(400) + random_walk(3, "beta"))
    rng = random.Random(2)
    timestamps = [row["timestamp"] for row in ticks[::7]] + [
        at(seconds=rng.randint(-99, 250_000)) for _ in range(90)
    ]
    left_rows = numbered(
        {"coin": rng.choice(["alpha", "alpha", "beta", "gamma", None]), "at": ts}
        for ts in [*timestamps, None]
    )

    def find_expected_seq(row):
        if row["at"] is None:
            return None
        coin_ticks = [tick for tick in ticks if tick["coin"] == row["coin"]]
        if forward:
            return min(
                (tick["seq"] for tick in coin_ticks if tick["timestamp"] >= row["at"]),
                default=None,
            )
        return max(
            (tick["seq"] for tick in coin_ticks if tick["timestamp"] <= row["at"]),
            default=None,
        )

    left_df = table(spark, "seq bigint, coin string, at timestamp", left_rows)
    joined_df = asof_join(
        left_df,
        make_ticks_df(spark, ticks),
        key="coin",
        at="at",
        order=["timestamp", "seq"],
        name="tick",
        forward=forward,
    )
    assert column(joined_df.withColumn("found", F.col("tick.seq")), "found") == [
        find_expected_seq(row) for row in left_rows
    ]


def test_first_passage_matches_linear_scan(spark, any_chunks):
    ticks = random_walk(900) + [make_tick(1.0, at(days=30))] + random_walk(5, "beta")
    rng = random.Random(3)
    levels = (
        [rng.uniform(40, 110) for _ in range(300)]
        + [2.0] * 200
        + [None, NAN, INF, -1.0, 0.5, 100.0]
    )
    coins = ["alpha"] * 8 + ["beta", "gamma", None]
    left_rows = numbered(
        {
            "coin": rng.choice(coins),
            "timestamp": rng.choice(ticks)["timestamp"],
            "level": level,
        }
        for level in levels
    )

    def find_first_touch(row):
        later_ticks = (
            tick
            for tick in ticks
            if tick["coin"] == row["coin"] and tick["timestamp"] > row["timestamp"]
        )
        level = row["level"] if row["level"] not in (None, INF) else NAN
        return next(
            (
                (tick["timestamp"], tick["price"])
                for tick in later_ticks
                if tick["price"] <= level
            ),
            (None, None),
        )

    left_df = table(
        spark, "seq bigint, coin string, timestamp timestamp, level double", left_rows
    )
    actual = collect_records(
        first_tick_at_or_below(left_df, make_ticks_df(spark, ticks), "level"), "seq"
    )
    assert [(row["touched_at"], row["touch_price"]) for row in actual] == [
        find_first_touch(row) for row in left_rows
    ]


@given(values=st.lists(st.integers(0, 20), max_size=70), limit=st.integers(-1, 5))
def test_first_at_or_below_from_every_start_index(values, limit):
    starts = np.arange(len(values) + 1)
    actual = first_at_or_below(
        np.array(values, dtype=float), starts, np.full(len(starts), limit)
    )
    hits = [index for index, value in enumerate(values) if value <= limit] + [
        len(values)
    ]
    assert actual.tolist() == [
        next(hit for hit in hits if hit >= start) for start in starts
    ]


def test_first_passage_is_null_without_ticks(spark, any_chunks):
    left_rows = numbered(
        {"coin": "alpha", "timestamp": START, "level": 5.0} for _ in range(200)
    )
    left_df = table(
        spark, "seq bigint, coin string, timestamp timestamp, level double", left_rows
    )
    assert (
        column(
            first_tick_at_or_below(left_df, make_ticks_df(spark, []), "level"),
            "touched_at",
        )
        == [None] * 200
    )


@given(
    values=st.lists(st.floats(1e-3, 1e3), min_size=2, max_size=80),
    span=st.integers(1, 40),
    adjust=st.booleans(),
    data=st.data(),
)
def test_ema_resumes_from_any_split_point(values, span, adjust, data):
    split_index = data.draw(st.integers(1, len(values) - 1))
    values = np.array(values)
    ema = Ema(span, adjust)
    head, state = ema.run(values[:split_index], 0, values[0], values[0])
    tail, _ = ema.run(values[split_index:], split_index, values[0], state)
    assert [*head, *tail] == pytest.approx(
        pd.Series(values).ewm(span=span, adjust=adjust).mean().tolist(), rel=1e-9
    )


@pytest.mark.parametrize("adjust", [False, True])
def test_macd_of_constant_series_is_exactly_zero(adjust):
    macd = Macd(adjust=adjust)
    outputs, _ = macd.run(np.full(50, 0.1), 0, macd.start(0.1))
    assert not np.any(outputs)
