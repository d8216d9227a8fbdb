"""Test co-movement against brute-force references, and the trained models on held-out or synthetic data."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_table, column
from tests.rows import (
    START,
    at,
    make_price_series,
    random_walk,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.times import HOUR
from tickloom.models import (
    factor,
    forecasts,
    post_labels,
    regimes,
    segments,
    tick_anomalies,
)
from tickloom.models.scored import NotConvergedError
from tickloom.operators import comovement
from tickloom.operators.graph import connected_components
from tickloom.plans.inputs import (
    LAST_TWO_DAYS_START,
    LAST_WEEK_START,
    read_archived_ticks,
)
from tickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def market():
    """Return hourly closes with gaps: coins driven by a common factor, plus some with (near-)zero return variance."""
    rng = np.random.default_rng(1)
    common_factor = rng.normal(0, 0.01, 120)
    returns = {
        f"coin{n:02d}": (n % 5 - 1) * common_factor + rng.normal(0, 0.01, 120)
        for n in range(12)
    }
    returns |= {
        "flat": np.zeros(120),
        "steady": rng.normal(0.01, 1e-8, 120),
        "é": common_factor,
    }
    closes = (1 + pd.DataFrame(returns)).cumprod()
    return closes.mask(rng.random(closes.shape) < 0.15)


def closes_to_ticks(spark, closes):
    return make_ticks_df(
        spark,
        [
            make_tick(price, at(hours=hour), coin)
            for (hour, coin), price in closes.stack().items()
        ],
    )


def compute_returns(closes):
    return closes.diff() / closes.shift()


@pytest.mark.parametrize("coins_per_block", [4, 128])
def test_correlations_use_pairwise_complete_hours(spark, market, coins_per_block):
    returns, expected = compute_returns(market), []
    for a, b in combinations(sorted(returns), 2):
        paired_returns = returns[[a, b]].dropna()
        correlation = (
            None
            if "flat" in (a, b)
            else approx(
                np.corrcoef(paired_returns[a], paired_returns[b])[0, 1], abs=1e-9
            )
        )
        expected.append((a, b, len(paired_returns), correlation))
    result_df = comovement.return_correlations(
        closes_to_ticks(spark, market), coins_per_block=coins_per_block
    )
    assert sorted(result_df.collect()) == expected


def test_connected_components_handles_long_paths(spark):
    path = random.Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(path, path[1:]),
        (1, 2),
        (2, 1),
        (3, 3),
        *[(9, leaf) for leaf in range(5, 9)],
    ]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert components == {
        **dict.fromkeys(path, 100),
        1: 1,
        2: 1,
        **dict.fromkeys(range(5, 10), 5),
    }
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


def test_market_factor_matches_leading_eigenvector(spark, market):
    returns = compute_returns(market).drop(columns="flat")
    centred = (returns - returns.mean()).fillna(0)
    normalized = centred / np.linalg.norm(centred, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(normalized.T @ normalized)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    result = collect_records(factor.market_factor(closes_to_ticks(spark, market)))
    assert {row["coin"]: row["loading"] for row in result} == approx(
        dict(zip(normalized, loadings)), abs=1e-5
    )
    assert result[0]["explained_share"] == approx(eigenvalues[-1] / len(loadings))


def test_each_coin_is_assigned_to_nearest_centroid(spark, data_root):
    archive_df = read_archived_ticks(spark, f"{data_root}/sf0.01")
    result_df = segments.coin_segments(archive_df)
    coins = pd.DataFrame(collect_records(result_df))
    features = coins[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(coins["segment"]).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == coins["segment"]).all()
    assert distances.min(axis=1).sum() <= 0.75 * (scaled_features**2).to_numpy().sum()
    assert_same_table(segments.coin_segments(archive_df.repartition(3)), result_df)


@pytest.mark.parametrize(
    ("model", "measure", "least"),
    [
        (forecasts.price_direction, "area_under_roc", 0.6),
        (forecasts.volatility_forecast, "rank_correlation", 0.4),
    ],
)
def test_forecasts_meet_holdout_threshold_without_lookahead(
    spark, data_root, model, measure, least
):
    archive_df = read_archived_ticks(spark, f"{data_root}/sf0.01")
    scored = model(archive_df, LAST_WEEK_START)
    labelled = pd.DataFrame(collect_records(scored.predictions)).dropna()
    ranks = labelled.iloc[:, 2].rank()
    outcome = labelled.iloc[:, 3].astype(float)
    if measure == "area_under_roc":
        metric_value = (ranks[outcome == 1].mean() - (outcome.sum() + 1) / 2) / (
            outcome == 0
        ).sum()
    else:
        metric_value = ranks.corr(outcome.rank())
    assert scored.quality == {
        "rows": len(labelled),
        measure: approx(metric_value, abs=0.005),
    }
    assert metric_value >= least

    truncated_predictions_df = model(
        archive_df.where(F.col("timestamp") < LAST_TWO_DAYS_START), LAST_WEEK_START
    ).predictions
    expected_df = scored.predictions.where(F.col("hour_start") < LAST_TWO_DAYS_START)
    assert_same_table(
        truncated_predictions_df.select(*truncated_predictions_df.columns[:3]),
        expected_df.select(*truncated_predictions_df.columns[:3]),
    )


def test_forecasts_fall_back_to_defaults_without_training_data(spark):
    ticks_df = make_ticks_df(spark, make_price_series([1, 2, 3], step=HOUR))
    direction_df = forecasts.price_direction(ticks_df, START).predictions
    assert [row[2:] for row in direction_df.orderBy("hour_start").collect()] == [
        (0.5, True),
        (0.5, True),
        (0.5, None),
    ]
    assert column(
        forecasts.volatility_forecast(ticks_df, START).predictions,
        "forecast",
        "hour_start",
    ) == [0, 0, 0]


def test_post_classifier_beats_majority_class_baseline(spark, data_root):
    posts_df = read_table(spark, f"{data_root}/sf0.1", "posts")
    scored = post_labels.fit_predict_post_labels(posts_df, LAST_TWO_DAYS_START)
    predictions = pd.DataFrame(collect_records(scored.predictions))
    labelled = predictions.dropna()
    assert predictions["confidence"].between(1 / 3, 1).all()
    assert scored.quality["accuracy"] == approx(
        (labelled["hand_label"] == labelled["predicted_label"]).mean()
    )
    assert (
        scored.quality["accuracy"]
        >= labelled["hand_label"].value_counts(normalize=True).max() + 0.1
    )


def test_post_classifier_handles_few_or_no_training_posts(spark):
    # These posts are synthetic test data.
    posts = [
        ("up", "Positive", at(days=-1)),
        ("down", "Negative", at(days=-1)),
        ("up", "positive", at(days=-1)),
    ]
    posts += [("UP", "Negative", None), ("Down", None, START), (None, None, START)]
    rows = [
        dict(zip(("text", "hand_label", "created"), post), post_id=index)
        for index, post in enumerate(posts)
    ]
    predictions_df = post_labels.fit_predict_post_labels(
        table(spark, "posts", rows), START
    ).predictions
    assert column(predictions_df, "predicted_label", "post_id")[:3] == [
        "Positive",
        "Positive",
        "Negative",
    ]
    fallback_df = post_labels.fit_predict_post_labels(
        table(spark, "posts", rows[2:]), START
    ).predictions
    assert set(fallback_df.select("predicted_label", "confidence").collect()) == {
        ("Neutral", 1 / 3)
    }


def test_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(3)
    rows = []
    true_regimes = {}
    regime_params = {
        "calm": (0.0, 0.001, 0.01),
        "trending": (0.005, 0.002, 0.03),
        "turbulent": (0.0, 0.03, 0.2),
    }
    for coin in "abcd":
        price = volume = 100.0
        for hour, regime in enumerate(
            np.repeat(rng.permutation(list(regime_params) * 3), 60)
        ):
            drift, price_volatility, volume_volatility = regime_params[regime]
            price = price * np.exp(rng.normal(drift, price_volatility))
            volume = volume * np.exp(rng.normal(0, volume_volatility))
            true_regimes[coin, at(hours=hour)] = regime
            if hour % 50 != 25:
                sentiment = rng.normal(100 * drift, 0.1)
                rows.append(
                    make_tick(
                        price, at(hours=hour), coin, vol_24h=volume, sentiment=sentiment
                    )
                )
    assignments = collect_records(regimes.market_regimes(make_ticks_df(spark, rows)))
    predicted_regimes = {
        (row["coin"], row["hour_start"].timestamp()): row["regime"]
        for row in assignments
    }
    assert len(predicted_regimes) == len(true_regimes)
    assert (
        np.mean(
            [
                predicted_regimes[coin, hour.timestamp()] == regime
                for (coin, hour), regime in true_regimes.items()
            ]
        )
        > 0.9
    )


def test_assigns_regime_to_every_hour_of_long_outage(spark):
    rows = random_walk(50, gaps=[3600]) + [
        make_tick(90.0, at(hours=50 + 21 * 24)),
        make_tick(1.0, at(hours=7), "single"),
    ]
    assignments = collect_records(
        regimes.market_regimes(make_ticks_df(spark, rows)), "coin", "hour_start"
    )
    assert [row["hour_start"] for row in assignments] == [
        at(hours=hour) for hour in [*range(1, 51 + 21 * 24), 7]
    ]


@pytest.mark.parametrize("fit", [regimes.market_regimes, segments.coin_segments])
def test_fit_raises_when_not_converged(spark, data_root, fit):
    with pytest.raises(NotConvergedError):
        fit(read_archived_ticks(spark, f"{data_root}/sf0.001"), max_passes=1)


@pytest.mark.parametrize("others", [0, 600])
def test_flags_spike_in_constant_price_series(spark, others):
    rows = make_price_series([1.0] * 50 + [50.0] + [1.0] * 50, "flat") + random_walk(
        others, gaps=[60]
    )
    anomalies_df = tick_anomalies.detect_tick_anomalies(
        make_ticks_df(spark, rows)
    ).where("is_anomaly AND coin = 'flat'")
    assert column(anomalies_df, "price") == [50]


def test_injected_anomalies_score_highest(spark, any_chunks):
    rng = np.random.default_rng(4)
    prices, volumes = np.exp(rng.normal(0, 0.01, (2, 600)).cumsum(axis=1))
    rows = [
        {
            **row,
            "market_cap": 1e6 * row["price"],
            "vol_24h": volume,
            "sentiment": rng.normal(0.3, 0.02),
        }
        for row, volume in zip(make_price_series(prices), volumes)
    ]
    rows[100]["price"] *= 1.03
    rows[200]["vol_24h"] *= 3
    rows[300]["sentiment"] = -0.9
    rows[400].update(market_cap=0.0, vol_24h=0.0, sentiment=0.0)
    anomalies = collect_records(
        tick_anomalies.detect_tick_anomalies(make_ticks_df(spark, rows)).where(
            "is_anomaly"
        ),
        "seq",
    )
    assert [row["seq"] for row in anomalies] == [101, 201, 301]
    assert [row["oddest_measure"] for row in anomalies[1:]] == ["vol_24h", "sentiment"]


@pytest.mark.parametrize(
    "rows",
    [[], make_price_series([5]), make_price_series([5] * 9, step=HOUR)],
    ids=["empty", "single", "flat"],
)
def test_models_handle_insufficient_training_data(spark, rows):
    ticks_df = make_ticks_df(spark, rows)
    assert factor.market_factor(ticks_df).isEmpty()
    assert comovement.return_correlations(ticks_df).isEmpty()
    assert (
        comovement.correlated_coin_groups(ticks_df).collect()
        == [("alpha", "alpha", 1, 0)][: len(rows)]
    )
    assert segments.coin_segments(ticks_df).count() == (len(rows) > 1)
    assert regimes.market_regimes(ticks_df).count() == len(rows)
    assert column(tick_anomalies.detect_tick_anomalies(ticks_df), "anomaly_score") == [
        0
    ] * len(rows)
