"""Multivariate anomaly detection on tick price, volume, market cap and sentiment."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp
from tickloom.functions.times import seconds_between
from tickloom.operators.series import Series
from tickloom.schemas import PRICE_POINT_COLUMNS
from tickloom.workspace import broadcast_if_small, materialize

MEASURES = ("price", "vol_24h", "market_cap", "sentiment")

_JUMPS = tuple(f"{measure}_jump" for measure in MEASURES)
_BASELINE_TICKS = 3

# Mahalanobis distance that covers 99.9% of a four-dimensional Gaussian.
_MAX_INLIER_DISTANCE = 4.3

# Eigenvalue floor. Without it, perfectly correlated measures give a singular covariance and infinite scores.
_MIN_VARIANCE = 0.01

# Lower bounds on a coin's jump scale: a fraction of the market-wide scale, and the size of rounding noise.
_MARKET_SCALE_FRACTION = 0.25
_MIN_JUMP = 1e-9


def detect_tick_anomalies(
    ticks: DataFrame, threshold: float = 10.0, passes: int = 2
) -> DataFrame:
    """Compute each usable tick's ``anomaly_score`` and most anomalous measure, flagging scores above ``threshold``.

    Each measure's jump from the preceding ticks is normalized by the coin's typical jump size. A Gaussian is
    fitted to these vectors ``passes`` times, each time excluding the outliers of the previous fit. The score
    is the Mahalanobis distance, so a price move without a matching market cap move is detected even when
    neither value is an outlier on its own.
    """
    jumps = materialize(
        Series.of(ticks)
        .trailing(_BASELINE_TICKS, _add_jumps)
        .result()
        .select(*PRICE_POINT_COLUMNS, *_JUMPS)
    )
    scaled = _scale_by_coin(jumps)
    scored = _add_anomaly_scores(scaled, np.zeros(len(_JUMPS)), np.eye(len(_JUMPS)))
    for _ in range(passes):
        scored = _add_anomaly_scores(
            scaled,
            *_fit_gaussian(
                scored.where(F.col("anomaly_score") <= _MAX_INLIER_DISTANCE)
            ),
        )
    magnitudes = [
        F.struct(F.abs(jump).alias("size"), F.lit(name).alias("name"))
        for name, jump in zip(MEASURES, _JUMPS)
    ]
    max_jump = F.greatest(*magnitudes)
    return scored.select(
        *PRICE_POINT_COLUMNS,
        "anomaly_score",
        (F.col("anomaly_score") > threshold).alias("is_anomaly"),
        F.when(max_jump["size"] > 0, max_jump["name"]).alias("oddest_measure"),
    )


def _add_jumps(ticks: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each measure's deviation from its median over the previous three ticks, a baseline robust to spikes."""
    # Drift scales with the square root of time; the constant accounts for noise between simultaneous quotes.
    drift = F.sqrt(
        seconds_between(F.lag("timestamp", 2).over(window), "timestamp") + 60
    )
    jump_exprs = {}
    for measure, jump in zip(MEASURES, _JUMPS):
        # Treat a default-filled 0 as missing: its logarithm is undefined and it is not a real sentiment score.
        value = (
            F.nullif(clamp(measure, 1.0), F.lit(0.0))
            if measure == "sentiment"
            else F.log(measure)
        )
        lag1, lag2, lag3 = (
            F.lag(value, offset).over(window)
            for offset in range(1, _BASELINE_TICKS + 1)
        )
        median = F.greatest(F.least(lag1, lag2), F.least(F.greatest(lag1, lag2), lag3))
        jump_exprs[jump] = (
            value - median if measure == "sentiment" else (value - median) / drift
        )
    return ticks.withColumns(jump_exprs)


def _scale_by_coin(jumps: DataFrame) -> DataFrame:
    """Normalize jumps by the 68th percentile of the coin's absolute jumps, including zeros.

    That percentile is near zero for a coin that rarely moves, so it is floored at a fraction of the market-wide one.
    """
    # Binning on a log scale keeps the exact percentile cheap to compute and deterministic.
    percentiles = {
        jump: F.exp(F.percentile(F.round(F.log(F.abs(jump) + _MIN_JUMP), 1), 0.68))
        for jump in _JUMPS
    }
    floors = [
        _MARKET_SCALE_FRACTION * (scale or 0.0)
        for scale in jumps.agg(*percentiles.values()).first()
    ]
    scales = [
        F.greatest(percentiles[jump], F.lit(floor)).alias(f"usual_{jump}")
        for jump, floor in zip(_JUMPS, floors)
    ]
    normalized = {jump: F.try_divide(jump, f"usual_{jump}") for jump in _JUMPS}
    return jumps.join(
        broadcast_if_small(jumps.groupBy("coin").agg(*scales)), "coin"
    ).withColumns(normalized)


def _fit_gaussian(inliers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean vector and covariance matrix of the jumps from pairwise-complete observations."""
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(_JUMPS, 2)
    ]
    moments = np.nan_to_num(
        np.array(inliers.agg(*map(F.avg, _JUMPS), *covariances).first(), dtype=float)
    ).round(6)
    upper_triangle = np.zeros((len(_JUMPS), len(_JUMPS)))
    upper_triangle[np.triu_indices(len(_JUMPS))] = moments[len(_JUMPS) :]
    eigenvalues, eigenvectors = np.linalg.eigh(upper_triangle, UPLO="U")
    return (
        moments[: len(_JUMPS)],
        (eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T,
    )


def _add_anomaly_scores(
    jumps: DataFrame, mean: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Add the Mahalanobis distance, computed from Cholesky-whitened residuals. A null measure contributes 0."""
    residuals = []
    for jump, jump_mean, weights in zip(
        _JUMPS, mean.tolist(), np.linalg.cholesky(covariance).tolist()
    ):
        expected = sum(
            (weight * previous for weight, previous in zip(weights, residuals)),
            F.lit(jump_mean),
        )
        residual = (F.col(jump) - expected) / weights[len(residuals)]
        jumps = jumps.withColumn(f"{jump}_surprise", F.coalesce(residual, F.lit(0.0)))
        residuals.append(F.col(f"{jump}_surprise"))
    return jumps.withColumn(
        "anomaly_score", F.sqrt(sum(residual * residual for residual in residuals))
    )
