"""Market regime detection with a three-state hidden Markov model, fitted to hourly features by Baum-Welch.

All coins share one model. Features are standardized per coin, so regimes are relative to each coin's own
baseline. A coin's full history is one sequence, with one time step per calendar hour regardless of tick rate.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp
from tickloom.functions.times import hour_start
from tickloom.models.scored import NotConvergedError
from tickloom.models.sums import sum_batch_statistics
from tickloom.operators.rollups import hourly_bars, hourly_range_window
from tickloom.workspace import materialize

logger = logging.getLogger(__name__)

REGIMES = ("calm", "trending", "turbulent")
FEATURES = ("move_size", "trend_strength", "volume_shift", "sentiment_strength")

# Initial mean of each standardized feature, per regime.
_INITIAL_MEANS = ((-0.8, -0.4, -0.2, -0.3), (0.0, 1.0, 0.0, 0.5), (1.0, -0.4, 0.4, 0.0))

# Target size of a vectorized batch, in total hours across its padded sequences.
_HOURS_PER_BATCH = 200_000
_MIN_VARIANCE = 0.05
_MAX_DEVIATION = 4.0


@dataclass(frozen=True)
class RegimeModel:
    """A hidden Markov model with hourly transitions and an independent Gaussian emission per state and feature."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def starting(cls) -> RegimeModel:
        """Create the initial model, with one state per regime and high self-transition probabilities."""
        means = np.array(_INITIAL_MEANS)
        return cls(0.85 * np.eye(len(REGIMES)) + 0.05, means, np.ones_like(means))

    @property
    def names(self) -> np.ndarray:
        """The regime name of each state.

        The state with the highest trend strength is trending. Of the other two, the more volatile is turbulent.
        """
        trending = self.means[:, FEATURES.index("trend_strength")].argmax()
        calm, turbulent = (
            state
            for state in self.means[:, FEATURES.index("move_size")].argsort()
            if state != trending
        )
        return np.array(REGIMES)[np.argsort([calm, trending, turbulent])]

    def infer(self, observations: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return the state posteriors, transition posteriors and log-likelihood.

        ``observations`` has shape (sequence, hour, feature). NaN marks a missing value, which favours no state.
        """
        squared_z_scores = (
            observations[:, :, None, :] - self.means
        ) ** 2 / self.variances
        emissions = np.exp(
            -0.5
            * np.nansum(squared_z_scores + np.log(2 * np.pi * self.variances), axis=-1)
        )
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scales = np.empty((*emissions.shape[:2], 1))
        prior = np.full(len(REGIMES), 1 / len(REGIMES))
        for hour in range(emissions.shape[1]):
            joint = prior * emissions[:, hour]
            scales[:, hour] = joint.sum(axis=1, keepdims=True)
            forward[:, hour] = joint / scales[:, hour]
            prior = forward[:, hour] @ self.transitions
        emissions /= scales
        for hour in reversed(range(1, emissions.shape[1])):
            backward[:, hour - 1] = (
                emissions[:, hour] * backward[:, hour]
            ) @ self.transitions.T
        transition_probs = (
            forward[:, :-1, :, None]
            * self.transitions
            * (emissions * backward)[:, 1:, None, :]
        )
        return forward * backward, transition_probs, float(np.log(scales).sum())

    def statistics(self, sequences: pd.DataFrame) -> np.ndarray:
        """Run the E-step and return additive sufficient statistics in the layout :meth:`refit` expects."""
        return sum(
            self._statistics(observations, mask)
            for _, observations, mask in _iter_padded_batches(sequences)
        )

    def _statistics(self, observations: np.ndarray, mask: np.ndarray) -> np.ndarray:
        state_probs, transition_probs, log_likelihood = self.infer(observations)
        is_observed = ~np.isnan(observations)
        values = np.nan_to_num(observations)
        moments = [
            np.einsum("shk,shf->kf", state_probs, power)
            for power in (is_observed, values, values**2)
        ]
        transitions = transition_probs[mask[:, :-1] & mask[:, 1:]].sum(axis=0)
        return np.concatenate(
            [
                [log_likelihood, is_observed.any(axis=2).sum()],
                transitions.ravel(),
                np.ravel(moments),
            ]
        )

    def refit(self, statistics: np.ndarray) -> tuple[RegimeModel, float]:
        """Run the M-step and return the updated model and the current model's log-likelihood per observed hour.

        The current parameters act as a prior with the weight of one observation.
        """
        (log_likelihood, num_hours), transitions, moments = np.split(
            statistics, [2, 2 + self.transitions.size]
        )
        transitions = transitions.reshape(self.transitions.shape) + self.transitions
        weights, sums, sums_of_squares = moments.reshape(3, *self.means.shape)
        means = (sums + self.means) / (weights + 1)
        variances = (sums_of_squares + self.variances + self.means**2) / (
            weights + 1
        ) - means**2
        transitions /= transitions.sum(axis=1, keepdims=True)
        params = (transitions, means, np.maximum(variances, _MIN_VARIANCE))
        # Round away floating-point differences caused by task completion order.
        return (
            RegimeModel(*[np.round(values, 9) for values in params]),
            log_likelihood / num_hours,
        )


def market_regimes(
    ticks: DataFrame, max_passes: int = 500, tolerance: float = 2e-3
) -> DataFrame:
    """Infer the most likely ``regime`` and its ``probability`` for each coin and hour from valid ticks.

    Every hour from a coin's first tick to its last gets a regime, including data gaps. The fit converges when an
    iteration improves the log-likelihood per observed hour by less than ``tolerance``. Raises ``NotConvergedError``
    if it does not converge within ``max_passes`` iterations.
    """
    sequences = materialize(_build_feature_sequences(ticks))
    model, prev_log_likelihood = RegimeModel.starting(), -np.inf
    for _ in range(max_passes):
        statistics = sum_batch_statistics(sequences, model.statistics)
        if not statistics.size:
            break
        model, log_likelihood = model.refit(statistics)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    else:
        raise NotConvergedError(
            f"The regime model was still improving after {max_passes} passes."
        )
    logger.info(
        "Regimes %s have the feature means %s.",
        model.names,
        model.means.round(2).tolist(),
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, observations, mask in (
            padded
            for sequences in batches
            for padded in _iter_padded_batches(sequences)
        ):
            state_probs = model.infer(observations)[0][mask]
            sequence_indices, hour_offsets = np.nonzero(mask)
            yield pd.DataFrame(
                {
                    "coin": batch["coin"].to_numpy()[sequence_indices],
                    "hour": batch["first_hour"].to_numpy()[sequence_indices]
                    + hour_offsets,
                    "regime": model.names[state_probs.argmax(axis=1)],
                    "probability": state_probs.max(axis=1) / state_probs.sum(axis=1),
                }
            )

    decoded_df = sequences.mapInPandas(
        decode, "coin string, hour bigint, regime string, probability double"
    )
    return decoded_df.select(
        "coin", hour_start(F.col("hour")).alias("hour_start"), "regime", "probability"
    )


def _build_feature_sequences(ticks: DataFrame) -> DataFrame:
    """Build one row per coin with its ``first_hour``, the ``hours`` that have ticks and their feature ``values``."""
    coin_window = Window.partitionBy("coin")
    ordered_window = coin_window.orderBy("hour")
    window_6h = hourly_range_window(-5, 0)
    # Scale changes across gaps to one hour by the square root of elapsed time, as for a random walk.
    gap_scale = F.sqrt(F.col("hour") - F.lag("hour").over(ordered_window))
    log_changes = {
        f"{name}_step": (F.log(name) - F.log(F.lag(name).over(ordered_window)))
        / gap_scale
        for name in ("close", "volume")
    }
    log_return = F.col("close_step")
    raw_features = {
        "move_size": F.log(
            F.avg(F.abs(log_return)).over(hourly_range_window(-2, 0)) + 1e-5
        ),
        "trend_strength": F.try_divide(
            F.abs(F.sum(log_return).over(window_6h)),
            F.sqrt(F.sum(log_return * log_return).over(window_6h)),
        ),
        "volume_shift": F.log(F.abs("volume_step") + 1e-3),
        "sentiment_strength": F.abs("sentiment"),
    }
    standardized = [
        clamp(
            (F.col(name) - F.avg(name).over(coin_window))
            / (F.stddev_pop(name).over(coin_window) + 1e-6),
            _MAX_DEVIATION,
        )
        for name in FEATURES
    ]
    volume = F.avg(F.when(F.col("vol_24h") > 0, F.col("vol_24h")))
    return (
        hourly_bars(
            ticks, volume.alias("volume"), F.avg("sentiment").alias("sentiment")
        )
        .withColumns(log_changes)
        .withColumns(raw_features)
        .select(
            "coin",
            F.struct("hour", F.array(*standardized).alias("values")).alias("bar"),
        )
        .groupBy("coin")
        .agg(F.min("bar.hour").alias("first_hour"), F.collect_list("bar").alias("bars"))
        .select(
            "coin",
            "first_hour",
            F.col("bars.hour").alias("hours"),
            F.flatten("bars.values").alias("values"),
        )
    )


def _iter_padded_batches(
    sequences: pd.DataFrame,
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield batches of sequences of similar length.

    Each batch comes with a NaN-padded (sequence, hour, feature) array and a mask that is false for padding hours.
    """
    spans = sequences["hours"].map(np.max) - sequences["first_hour"] + 1
    remaining = sequences.assign(span=spans).sort_values("span", ascending=False)
    while len(remaining):
        max_span = remaining["span"].iloc[0]
        batch_size = max(1, _HOURS_PER_BATCH // max_span)
        batch = remaining.iloc[:batch_size]
        remaining = remaining.iloc[batch_size:]
        observations = np.full((len(batch), max_span, len(FEATURES)), np.nan)
        for row, first_hour, hours, values in zip(
            observations, batch["first_hour"], batch["hours"], batch["values"]
        ):
            row[hours - first_hour] = np.reshape(values, (len(hours), -1))
        yield batch, observations, np.arange(max_span) < batch["span"].to_numpy()[
            :, None
        ]
