"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 3000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
# Strength of the weight prior in equivalent training rows, so small samples are regularized more than large ones.
_PRIOR_ROWS = 10.0
_TEMPERATURES = np.geomspace(0.1, 10, 401)


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and a single logit divided by ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Minimize L2-regularized log loss with Adam for a fixed number of steps, decaying the learning rate to 0.

        With fewer than two classes, return a constant model that predicts the Laplace-smoothed positive rate.
        """
        num_features = features.shape[1]
        rng = np.random.default_rng(seed)
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        hidden_weights = rng.normal(
            0, num_features**-0.5, (num_features, _HIDDEN_UNITS)
        )
        weights = (
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            log_odds,
        )
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        network = cls(
            features.mean(axis=0, dtype=float),
            features.std(axis=0, dtype=float) + 1e-3,
            weights,
        )
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = network.gradients(
                features[batch_indices],
                labels[batch_indices],
                _PRIOR_ROWS / len(labels),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy of this network with the temperature that minimizes log loss on the given held-out data.

        Uses Platt's label smoothing to avoid overconfidence on a small, perfectly classified sample. The temperature
        is unchanged unless both classes are present.
        """
        num_pos = labels.sum()
        num_neg = len(labels) - labels.sum()
        if not num_pos or not num_neg:
            return self
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        logits = self._layers(features)[2]
        losses = [
            np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self._layers(features)[2] / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Compute gradients of the mean log loss plus the L2 term ``penalty * sum(w**2) / 2``, which excludes biases."""
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._layers(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + penalty * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + penalty * output_weights,
            errors.sum(keepdims=True),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
