"""Result and error types shared by the models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for held-out rows, with evaluation metrics computed on the labelled subset."""

    predictions: DataFrame
    quality: dict[str, float | None]


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
