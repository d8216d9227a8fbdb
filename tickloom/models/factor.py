"""The market factor: the first principal component of all coins' hourly returns.

Computed by block power iteration. The coin-by-coin matrix is never materialized: coins stay distributed across
tasks, and only a few vectors with one entry per hour of history are exchanged.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.sums import sum_batch_statistics
from tickloom.operators.comovement import return_series
from tickloom.workspace import materialize

_BLOCK_WIDTH = 48


def market_factor(
    ticks: DataFrame, tolerance: float = 1e-5, seed: int = 7
) -> DataFrame:
    """Compute each coin's market factor ``loading`` and the explained variance ratio (``explained_share``).

    Only coins with at least three returns and nonzero variance are included. The loadings have unit norm and a
    non-negative sum.
    """
    returns_df = return_series(ticks)
    returns_df = materialize(
        returns_df.where(
            (F.size("returns") >= 3) & (F.array_min("returns") < F.array_max("returns"))
        )
    )
    num_coins = returns_df.count()
    if not num_coins:
        return returns_df.select(
            "coin", F.lit(0.0).alias("loading"), F.lit(0.0).alias("explained_share")
        )
    all_hours = np.sort(
        returns_df.select(F.explode("hours")).distinct().toArrow().column(0).to_numpy()
    )
    eigenvalue, factor = _find_leading_eigenpair(returns_df, all_hours, tolerance, seed)

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = [
                returns @ factor[indices] / np.sqrt(eigenvalue)
                for indices, returns in _normalize_returns(batch, all_hours)
            ]
            yield pd.DataFrame(
                {
                    "coin": batch["coin"],
                    "loading": loadings,
                    "explained_share": eigenvalue / num_coins,
                }
            )

    return returns_df.mapInPandas(
        compute_loadings, "coin string, loading double, explained_share double"
    )


def _normalize_returns(
    batch: pd.DataFrame, all_hours: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each coin's indices into ``all_hours`` and its returns, centred and scaled to unit norm."""
    for hours, returns in zip(batch["hours"], batch["returns"]):
        centred = returns - returns.mean()
        yield np.searchsorted(all_hours, hours), centred / np.linalg.norm(centred)


def _multiply_gram_matrix(
    returns_df: DataFrame, all_hours: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hour-by-hour Gram matrix multiplied by ``basis``, and the sum of the normalized return vectors."""

    def compute_partial_product(batch: pd.DataFrame) -> np.ndarray:
        total = np.zeros((len(all_hours), basis.shape[1] + 1))
        for indices, returns in _normalize_returns(batch, all_hours):
            total[indices] += np.outer(
                returns, np.append(returns @ basis[indices], 1.0)
            )
        return total

    total = sum_batch_statistics(returns_df, compute_partial_product).reshape(
        len(all_hours), -1
    )
    return total[:, :-1], total[:, -1]


def _find_leading_eigenpair(
    returns_df: DataFrame, all_hours: np.ndarray, tolerance: float, seed: int
) -> tuple[float, np.ndarray]:
    product = np.random.default_rng(seed).normal(
        size=(len(all_hours), min(_BLOCK_WIDTH, len(all_hours)))
    )
    while True:
        basis = np.linalg.qr(product).Q
        product, returns_sum = _multiply_gram_matrix(returns_df, all_hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        factor = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * factor)
            <= tolerance * eigenvalue
        ):
            return eigenvalue, factor if returns_sum @ factor >= 0 else -factor
