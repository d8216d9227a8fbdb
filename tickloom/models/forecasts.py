"""Next-hour forecasts for each coin, based on valid ticks.

Both models train on hours whose features and labels precede ``split``, and score the hours from
``split`` onward. To avoid look-ahead bias, an hour's features use no ticks timestamped after that hour.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp, relative_change, has_variation
from tickloom.functions.times import to_epoch_hour, hour_start, timestamp_or_now
from tickloom.models.scored import PredictionResult
from tickloom.operators.rollups import (
    hourly_bars,
    value_at_hour_offset,
    hourly_range_window,
)
from tickloom.workspace import materialize

logger = logging.getLogger(__name__)

# Larger hourly price moves are mostly bad ticks, so they are clipped to this limit when used as features.
_MAX_MOVE = 0.02

# Avoids log(0) when the price is unchanged.
_MIN_MOVE = 1e-5

_REGULARIZATION = 1e-3


def price_direction(ticks: DataFrame, split: datetime) -> PredictionResult:
    """Predict ``p_up``, the probability that the next hour closes higher, using logistic regression.

    The evaluation metric is the area under the ROC curve.
    """
    sentiment = clamp("sentiment", 1.0)
    features = {
        "mood": sentiment,
        "mood_6h": F.avg(sentiment).over(hourly_range_window(-5, 0)),
        "late_move": clamp(relative_change("close", "mean_price"), _MAX_MOVE)
        / _MAX_MOVE,
        "stillness": F.avg((F.col("hourly_return") == 0).cast("double")).over(
            hourly_range_window(-23, 0)
        ),
    }
    went_up = value_at_hour_offset("close", 1) > F.col("close")
    bars_df = hourly_bars(
        ticks, F.avg("sentiment").alias("sentiment"), F.avg("price").alias("mean_price")
    )
    train_df, test_df = _train_test_split(
        bars_df, features, went_up.cast("double"), split
    )

    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=_REGULARIZATION), train_df, features
    )
    p_up = 1 / (1 + F.exp(-log_odds))
    scored_df = test_df.withColumn("p_up", F.coalesce(p_up, F.lit(0.5)))

    labelled_df = scored_df.where(F.col("label").isNotNull())
    num_rows = labelled_df.count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_up").evaluate(labelled_df)
        if num_rows
        else None
    )
    logger.info(
        "Price direction: area under ROC %s on %d held-out hours.", auc, num_rows
    )
    predictions_df = scored_df.select(
        "coin", "hour_start", "p_up", F.col("label").cast("boolean").alias("went_up")
    )
    return PredictionResult(predictions_df, {"rows": num_rows, "area_under_roc": auc})


def volatility_forecast(ticks: DataFrame, split: datetime) -> PredictionResult:
    """Predict ``forecast``, the typical magnitude of the next hour's return.

    Log absolute returns are regressed on their rolling means over the last hour, six hours and week, as in the
    heterogeneous autoregressive model (Corsi, 2009). The evaluation metric is Spearman correlation with ``actual``.
    """
    log_abs_return = F.log(clamp(F.abs("hourly_return"), 1.0) + _MIN_MOVE)
    means = {
        f"mean_{hours}h": F.avg(log_abs_return).over(hourly_range_window(1 - hours, 0))
        for hours in (1, 6, 168)
    }
    # If a window contains no returns, fall back to the mean of the next longer window.
    features = {
        f"known_{name}": F.coalesce(*list(means)[index:])
        for index, name in enumerate(means)
    }
    features["no_history"] = F.coalesce(*means).isNull().cast("double")
    bars_df = hourly_bars(ticks).withColumns(
        {**means, "actual": F.abs(value_at_hour_offset("hourly_return", 1))}
    )
    train_df, test_df = _train_test_split(
        bars_df, features, F.log(clamp("actual", 1.0) + _MIN_MOVE), split
    )

    log_forecast = _fit_linear_predictor(
        LinearRegression(regParam=_REGULARIZATION, solver="normal"), train_df, features
    )
    forecast = F.greatest(F.exp(log_forecast) - _MIN_MOVE, F.lit(0.0))
    predictions_df = test_df.select(
        "coin", "hour_start", forecast.alias("forecast"), "actual"
    )

    labelled_df = predictions_df.where(F.col("actual").isNotNull())
    num_rows = labelled_df.count()
    pairs_df = labelled_df.select(
        array_to_vector(F.array("forecast", "actual")).alias("pair")
    )
    rank_correlation = (
        float(Correlation.corr(pairs_df, "pair", "spearman").first()[0][0, 1])
        if num_rows > 1
        else None
    )
    logger.info(
        "Volatility forecast: rank correlation %s on %d held-out hours.",
        rank_correlation,
        num_rows,
    )
    return PredictionResult(
        predictions_df, {"rows": num_rows, "rank_correlation": rank_correlation}
    )


def _train_test_split(
    bars_df: DataFrame, features: Mapping[str, Column], label: Column, split: datetime
) -> tuple[DataFrame, DataFrame]:
    columns = {**features, "label": label, "hour_start": hour_start(F.col("hour"))}
    examples_df = materialize(bars_df.withColumns(columns).fillna(0.0, list(features)))
    # The label comes from the next hour, so that hour must also end by the split to avoid leakage.
    is_training = (F.col("hour") + 1 < to_epoch_hour(timestamp_or_now(split))) & F.col(
        "label"
    ).isNotNull()
    return examples_df.where(is_training), examples_df.where(
        F.col("hour_start") >= timestamp_or_now(split)
    )


def _fit_linear_predictor(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Mapping,
) -> Column:
    """Fit the estimator and return its linear predictor as a column, or null if the training labels do not vary."""
    if not train_df.agg(has_variation("label")).first()[0]:
        return F.lit(None).cast("double")
    model = estimator.fit(
        train_df.select("label", array_to_vector(F.array(*features)).alias("features"))
    )
    # Round away floating-point differences caused by task completion order.
    terms = [
        round(float(weight), 6) * F.col(name)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, 6)))
