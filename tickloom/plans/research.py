"""Market research queries: co-movement analysis and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    factor,
    forecasts,
    post_labels,
    regimes,
    segments,
    tick_anomalies,
)
from tickloom.operators import comovement, risk
from tickloom.plans.inputs import (
    LAST_TWO_DAYS_START,
    LAST_WEEK_START,
    read_archived_ticks,
)
from tickloom.sources.tables import read_table


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment with hourly returns at leads and lags of up to six hours."""
    return comovement.sentiment_lead_lag(read_archived_ticks(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the coins' hourly returns."""
    return comovement.return_correlations(read_archived_ticks(spark, data_dir))


def correlated_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into the connected components of the return correlation graph."""
    return comovement.correlated_coin_groups(read_archived_ticks(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly volatility, excluding outliers."""
    return risk.clipped_volatility(read_archived_ticks(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's exposure to the common market factor."""
    return factor.market_factor(read_archived_ticks(spark, data_dir))


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour of the last week, predict the probability that the next hour closes higher."""
    return forecasts.price_direction(
        read_archived_ticks(spark, data_dir), LAST_WEEK_START
    ).predictions


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour of the last week, forecast the magnitude of the next hour's price move."""
    return forecasts.volatility_forecast(
        read_archived_ticks(spark, data_dir), LAST_WEEK_START
    ).predictions


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four segments by size, price movement and sentiment."""
    return segments.coin_segments(read_archived_ticks(spark, data_dir))


def post_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hand-labelled posts from before the last two days and predict labels for all other posts."""
    return post_labels.fit_predict_post_labels(
        read_table(spark, data_dir, "posts"), LAST_TWO_DAYS_START
    ).predictions


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each coin's hourly regime as calm, trending or turbulent."""
    return regimes.market_regimes(read_archived_ticks(spark, data_dir))


def learned_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's anomaly score from price, volume, market cap and sentiment."""
    return tick_anomalies.detect_tick_anomalies(read_archived_ticks(spark, data_dir))
