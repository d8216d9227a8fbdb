"""Coin segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import has_variation
from tickloom.models.scored import NotConvergedError
from tickloom.operators.rollups import hourly_bars, pooled_mean
from tickloom.workspace import materialize

FEATURES = ("log_cap", "mean_move", "mean_sentiment")

# Seeded centroid initialization depends on partitioning and row order, so both are fixed for reproducibility.
_NUM_PARTITIONS = 4


def coin_segments(
    ticks: DataFrame, segments: int = 4, seed: int = 7, max_passes: int = 1000
) -> DataFrame:
    """Cluster coins that have an hourly return by market cap, mean absolute return and sentiment, using k-means.

    Raises ``NotConvergedError`` if the centroids do not converge within ``max_passes`` iterations.
    """
    coins_df = materialize(
        _build_coin_features(ticks)
        .repartition(_NUM_PARTITIONS, "coin")
        .sortWithinPartitions("coin")
    )
    stddevs = coins_df.agg(
        *[
            F.when(has_variation(name), F.stddev_pop(name)).alias(name)
            for name in FEATURES
        ]
    ).first()
    scaled_features = [
        F.col(name) / stddevs[name] for name in FEATURES if stddevs[name]
    ]
    if not scaled_features:
        return coins_df.withColumn("segment", F.lit(0))
    features_df = coins_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, tol=1e-9, maxIter=max_passes + 1, predictionCol="segment"
    ).fit(features_df)
    if model.summary.numIter > max_passes:
        raise NotConvergedError(
            f"The segments were still moving after {max_passes} passes."
        )
    return model.transform(features_df).drop("features")


def _build_coin_features(ticks: DataFrame) -> DataFrame:
    means = [F.avg(name).alias(name) for name in ("market_cap", "sentiment")]
    return (
        hourly_bars(ticks, *means, F.count("*").alias("ticks"))
        .groupBy("coin")
        .agg(
            F.log10(F.greatest(pooled_mean("market_cap", "ticks"), F.lit(1.0))).alias(
                "log_cap"
            ),
            F.avg(F.abs("hourly_return")).alias("mean_move"),
            pooled_mean("sentiment", "ticks").alias("mean_sentiment"),
        )
        .where(F.col("mean_move").isNotNull())
    )
