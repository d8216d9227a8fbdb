"""Naive Bayes sentiment classification on word presence, trained on hand-labelled posts.

The model is a table with one row per word, so training is an aggregation, prediction is a join, and the
vocabulary has no size limit.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import SENTIMENT_LABELS, post_text, words
from tickloom.functions.times import timestamp_or_now
from tickloom.models.scored import PredictionResult
from tickloom.operators.sentiment import deduplicate_posts
from tickloom.workspace import broadcast_if_small, materialize

logger = logging.getLogger(__name__)

# Sentinel token added to every post. Its weights encode the class priors.
_PRIOR_TOKEN = ""

# Weights are quantized to this step so that sums are exact and identical texts get the same label in any row order.
_WEIGHT_STEP = 2.0**-24


def fit_vocabulary(labelled_df: DataFrame) -> DataFrame:
    """Compute the smoothed log-probability of each ``word`` under each label from hand-labelled posts."""
    counts_df = materialize(
        _tokenize_posts(labelled_df)
        .groupBy("word")
        .agg(
            *[
                (F.count_if(F.col("hand_label") == label) + 1).alias(label)
                for label in SENTIMENT_LABELS
            ]
        )
    )
    is_word = F.col("word") != _PRIOR_TOKEN
    totals = (
        counts_df.where(is_word)
        .agg(*[F.sum(label).alias(label) for label in SENTIMENT_LABELS])
        .first()
    )

    def compute_weight(label: str) -> Column:
        log_prob = F.log(label) - F.when(
            is_word, math.log(totals[label] or 1)
        ).otherwise(0.0)
        return (F.rint(log_prob / _WEIGHT_STEP) * _WEIGHT_STEP).alias(label)

    return counts_df.select("word", *map(compute_weight, SENTIMENT_LABELS))


def predict_post_labels(posts: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Predict the most likely label and its probability for each distinct post, ignoring out-of-vocabulary words."""
    scores_df = (
        _tokenize_posts(posts)
        .join(broadcast_if_small(vocabulary_df), "word", "left")
        .groupBy("post_id", "hand_label")
        .agg(
            *[
                F.coalesce(F.sum(label), F.lit(0.0)).alias(label)
                for label in SENTIMENT_LABELS
            ]
        )
    )
    max_score = F.greatest(*SENTIMENT_LABELS)
    tie_break_order = ("Neutral", *SENTIMENT_LABELS)
    label = F.coalesce(
        *[F.when(F.col(name) == max_score, name) for name in tie_break_order]
    )
    confidence = 1 / sum(F.exp(F.col(name) - max_score) for name in SENTIMENT_LABELS)
    return scores_df.select(
        "post_id",
        "hand_label",
        label.alias("predicted_label"),
        confidence.alias("confidence"),
    )


def fit_predict_post_labels(posts: DataFrame, split: datetime) -> PredictionResult:
    """Train on hand-labelled posts created before ``split`` and predict labels for all other posts.

    The evaluation metric is accuracy on the held-out labelled posts, reported alongside their majority-class
    baseline.
    """
    is_labelled = F.col("hand_label").isin(*SENTIMENT_LABELS)
    is_training = F.coalesce(
        is_labelled & (F.col("created") < timestamp_or_now(split)), F.lit(False)
    )
    predictions_df = materialize(
        predict_post_labels(
            posts.where(~is_training), fit_vocabulary(posts.where(is_training))
        )
    )

    num_correct = F.count_if(F.col("predicted_label") == F.col("hand_label"))
    counts_df = (
        predictions_df.where(is_labelled)
        .groupBy("hand_label")
        .agg(F.count("*").alias("n"), num_correct.alias("right"))
    )
    metrics = counts_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_share"),
    ).first()
    logger.info("Post labels on held-out posts: %s.", metrics.asDict())
    return PredictionResult(predictions_df, metrics.asDict())


def _tokenize_posts(posts: DataFrame) -> DataFrame:
    distinct_tokens = F.array_append(
        F.array_distinct(words(F.lower(post_text()))), _PRIOR_TOKEN
    )
    return deduplicate_posts(posts).select(
        "post_id", "hand_label", F.explode(distinct_tokens).alias("word")
    )
