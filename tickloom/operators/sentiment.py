"""Lexicon-based sentiment scores and trends for forum posts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.text import post_text, words
from tickloom.operators.asof import asof_join
from tickloom.operators.series import Series, first_rows
from tickloom.workspace import broadcast_if_small, materialize

# Takes posts, a lexicon and the columns to ``keep``, and returns those columns plus ``matched`` and ``sentiment``.
Scorer = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

POST_ORDER = ("created", "post_id")

# Number of a coin's latest posts whose scores are averaged into a tick's sentiment.
POSTS_PER_TICK = 5

# Controls how quickly the normalized valence sum approaches -1 or 1 (Hutto and Gilbert, ICWSM 2014).
_NORMALIZATION_ALPHA = 15


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id``."""
    return posts.dropDuplicates(["post_id"])


def compound_score(valence_sum: Column) -> Column:
    """Normalize a sum of valences to a score between -1 and 1."""
    return valence_sum / F.sqrt(valence_sum * valence_sum + _NORMALIZATION_ALPHA)


def score_sentiment(
    posts: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Score each post's ``title`` and ``text`` from -1 to 1.

    Each valence word contributes its weight, multiplied by ``w`` directly after a negator of weight ``w`` or by
    ``1 + w`` directly after a booster. The result contains the ``keep`` columns, which must uniquely identify a
    post, the number of valence words ``matched``, and the ``sentiment``.

    A small lexicon is broadcast, so words are aggregated in the task that tokenized them, before the shuffle.
    """
    kind = F.col("kind")
    weight = F.col("weight")
    lexicon = broadcast_if_small(lexicon)
    valences = lexicon.where(kind == "valence").select("token", "weight")
    modifiers = lexicon.where(kind.isin("negator", "booster")).select(
        F.col("token").alias("previous"),
        F.when(kind == "negator", weight).otherwise(1 + weight).alias("factor"),
    )
    # The final pair has a null word. Retain it so that posts without valence words still produce a row.
    word_pairs = F.arrays_zip(
        F.col("word"), F.array_prepend("word", "").alias("word_before")
    )
    valence_sum = F.coalesce(
        F.sum(weight * F.coalesce("factor", F.lit(1.0))), F.lit(0.0)
    )
    return (
        posts.select(*keep, words(post_text()).alias("word"))
        .select(*keep, F.inline(word_pairs))
        .withColumn("token", F.lower("word"))
        .join(valences, "token", "left")
        .where(weight.isNotNull() | F.col("word").isNull())
        .withColumn("previous", F.lower("word_before"))
        .join(modifiers, "previous", "left")
        .groupBy(*keep)
        .agg(
            F.count(weight).alias("matched"),
            compound_score(valence_sum).alias("sentiment"),
        )
    )


def latest_posts(posts: DataFrame, n: int = POSTS_PER_TICK) -> DataFrame:
    """Return each coin's ``n`` latest distinct posts with their ``rank``, excluding posts without a timestamp."""
    return first_rows(
        _distinct_timestamped_posts(posts),
        ["coin"],
        [F.desc(name) for name in POST_ORDER],
        n,
    )


def sentiment_trend(
    posts: DataFrame, lexicon: DataFrame, n: int = POSTS_PER_TICK
) -> DataFrame:
    """Score each coin's posts, adding a chronological ``position`` and the ``n``-post rolling ``mean_last_<n>``."""

    def add_rolling_mean(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            f"mean_last_{n}", F.avg("sentiment").over(window.rowsBetween(1 - n, 0))
        )

    scored = materialize(
        score_sentiment(
            _distinct_timestamped_posts(posts),
            lexicon,
            keep=["post_id", "coin", "created"],
        )
    )
    trend = (
        Series.of(scored, order=POST_ORDER)
        .trailing(n, add_rolling_mean)
        .numbered()
        .result()
    )
    return trend.select(
        "post_id", "coin", "position", "created", "sentiment", f"mean_last_{n}"
    )


def restate_tick_sentiment(
    ticks: DataFrame, posts: DataFrame, lexicon: DataFrame, n: int = POSTS_PER_TICK
) -> DataFrame:
    """Recompute each valid tick's sentiment from the ``n`` latest posts as of its timestamp, or 0 if there are none."""
    trend = sentiment_trend(posts, lexicon, n).select(
        "coin",
        *POST_ORDER,
        F.least("position", F.lit(n)).cast("int").alias("posts"),
        F.col(f"mean_last_{n}").alias("restated_sentiment"),
    )
    recorded = ticks.select(
        "seq", "coin", "timestamp", F.col("sentiment").alias("recorded_sentiment")
    )
    joined = asof_join(
        recorded, trend, key="coin", at="timestamp", order=POST_ORDER, name="known"
    )
    restated = joined.select(
        *recorded.columns, "known.posts", "known.restated_sentiment"
    )
    return restated.fillna({"posts": 0, "restated_sentiment": 0.0})


def _distinct_timestamped_posts(posts: DataFrame) -> DataFrame:
    return deduplicate_posts(posts.where(F.col("created").isNotNull()))
