"""Jobs that publish to the tick topic: the live producer and the history backfill."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.listings import coin_sentiment
from tickloom.operators.quotes import assemble_ticks, flatten_quotes, poll_prices
from tickloom.operators.sentiment import Scorer, score_sentiment
from tickloom.sources.history import read_history
from tickloom.sources.tables import read_tables
from tickloom.sources.topics import Topic, publish_ticks


def read_polled_ticks(
    spark: SparkSession, responses_dir: str, scorer: Scorer = score_sentiment
) -> DataFrame:
    """Build one tick per poll with a valid price from the response and lookup tables in ``responses_dir``."""
    price_responses, post_responses, coins, markets, lexicon = read_tables(
        spark,
        responses_dir,
        "price_responses",
        "post_responses",
        "coins",
        "markets",
        "lexicon",
    )
    prices = poll_prices(flatten_quotes(price_responses), coins, markets)
    return assemble_ticks(
        prices, coin_sentiment(post_responses, lexicon, scorer=scorer)
    )


def produce(
    spark: SparkSession,
    responses_dir: str,
    topic: Topic,
    scorer: Scorer = score_sentiment,
) -> None:
    """Publish a tick for each stored poll. A service failure affects only the fields that service provides."""
    publish_ticks(read_polled_ticks(spark, responses_dir, scorer), topic)


def backfill(spark: SparkSession, history_dir: str, topic: Topic) -> None:
    """Publish every record of the history files in ``history_dir``, uncleaned."""
    publish_ticks(read_history(spark, history_dir), topic)
