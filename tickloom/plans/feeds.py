"""Queries on stored price and forum API responses, and on the post archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.text import sentiment_label
from tickloom.jobs import merges
from tickloom.jobs.exports import export_post_feed
from tickloom.jobs.publishing import read_polled_ticks, produce
from tickloom.operators import listings, quotes, rule_sentiment, sentiment
from tickloom.operators.frames import union_all
from tickloom.operators.messages import parse_ticks
from tickloom.plans.inputs import LAST_DAY_START, read_archived_ticks
from tickloom.schemas import TICK_FIELDS
from tickloom.sources.tables import read_table, read_tables
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.replay import split_by_time
from tickloom.workspace import new_workspace_path


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and market metrics from each response of the two price APIs."""
    return quotes.flatten_quotes(read_table(spark, data_dir, "price_responses"))


def flatten_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid prices from the exchange's responses."""
    return quotes.flatten_tickers(read_table(spark, data_dir, "price_responses"))


def listed_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled coins that have a USDT pair on the exchange."""
    return quotes.listed_coins(
        *read_tables(spark, data_dir, "price_responses", "coins", "markets")
    )


def consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's mean price and the spread between its sources."""
    return quotes.consensus_price(
        flatten_quotes(spark, data_dir),
        *read_tables(spark, data_dir, "coins", "markets")
    )


def assemble_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one tick per poll from its consensus price, market metrics and forum sentiment."""
    return read_polled_ticks(spark, data_dir)


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly success rate of the three upstream services."""
    listings_df = listings.parse_listings(read_table(spark, data_dir, "post_responses"))
    return quotes.source_health(flatten_quotes(spark, data_dir), listings_df)


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored forum listing into one row per post."""
    return listings.flatten_posts(
        listings.parse_listings(read_table(spark, data_dir, "post_responses"))
    )


def upsert_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post archive after upserting two batches: listings polled before the last day, then the rest."""
    path = new_workspace_path(spark, "post-archive")
    initial_df, incremental_df = split_by_time(
        read_table(spark, data_dir, "post_responses"), "polled_at", LAST_DAY_START
    )
    merges.upsert_post_archive(initial_df, path)
    return merges.upsert_post_archive(incremental_df, path)


def coin_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's mean sentiment score over the five latest posts in its listing."""
    return listings.coin_sentiment(
        *read_tables(spark, data_dir, "post_responses", "lexicon")
    )


def post_sentiment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each coin's five latest posts as JSON with sentiment scores and labels, and return their previews."""
    responses, lexicon = read_tables(spark, data_dir, "post_responses", "lexicon")
    exported_df = export_post_feed(
        responses, lexicon, new_workspace_path(spark, "post-feed")
    )
    return exported_df.select(
        "coin", "rank", "title", "preview", "link", "created", "sentiment", "label"
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score and label for each archived post."""
    posts, lexicon = read_tables(spark, data_dir, "posts", "lexicon")
    scored_df = sentiment.score_sentiment(
        sentiment.deduplicate_posts(posts), lexicon, keep=["post_id", "coin"]
    )
    return scored_df.withColumn("label", sentiment_label("sentiment"))


def full_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label archived posts using capitalization, punctuation, contrast, idiom, emoji and negation rules."""
    posts, lexicon = read_tables(spark, data_dir, "posts", "lexicon")
    scored_df = rule_sentiment.full_rule_sentiment(
        sentiment.deduplicate_posts(posts), lexicon, keep=["post_id", "coin"]
    )
    return scored_df.withColumn("label", sentiment_label("sentiment"))


def publish_with_chosen_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and the forum feed export with each ``scorer``, and return the records consumers receive.

    ``output`` is ``tick`` for published ticks and ``feed`` for posts, whose ``timestamp`` is their creation time.
    """
    output_dfs = []
    for name, scorer in rule_sentiment.SCORERS.items():
        topic = FolderTopic(new_workspace_path(spark, "topic"))
        produce(spark, data_dir, topic, scorer)
        responses, lexicon = read_tables(spark, data_dir, "post_responses", "lexicon")
        feed_df = export_post_feed(
            responses, lexicon, new_workspace_path(spark, "post-feed"), scorer
        )
        outputs = {
            "tick": parse_ticks(topic.read(spark)).select(*TICK_FIELDS),
            "feed": feed_df.selectExpr(
                "coin", "sentiment", "created AS timestamp", "rank", "link", "label"
            ),
        }
        for output_name, df in outputs.items():
            output_dfs.append(
                df.select(
                    F.lit(name).alias("scorer"), F.lit(output_name).alias("output"), "*"
                )
            )
    return union_all(output_dfs)


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest archived posts for each coin."""
    latest_df = sentiment.latest_posts(read_table(spark, data_dir, "posts"))
    return latest_df.select("coin", "rank", "post_id", "title", "link", "created")


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's post sentiment scores in creation order, with a five-post moving average."""
    return sentiment.sentiment_trend(*read_tables(spark, data_dir, "posts", "lexicon"))


def restate_tick_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's recorded sentiment and the value recomputed from the posts known as of its timestamp."""
    posts, lexicon = read_tables(spark, data_dir, "posts", "lexicon")
    return sentiment.restate_tick_sentiment(
        read_archived_ticks(spark, data_dir), posts, lexicon
    )
