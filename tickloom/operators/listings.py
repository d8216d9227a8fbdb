"""Parse stored forum search responses into posts and per-poll sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import truncate_text, sentiment_label
from tickloom.functions.times import from_epoch_seconds
from tickloom.operators.messages import with_parsed_json
from tickloom.operators.quotes import POLL_KEY
from tickloom.operators.sentiment import POSTS_PER_TICK, Scorer, score_sentiment
from tickloom.operators.series import first_rows

FORUM_URL = "https://forum.example"
ARCHIVE_KEY = ("coin", "link")

_LISTING_SCHEMA = "struct<data: struct<children: array<string>>>"
_POST_SCHEMA = "struct<data: struct<title: string, selftext: string, permalink: string, created_utc: double>>"


def parse_listings(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``children``, an array of posts as JSON strings; null for a failed or malformed response."""
    parsed = with_parsed_json(
        responses,
        "listing",
        F.when(F.col("status") == 200, F.col("body")),
        _LISTING_SCHEMA,
    )
    return parsed.select("response_id", *POLL_KEY, "listing.data.children")


def flatten_posts(listings: DataFrame, forum_url: str = FORUM_URL) -> DataFrame:
    """Explode parsed listings into one row per post, with its 1-based ``position`` in the listing."""
    exploded = listings.select(
        "response_id", *POLL_KEY, F.posexplode("children").alias("index", "child")
    )
    return with_parsed_json(exploded, "post", "child", _POST_SCHEMA).select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        *POLL_KEY,
        "post.data.title",
        F.coalesce("post.data.selftext", F.lit("")).alias("text"),
        F.concat(F.lit(forum_url), "post.data.permalink").alias("link"),
        from_epoch_seconds(F.col("post.data.created_utc")).alias("created"),
    )


def coin_sentiment(
    responses: DataFrame,
    lexicon: DataFrame,
    n: int = POSTS_PER_TICK,
    scorer: Scorer = score_sentiment,
) -> DataFrame:
    """Average the sentiment of the ``n`` newest posts in each poll's latest response; 0 if there are no posts."""
    listings = parse_listings(
        first_rows(responses, POLL_KEY, [F.desc("response_id")], 1)
    )
    scored = scorer(
        _latest_posts(flatten_posts(listings), POLL_KEY, n),
        lexicon,
        [*POLL_KEY, "position"],
    )
    means = scored.groupBy(*POLL_KEY).agg(
        F.count("*").cast("int").alias("posts"), F.avg("sentiment").alias("sentiment")
    )
    polls = responses.select(*POLL_KEY).distinct()
    return polls.join(means, list(POLL_KEY), "left").fillna(
        {"posts": 0, "sentiment": 0.0}
    )


def post_feed(
    responses: DataFrame,
    lexicon: DataFrame,
    n: int = POSTS_PER_TICK,
    scorer: Scorer = score_sentiment,
) -> DataFrame:
    """Return the ``n`` newest posts in each coin's latest valid listing, with sentiment score, label and preview."""
    valid_listings = parse_listings(responses).where(F.col("children").isNotNull())
    latest_listings = first_rows(
        valid_listings, ["coin"], [F.desc("polled_at"), F.desc("response_id")], 1
    )
    columns = ["coin", "rank", "title", "text", "link", "created"]
    scored = scorer(
        _latest_posts(flatten_posts(latest_listings), ("coin",), n), lexicon, columns
    )
    label = sentiment_label("sentiment")
    return scored.select(
        *columns,
        truncate_text("text").alias("preview"),
        "sentiment",
        label.alias("label"),
    )


def to_archive_rows(posts: DataFrame) -> DataFrame:
    """Convert flattened posts to archive rows, deduplicated by coin and link."""
    dedupe_key = [*ARCHIVE_KEY, "response_id"]
    deduplicated = first_rows(
        posts.where(F.col("link").isNotNull()), dedupe_key, [F.desc("position")], 1
    )
    return merge_archive_rows(
        deduplicated.withColumns(
            {
                "first_seen": F.col("polled_at"),
                "last_seen": F.col("polled_at"),
                "last_response_id": F.col("response_id"),
                "sightings": F.lit(1),
            }
        )
    )


def merge_archive_rows(archive_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Merge the archive rows of each post. Content comes from the latest record, so edits overwrite older text."""
    latest = F.max(
        F.struct("last_seen", "last_response_id", "title", "text", "created")
    )
    merged = archive_rows.groupBy(*ARCHIVE_KEY, *keep).agg(
        latest.alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
    )
    return merged.select(*ARCHIVE_KEY, "latest.*", "first_seen", "sightings", *keep)


def _latest_posts(posts: DataFrame, key: tuple[str, ...], n: int) -> DataFrame:
    return first_rows(posts, key, [F.desc_nulls_last("created"), F.asc("position")], n)
