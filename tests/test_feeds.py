"""Tests for price responses, forum listings and sentiment scoring. All response bodies and posts are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_table, column
from tests.rows import (
    LEXICON,
    START,
    at,
    make_forum_response,
    collect_records,
    table,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.text import rsi_zone, sentiment_label
from tickloom.operators import listings, quotes, sentiment
from tickloom.operators.rule_sentiment import full_rule_sentiment
from tickloom.plans import feeds


def score(total: float) -> float:
    return total / math.sqrt(total * total + 15)


def price_responses(spark, responses):
    rows = [
        dict(zip(("source", "coin", "body"), response), polled_at=START)
        for response in responses
    ]
    return table(
        spark,
        "price_responses",
        [{"response_id": index, **row} for index, row in enumerate(rows)],
    )


def make_posts_df(spark, texts):
    return table(
        spark,
        "posts",
        [{"post_id": n, "coin": "alpha", "text": text} for n, text in enumerate(texts)],
    )


@pytest.fixture
def lexicon(spark):
    return table(spark, "lexicon", LEXICON)


def test_extracts_only_numeric_price_for_polled_coin(spark):
    expected_prices = {
        '{"a.b/c": {"usd": 2, "usd_24h_vol": "7"}, "note": "x", "other": [1]}': 2,
        '{"a.b/c": {"usd": 1.2345678901234567e-05}}': 1.2345678901234567e-05,
        '{"A.B/C": {"usd": 2}}': None,
        '{"a.b/c": {"usd": "2"}}': None,
        '{"a.b/c": {"usd": NaN, "usd_24h_vol": Infinity}}': None,
        '{"a.b/c": {"usd": 2}, "other": {': None,
        '{"last": 2}': None,
        "<html>": None,
        None: None,
    }
    responses = [("aggregator", "a.b/c", body) for body in expected_prices] + [
        ("Exchange", "a.b/c", '{"last": 2}')
    ]
    quotes_df = quotes.flatten_quotes(price_responses(spark, responses))
    assert column(quotes_df, "price", "response_id") == list(expected_prices.values())
    assert set(column(quotes_df, "vol_24h", "response_id")) == {0}


def test_consensus_price_uses_latest_responses_and_listed_coins(spark):
    def make_response_pair(coin, aggregator_price, exchange_price):
        return [
            ("aggregator", coin, json.dumps({coin: {"usd": aggregator_price}})),
            ("exchange", coin, json.dumps({"last": exchange_price})),
        ]

    responses = (
        make_response_pair("agree", 100, 102)
        + make_response_pair("bad", 100, -1)
        + make_response_pair("none", 0, None)
        + make_response_pair("unlisted", 100, 102)
    )
    responses += [
        *make_response_pair("retried", 100, 102),
        ("aggregator", "retried", None),
    ]
    coins_df = table(
        spark, "coins", [{"coin": "agree", "symbol": "ag"}, {"coin": "bad"}]
    )
    pairs = [
        "AG/USDT",
        "BAD/USDT",
        "NONE/USDT",
        "RETRIED/USDT",
        "UNLISTED/USDT:USDT",
        "UNLISTED/EUR",
    ]
    markets_df = table(spark, "markets", [{"pair": pair} for pair in pairs])
    result_df = quotes.consensus_price(
        quotes.flatten_quotes(price_responses(spark, responses)), coins_df, markets_df
    )
    assert sorted(result_df.drop("polled_at").collect()) == [
        ("agree", 101, 2, approx(200 / 101)),
        ("bad", 100, 1, None),
        ("retried", 102, 1, None),
        ("unlisted", 100, 1, None),
    ]


def test_flattens_every_element_of_valid_listing_into_post(spark):
    edge_cases = [
        {"title": "é\n", "permalink": "/p", "created_utc": 1.5},
        {"created_utc": "x"},
        {"created_utc": 1e99},
        None,
    ]
    truncated_response = {
        **make_forum_response(2, edge_cases),
        "body": make_forum_response(2, edge_cases)["body"][:-1],
    }
    responses_df = table(
        spark,
        "post_responses",
        [
            make_forum_response(1, edge_cases),
            truncated_response,
            make_forum_response(3, edge_cases, status=503),
            make_forum_response(4, []),
        ],
    )
    posts = collect_records(
        listings.flatten_posts(listings.parse_listings(responses_df)), "position"
    )
    assert [(row["response_id"], row["position"], row["text"]) for row in posts] == [
        (1, n, "") for n in (1, 2, 3, 4)
    ]
    assert (posts[0]["title"], posts[0]["link"]) == ("é\n", "https://forum.example/p")
    assert posts[0]["created"].timestamp() == 1.5
    assert {
        row[name] for row in posts[1:] for name in ("title", "link", "created")
    } == {None}


def test_poll_sentiment_is_mean_of_five_latest_posts(spark, lexicon):
    posts = [
        {"title": "bad"},
        *[{"title": "good", "created_utc": 5}] * 4,
        {"created_utc": 9},
    ]
    posts.append({"title": "bad", "created_utc": 5})
    rows = [
        make_forum_response(1, posts),
        make_forum_response(2, posts, at(hours=1)),
        make_forum_response(3, posts, at(hours=1), status=None),
    ]
    result_df = listings.coin_sentiment(
        table(spark, "post_responses", rows), lexicon
    ).orderBy("polled_at")
    assert [row[2:] for row in result_df.collect()] == [
        (5, approx(0.8 * score(2))),
        (0, 0),
    ]


def test_post_feed_uses_latest_valid_listing(spark, lexicon):
    posts = [
        {"selftext": "🚀" * 200, "created_utc": 1},
        {"title": "good", "selftext": "🚀" * 201, "created_utc": 2},
    ]
    rows = [
        make_forum_response(9, [{"title": "old"}], at(hours=-1)),
        make_forum_response(1, posts),
        make_forum_response(2, posts, at(hours=1), 429),
    ]
    feed = collect_records(
        listings.post_feed(table(spark, "post_responses", rows), lexicon), "rank"
    )
    assert [(row["preview"], row["label"]) for row in feed] == [
        ("🚀" * 200 + "...", "Positive"),
        ("🚀" * 200, "Neutral"),
    ]


def test_lexicon_scores(spark, lexicon):
    expected_totals = {
        "GOOD": 2,
        "goods good7": 0,
        "not... good": -1.5,
        "not very good": 2.5,
        "not so good": 2,
        "good_bad SÜß": 1.5,
        "": 0,
        None: 0,
        "x " * 20_000 + "bad": -1.5,
    }
    scored_df = sentiment.score_sentiment(
        make_posts_df(spark, expected_totals), lexicon
    )
    assert column(scored_df, "sentiment", "post_id") == approx(
        [score(total) for total in expected_totals.values()]
    )


def test_negation_spans_title_and_text(spark, lexicon):
    posts_df = table(
        spark, "posts", [{"post_id": 1, "title": "good not", "text": "bad"}]
    )
    assert sentiment.score_sentiment(posts_df, lexicon).collect() == [
        (1, 2, approx(score(2 + 1.125)))
    ]


def test_full_scorer_applies_each_rule(spark, lexicon):
    expected_totals = {
        "so good": 2,
        "so GOOD": 2.733,
        "SO GOOD": 2,
        "so BAD!!": -2.233 - 0.584,
        "good!!!!!!": 2 + 4 * 0.292,
        "good?": 2,
        "good???": 2.54,
        "good?????": 2.96,
        "nothing!!!": 0,
        "not at all good": -1.5,
        "not in any way good": 2,
        "very much good": 2 * (1 + 0.25 * 0.95),
        "not very good": -1.875,
        "good but bad": 1 - 2.25,
        "To the moon": 3,
        "not a rug pull": 2.25,
        "the moon": 0,
        "🚀🚀📉": 2.5,
        "isn't good": -1.48,
        "It DOESN’T look so bad": 1.11,
        "least good": -1.48,
        "least of good": 2,
        "at least good": 2,
        "at the very least good": 2,
        "never good": -1.48,
        "never so good": 2.5,
        "without doubt good": 2,
        "kind of bad": -1.275,
        "VERY good": 2.5 + 0.733,
        "VERY much bad": -1.5 * (1 + 0.25 * 0.95) - 0.733 * 0.95,
        "VERY GOOD": 2.5,
        "😀": 2,
        "so :) :-( :D": 2.4,
        "https://x.example <30 a:path": 0,
        None: 0,
    }
    scores = column(
        full_rule_sentiment(make_posts_df(spark, expected_totals), lexicon),
        "sentiment",
        "post_id",
    )
    assert dict(zip(expected_totals, scores)) == approx(
        {text: score(total) for text, total in expected_totals.items()}
    )


def test_custom_idiom_overrides_individual_word_scores(spark):
    custom_entries = [
        {"token": "bad good", "kind": "idiom", "weight": 3.0},
        {"token": "🚀", "kind": "valence", "weight": -1.0},
    ]
    scored_df = full_rule_sentiment(
        make_posts_df(spark, ["bad good good", "🚀"]),
        table(spark, "lexicon", LEXICON + custom_entries),
    )
    assert column(scored_df, "sentiment", "post_id") == approx([score(5), score(-1)])


def test_lexicon_supports_custom_contrast_words(spark):
    custom_lexicon_df = table(
        spark,
        "lexicon",
        [*LEXICON, {"token": "aber", "kind": "contrast", "weight": 0.0}],
    )
    assert full_rule_sentiment(
        make_posts_df(spark, ["good aber bad"]), custom_lexicon_df
    ).first().sentiment == approx(score(1 - 2.25))


@pytest.mark.parametrize("job", [listings.coin_sentiment, listings.post_feed])
def test_producer_and_feed_use_configured_scorer(spark, lexicon, job):
    responses_df = table(
        spark, "post_responses", [make_forum_response(1, [{"title": "isn't good"}])]
    )
    assert job(responses_df, lexicon).first().sentiment == approx(score(2))
    assert job(
        responses_df, lexicon, scorer=full_rule_sentiment
    ).first().sentiment == approx(score(-1.48))


def test_scorers_differ_only_in_published_sentiment(spark, data_root):
    published_df = feeds.publish_with_chosen_scorer(spark, f"{data_root}/sf0.001")
    plain_df, full_df = (
        published_df.where(F.col("scorer") == name).drop("scorer")
        for name in ("plain", "full")
    )
    assert_same_table(
        plain_df.drop("sentiment", "label"), full_df.drop("sentiment", "label")
    )
    assert {row.output for row in full_df.exceptAll(plain_df).collect()} == {
        "tick",
        "feed",
    }


def test_label_thresholds_are_exclusive(spark):
    labels = [sentiment_label(F.lit(value)) for value in (0.2, -0.2)]
    zones = [
        rsi_zone(F.lit(value).cast("double"))
        for value in (70.0, 30.0, 70.0000001, None)
    ]
    assert spark.range(1).select(F.array(*labels, *zones)).first()[0] == ["Neutral"] * 6


def test_restated_sentiment_uses_only_posts_available_at_tick_time(spark, lexicon):
    positive_post = {"post_id": 1, "coin": "alpha", "text": "good", "created": START}
    posts_df = table(
        spark,
        "posts",
        [
            positive_post,
            positive_post,
            {**positive_post, "post_id": 2, "created": None},
        ],
    )
    ticks_df = make_ticks_df(
        spark,
        [
            make_tick(1.0, at(seconds=-1)),
            make_tick(1.0),
            make_tick(1.0, at(days=99)),
            make_tick(1.0, coin="beta"),
        ],
    )
    restated_df = sentiment.restate_tick_sentiment(ticks_df, posts_df, lexicon)
    assert column(restated_df, "posts") == [0, 1, 1, 0]
    assert column(restated_df, "restated_sentiment") == approx(
        [0, score(2), score(2), 0]
    )
