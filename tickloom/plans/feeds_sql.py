"""DuckDB reference SQL for the price quote and forum post queries."""

from tickloom.plans.inputs_sql import VALID_TICKS_CTE, finite_or, json_number, utc_floor

_LABEL = "CASE WHEN sentiment > 0.2 THEN 'Positive' WHEN sentiment < -0.2 THEN 'Negative' ELSE 'Neutral' END"
_NEWEST_FIRST = "ORDER BY created DESC NULLS LAST, position"


def _scored_posts_ctes(posts_query: str) -> str:
    """Build CTEs ending in ``scored``, which adds sentiment scores to the rows of ``posts_query``."""
    return rf"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS post FROM ({posts_query})),
tokens AS (
    SELECT post, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS index
    FROM (SELECT post, regexp_extract_all(concat(title, ' ', text), '[\p{{L}}\p{{N}}]+') AS words FROM numbered)
),
weighted AS (
    SELECT post, weight * CASE lag(kind) OVER w WHEN 'negator' THEN lag(weight) OVER w
                                                WHEN 'booster' THEN 1 + lag(weight) OVER w ELSE 1 END AS valence
    FROM tokens LEFT JOIN lexicon USING (token)
    WINDOW w AS (PARTITION BY post ORDER BY index) QUALIFY kind = 'valence'
),
totals AS (SELECT post, count(*) AS hits, sum(valence) AS total FROM weighted GROUP BY post),
scored AS (
    SELECT numbered.*, coalesce(hits, 0) AS matched, coalesce(total / sqrt(total * total + 15), 0) AS sentiment
    FROM numbered LEFT JOIN totals USING (post)
)"""


def _aggregator_metric(key: str) -> str:
    return f"CASE WHEN source = 'aggregator' THEN {finite_or(json_number('entry', key))} END"


_QUOTES = f"""
bodies AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_responses WHERE source IN ('aggregator', 'exchange')
),
entries AS (
    SELECT *, document -> ('/' || replace(replace(coin, '~', '~0'), '/', '~1')) AS entry,
           CASE source WHEN 'aggregator' THEN {json_number("entry", "usd")}
                       ELSE {json_number("document", "last")} END AS quoted
    FROM bodies
),
quotes AS (
    SELECT response_id, source, coin, polled_at, CASE WHEN isfinite(quoted) AND quoted > 0 THEN quoted END AS price,
           {_aggregator_metric("usd_market_cap")} AS market_cap, {_aggregator_metric("usd_24h_vol")} AS vol_24h,
           {_aggregator_metric("usd_24h_change")} AS change_24h
    FROM entries
)"""

LISTED_COINS = """
SELECT DISTINCT coin, upper(coalesce(symbol, coin)) || '/USDT' AS pair
FROM price_responses LEFT JOIN coins USING (coin) WHERE pair IN (SELECT pair FROM markets)"""

POLLS = f"""{_QUOTES},
last_quotes AS (SELECT DISTINCT ON (coin, polled_at, source) * FROM quotes ORDER BY response_id DESC),
polls AS (
    SELECT coin, polled_at, max(price) FILTER (source = 'aggregator') AS aggregator_price,
           max(price) FILTER (source = 'exchange') AS exchange_price, count(price)::INTEGER AS sources,
           avg(price) AS price, coalesce(max(market_cap), 0) AS market_cap, coalesce(max(vol_24h), 0) AS vol_24h,
           coalesce(max(change_24h), 0) AS change_24h
    FROM last_quotes WHERE source = 'aggregator' OR coin IN (SELECT coin FROM ({LISTED_COINS}))
    GROUP BY coin, polled_at HAVING sources > 0
)"""

_LISTED_POSTS = f"""
answers AS MATERIALIZED (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document FROM post_responses
),
listings AS (
    SELECT response_id, coin, polled_at, json_extract(document, '$.data.children[*].data') AS children,
           coalesce(json_type(document, '$.data.children') = 'ARRAY', false) AS is_good
    FROM answers
),
listed_posts AS (
    SELECT response_id, position::INTEGER AS position, coin, polled_at, child ->> 'title' AS title,
           coalesce(child ->> 'selftext', '') AS text, 'https://forum.example' || (child ->> 'permalink') AS link,
           to_timestamp({json_number("child", "created_utc")}) AS created
    FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS position FROM listings)
)"""

_POLL_POSTS = f"""
SELECT * FROM listed_posts WHERE response_id IN (SELECT max(response_id) FROM listings GROUP BY coin, polled_at)
QUALIFY row_number() OVER (PARTITION BY response_id {_NEWEST_FIRST}) <= 5"""

_FEED_POSTS = f"""
SELECT *, (row_number() OVER (PARTITION BY coin {_NEWEST_FIRST}))::INTEGER AS rank FROM listed_posts
WHERE response_id IN (
    SELECT last(response_id ORDER BY polled_at, response_id) FROM listings WHERE is_good GROUP BY coin
)
QUALIFY rank <= 5"""

SCORED_ARCHIVE = _scored_posts_ctes("SELECT DISTINCT * FROM posts")

FLAT_QUOTES = f"WITH {_QUOTES} SELECT * FROM quotes"

FLAT_TICKERS = f"""
WITH {_QUOTES} SELECT response_id, coin, polled_at, price FROM quotes WHERE source = 'exchange' AND price IS NOT NULL"""

CONSENSUS_PRICE = f"""
WITH {POLLS}
SELECT coin, polled_at, price, sources, (exchange_price - aggregator_price) / price * 100 AS spread_pct FROM polls"""

SOURCE_HEALTH = f"""
WITH {_QUOTES}, {_LISTED_POSTS}
SELECT service, {utc_floor("hour", "polled_at")} AS hour_start, count(*) AS responses,
       count(DISTINCT (coin, polled_at)) AS polls, count(*) FILTER (is_good) AS good,
       avg(is_good::INTEGER) AS success_rate
FROM (
    SELECT source AS service, coin, polled_at, price IS NOT NULL AS is_good FROM quotes
    UNION ALL SELECT 'forum', coin, polled_at, is_good FROM listings
)
GROUP BY ALL"""

FLAT_POSTS = f"WITH {_LISTED_POSTS} SELECT * FROM listed_posts"

POST_ARCHIVE = f"""
WITH {_LISTED_POSTS}
SELECT coin, link, title, text, created, min(polled_at) OVER w AS first_seen, polled_at AS last_seen,
       count(DISTINCT response_id) OVER w AS sightings
FROM listed_posts WHERE link IS NOT NULL WINDOW w AS (PARTITION BY coin, link)
QUALIFY row_number() OVER (w ORDER BY polled_at DESC, response_id DESC, position DESC) = 1"""

POLL_SENTIMENT = f"""
WITH {_LISTED_POSTS}, {_scored_posts_ctes(_POLL_POSTS)}
SELECT coin, polled_at, count(sentiment)::INTEGER AS posts, coalesce(avg(sentiment), 0) AS sentiment
FROM (SELECT DISTINCT coin, polled_at FROM post_responses) LEFT JOIN scored USING (coin, polled_at)
GROUP BY coin, polled_at"""

POLLED_TICKS = f"""
WITH {POLLS}
SELECT coin, price, market_cap, vol_24h, change_24h, coalesce(sentiment, 0) AS sentiment, polled_at AS timestamp
FROM polls LEFT JOIN ({POLL_SENTIMENT}) USING (coin, polled_at)"""

POST_FEED = f"""
WITH {_LISTED_POSTS}, {_scored_posts_ctes(_FEED_POSTS)}
SELECT coin, rank, title, CASE WHEN length(text) > 200 THEN left(text, 200) || '...' ELSE text END AS preview,
       link, created, sentiment, {_LABEL} AS label
FROM scored"""

POST_SCORES = f"WITH {SCORED_ARCHIVE} SELECT post_id, coin, matched, sentiment, {_LABEL} AS label FROM scored"

NEWEST_POSTS = """
SELECT coin, (row_number() OVER (PARTITION BY coin ORDER BY created DESC, post_id DESC))::INTEGER AS rank,
       post_id, title, link, created
FROM (SELECT DISTINCT * FROM posts WHERE created IS NOT NULL) QUALIFY rank <= 5"""

SENTIMENT_TREND = f"""
WITH {SCORED_ARCHIVE}
SELECT post_id, coin, row_number() OVER w AS position, created, sentiment,
       avg(sentiment) OVER (w ROWS 4 PRECEDING) AS mean_last_5
FROM scored WHERE created IS NOT NULL WINDOW w AS (PARTITION BY coin ORDER BY created, post_id)"""

RESTATED_TICK_SENTIMENT = f"""
WITH {VALID_TICKS_CTE}, {SCORED_ARCHIVE},
known AS (
    SELECT seq, max_by(scored.sentiment, (created, post_id), 5) AS scores
    FROM usable JOIN scored ON usable.coin = scored.coin AND created <= timestamp GROUP BY seq
)
SELECT seq, coin, timestamp, sentiment AS recorded_sentiment, coalesce(len(scores), 0)::INTEGER AS posts,
       coalesce(list_avg(scores), 0) AS restated_sentiment
FROM usable LEFT JOIN known USING (seq)"""
