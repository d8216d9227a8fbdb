"""Shared DuckDB SQL fragments for the reference queries. ``*_CTE`` constants belong in a ``WITH`` clause."""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
TICK_FIELDS = "coin, price, market_cap, vol_24h, change_24h, sentiment, timestamp"
TICK_WINDOW_SPEC = "PARTITION BY coin ORDER BY timestamp, seq"


def finite_or(value: str, default: str = "0") -> str:
    """Build an expression that returns ``value`` if it is finite, otherwise ``default``."""
    return f"CASE WHEN isfinite({value}) THEN {value} ELSE {default} END"


def json_number(document: str, key: str) -> str:
    """Build an expression that extracts ``key`` from a JSON object; null unless it is an unquoted number."""
    is_number = f"json_type({document}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_number} THEN TRY_CAST(({document}) ->> '$.{key}' AS DOUBLE) END"
    )


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of ``timestamp``."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def utc_floor(unit: str, timestamp: str) -> str:
    """Build an expression that truncates ``timestamp`` to the UTC hour, day, week or month."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {timestamp})))"


def iso_time(text: str) -> str:
    """Build an expression that parses an ISO-8601 timestamp, assuming UTC if it has no offset."""
    has_zone = rf"regexp_matches({text}, '(Z|[-+]\d\d:\d\d)$')"
    return f"TRY_CAST(({text}) || CASE WHEN {has_zone} THEN '' ELSE 'Z' END AS TIMESTAMPTZ)"


def pearson(x: str, y: str, tolerance: str = "0") -> str:
    """Build an expression for the Pearson correlation of two non-null columns; null if either is constant."""
    return f"CASE WHEN max({x}) - min({x}) > {tolerance} AND max({y}) - min({y}) > {tolerance} THEN corr({x}, {y}) END"


def cleaned_ticks_sql(table_name: str) -> str:
    """Build a query that applies the lake's cleaning rules to the ticks in ``table_name``."""
    return f"""
SELECT * REPLACE (nullif(coin, '') AS coin, {FILLED_METRICS}), {utc_date("timestamp")} AS date
FROM {table_name} WHERE isfinite(price) AND price > 0"""


def valid_ticks_sql(table_name: str) -> str:
    """Build a query for the cleaned ticks in ``table_name`` that have both a coin and a timestamp."""
    return f"{cleaned_ticks_sql(table_name)} AND coin <> '' AND timestamp IS NOT NULL"


_NUMERIC_FIELDS = ("price", "market_cap", "vol_24h", "change_24h", "sentiment")

FILLED_METRICS = ", ".join(
    f"{finite_or(name)} AS {name}" for name in _NUMERIC_FIELDS[1:]
)

VALID_TICKS_CTE = f"usable AS ({valid_ticks_sql('ticks')})"

DECODED_CTE = f"""
message_texts AS (SELECT * EXCLUDE (value), try(decode(value)) AS text FROM tick_messages),
documents AS (SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text END AS document FROM message_texts),
decoded AS MATERIALIZED (
    SELECT seq, topic_partition, received_at, document ->> '$.coin' AS coin,
           {", ".join(f"{json_number('document', name)} AS {name}" for name in _NUMERIC_FIELDS)},
           {iso_time("document ->> '$.timestamp'")} AS timestamp
    FROM documents
)"""

HISTORY_CTE = rf"""
history_lines AS (
    SELECT path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS number, lines[1] AS header
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM history_files WHERE path NOT LIKE '%/%')
),
csv_lines AS (
    SELECT modified_at, string_split(header, ',') AS names,
           [trim(cell, '"') FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM history_lines WHERE path LIKE '%.csv' AND number > 1
),
json_lines AS MATERIALIZED (SELECT modified_at, line FROM history_lines WHERE path LIKE '%.json' AND json_valid(line)),
history_values AS (
    SELECT modified_at, nullif(cells[list_position(names, 'coin')], '') AS coin,
           {", ".join(f"TRY_CAST(cells[list_position(names, '{name}')] AS DOUBLE) AS {name}" for name in _NUMERIC_FIELDS)},
           cells[list_position(names, 'timestamp')] AS time_text
    FROM csv_lines
    UNION ALL
    SELECT modified_at, nullif(line ->> '$.coin', ''), {", ".join(json_number("line", name) for name in _NUMERIC_FIELDS)},
           line ->> '$.timestamp'
    FROM json_lines
),
history AS MATERIALIZED (
    SELECT * FROM (
        SELECT modified_at, coin, {", ".join(f"{finite_or(name, 'NULL')} AS {name}" for name in _NUMERIC_FIELDS)},
               {iso_time("time_text")} AS timestamp
        FROM history_values
    )
    WHERE coin IS NOT NULL OR timestamp IS NOT NULL OR coalesce({", ".join(_NUMERIC_FIELDS)}) IS NOT NULL
)"""

PRICE_CHANGES_CTE = f"""
changes AS (
    SELECT *, row_number() OVER w AS position, count(*) OVER (PARTITION BY coin) AS coin_ticks,
           price - lag(price) OVER w AS delta, (price - lag(price) OVER w) / lag(price) OVER w AS pct_change
    FROM usable WINDOW w AS ({TICK_WINDOW_SPEC})
)"""

ROLLING_INDICATORS_CTE = f"""{PRICE_CHANGES_CTE},
frames AS (
    SELECT *, avg(price) OVER (w ROWS 6 PRECEDING) AS ma_7, avg(price) OVER (w ROWS 19 PRECEDING) AS ma_20,
           avg(price) OVER (w ROWS 49 PRECEDING) AS ma_50, stddev_samp(price) OVER (w ROWS 19 PRECEDING) AS spread,
           sum(greatest(delta, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
           sum(greatest(-delta, 0)) OVER (w ROWS 13 PRECEDING) AS losses
    FROM changes WINDOW w AS ({TICK_WINDOW_SPEC})
),
framed AS (
    SELECT *, CASE WHEN position >= 14 THEN 100 * gains / nullif(gains + losses, 0) END AS rsi,
           CASE WHEN round(rsi, 6) > 70 THEN 'Overbought' WHEN round(rsi, 6) < 30 THEN 'Oversold'
                ELSE 'Neutral' END AS rsi_zone,
           CASE WHEN position >= 20 THEN ma_20 END AS bb_middle,
           bb_middle + 2 * spread AS bb_upper, bb_middle - 2 * spread AS bb_lower
    FROM frames
)"""

# The recursive CTE advances one tick per iteration, updating the recursive EMAs and the
# weighted sums and total weights of the adjusted EMAs.
EMA_CTE = f"""{ROLLING_INDICATORS_CTE},
price_lists AS MATERIALIZED (SELECT coin, list(price ORDER BY timestamp, seq) AS prices FROM usable GROUP BY coin),
steps(coin, position, ema_12, ema_26, macd_signal, sum_12, weight_12, sum_26, weight_26, sum_9, weight_9) AS (
    SELECT coin, 1::BIGINT, prices[1], prices[1], 0e0, prices[1], 1e0, prices[1], 1e0, 0e0, 1e0 FROM price_lists
    UNION ALL
    SELECT coin, position + 1,
           ema_12 + (prices[position + 1] - ema_12) * 2 / 13 AS fast,
           ema_26 + (prices[position + 1] - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10,
           prices[position + 1] + sum_12 * 11 / 13 AS fast_sum, 1 + weight_12 * 11 / 13 AS fast_weight,
           prices[position + 1] + sum_26 * 25 / 27 AS slow_sum, 1 + weight_26 * 25 / 27 AS slow_weight,
           fast_sum / fast_weight - slow_sum / slow_weight + sum_9 * 8 / 10, 1 + weight_9 * 8 / 10
    FROM steps JOIN price_lists USING (coin) WHERE position < len(prices)
),
smoothed AS (
    SELECT *, ema_12 - ema_26 AS macd, macd - macd_signal AS macd_histogram,
           sum_12 / weight_12 AS ema_adjusted_12, sum_26 / weight_26 AS ema_adjusted_26,
           ema_adjusted_12 - ema_adjusted_26 AS adjusted_macd, sum_9 / weight_9 AS adjusted_signal
    FROM framed JOIN steps USING (coin, position)
)"""

ALERTS_CTE = f"""{ROLLING_INDICATORS_CTE},
alerts AS (
    SELECT seq, coin, timestamp, price, lower(rsi_zone) AS reason, rsi AS value FROM framed
    QUALIFY rsi_zone <> 'Neutral' AND rsi_zone IS DISTINCT FROM lag(rsi_zone) OVER ({TICK_WINDOW_SPEC})
    UNION ALL
    SELECT seq, coin, timestamp, price, 'price_jump', pct_change FROM changes WHERE pct_change > 0.10::DOUBLE
)"""

HOURLY_BARS_CTE = f"""{VALID_TICKS_CTE},
closes AS (
    SELECT coin, floor(epoch(timestamp) / 3600)::BIGINT AS hour, last(price ORDER BY timestamp, seq) AS close,
           avg(sentiment) AS sentiment
    FROM usable GROUP BY ALL
),
bars AS (
    SELECT now.*, (now.close - before.close) / before.close AS hourly_return
    FROM closes AS now LEFT JOIN closes AS before ON now.coin = before.coin AND now.hour = before.hour + 1
)"""
