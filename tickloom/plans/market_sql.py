"""Expected results of the market and rollup queries, expressed in DuckDB SQL."""

from tickloom.plans.inputs_sql import (
    AS_OF,
    HOURLY_BARS_CTE,
    PRICE_CHANGES_CTE,
    DECODED_CTE,
    ROLLING_INDICATORS_CTE,
    TICK_WINDOW_SPEC,
    EMA_CTE,
    TICK_FIELDS,
    VALID_TICKS_CTE,
    pearson,
    valid_ticks_sql,
    utc_floor,
)

_HOUR = utc_floor("hour", "timestamp")

REPORTS_CTE = f"""
top_market_cap AS (
    SELECT coin, avg(market_cap) AS avg_market_cap FROM changes WHERE timestamp >= {AS_OF} - INTERVAL 24 HOUR
    GROUP BY coin ORDER BY avg_market_cap DESC, coin LIMIT 10
),
high_change AS (
    SELECT coin, max(pct_change) AS max_pct_change FROM changes WHERE timestamp >= {AS_OF} - INTERVAL 1 HOUR
    GROUP BY coin HAVING max_pct_change > 0.10::DOUBLE
),
sentiment_price_corr AS (
    SELECT {pearson("sentiment", "pct_change")} AS sentiment_price_corr FROM changes WHERE pct_change IS NOT NULL
),
reports AS (
    SELECT report, (row_number() OVER (PARTITION BY report ORDER BY value DESC, coin))::INTEGER AS rank, coin, value
    FROM (
        SELECT 'top_market_cap' AS report, coin, avg_market_cap AS value FROM top_market_cap
        UNION ALL SELECT 'high_change', * FROM high_change
        UNION ALL SELECT 'sentiment_price_corr', NULL, * FROM sentiment_price_corr
    )
)"""

MARKET_REPORT = (
    f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}, {REPORTS_CTE} SELECT * FROM reports"
)

TOP_MARKET_CAP = f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}, {REPORTS_CTE} SELECT * FROM top_market_cap"

HIGH_CHANGE_COINS = f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}, {REPORTS_CTE} SELECT * FROM high_change"

SENTIMENT_PRICE_CORR = f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}, {REPORTS_CTE} SELECT * FROM sentiment_price_corr"

SENTIMENT_PRICE_BY_COIN = f"""
WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE},
fits AS (
    SELECT coin, {pearson("sentiment", "pct_change")} AS correlation,
           regr_slope(pct_change, sentiment) AS slope, regr_intercept(pct_change, sentiment) AS intercept
    FROM changes WHERE position > 1 GROUP BY coin HAVING min(sentiment) < max(sentiment)
)
SELECT * FROM (SELECT coin, count(*) - 1 AS pairs FROM usable GROUP BY coin) LEFT JOIN fits USING (coin)"""

SENTIMENT_SCATTER = f"""
WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}
SELECT coin, floor(greatest(least(sentiment, 1), -1) * 10) / 10 AS sentiment_from, count(*) AS ticks,
       avg(pct_change) AS mean_return, min(pct_change) AS lowest_return, max(pct_change) AS highest_return
FROM changes WHERE position > 1 GROUP BY ALL"""

LIST_COINS = (
    "SELECT DISTINCT coin FROM ticks WHERE isfinite(price) AND price > 0 AND coin <> ''"
)

COIN_HISTORY = f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE} SELECT seq, {TICK_FIELDS}, position FROM changes"

LATEST_PRICE = f"""
WITH {VALID_TICKS_CTE} SELECT coin, last(price ORDER BY timestamp, seq) AS latest_price FROM usable GROUP BY coin"""

MARKET_PANEL = f"""
WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE}
SELECT coin, price AS latest_price, coalesce(delta, 0) AS price_change,
       coalesce(pct_change * 100, 0) AS price_change_pct,
       CASE WHEN position > 1 THEN max(price) OVER w END AS recent_high,
       CASE WHEN position > 1 THEN min(price) OVER w END AS recent_low,
       CASE WHEN position >= 20 THEN rsi END AS rsi, CASE WHEN position >= 20 THEN rsi_zone END AS rsi_signal
FROM framed WINDOW w AS ({TICK_WINDOW_SPEC} ROWS 23 PRECEDING) QUALIFY position = coin_ticks"""

MARKET_SNAPSHOT = (
    f"SELECT coin, latest_price, price_change, price_change_pct FROM ({MARKET_PANEL})"
)

RECENT_HIGH_LOW = f"SELECT coin, recent_high, recent_low FROM ({MARKET_PANEL}) WHERE recent_high IS NOT NULL"

RSI_SIGNAL = f"SELECT coin, rsi, rsi_signal FROM ({MARKET_PANEL})"

_DAILY_CAPS = f"{VALID_TICKS_CTE}, caps AS (SELECT date, coin, avg(market_cap) AS avg_market_cap FROM usable GROUP BY ALL)"

MARKET_CAP_MATRIX = f"""
WITH {_DAILY_CAPS}
SELECT date,
       sum(avg_market_cap) FILTER (coin = 'vorlith') AS vorlith,
       sum(avg_market_cap) FILTER (coin = 'quenzar') AS quenzar,
       sum(avg_market_cap) FILTER (coin = 'brimmok') AS brimmok,
       sum(avg_market_cap) FILTER (coin = 'tessavorn') AS tessavorn,
       sum(avg_market_cap) FILTER (coin = 'ulmaric') AS ulmaric,
       sum(avg_market_cap) FILTER (coin NOT IN ('vorlith', 'quenzar', 'brimmok', 'tessavorn', 'ulmaric')) AS other_coins
FROM caps GROUP BY date"""

DAILY_MARKET_CAP_RANKS = f"""
WITH {_DAILY_CAPS},
ranks AS (
    SELECT *, (row_number() OVER (w ORDER BY avg_market_cap DESC, coin))::INTEGER AS rank,
           CASE WHEN sum(avg_market_cap) OVER w > 0 THEN avg_market_cap / sum(avg_market_cap) OVER w END AS share
    FROM caps WINDOW w AS (PARTITION BY date)
)
SELECT today.*, before.rank - today.rank AS rank_change
FROM ranks AS today LEFT JOIN ranks AS before ON today.coin = before.coin AND today.date = before.date + 1"""

HOURLY_ROLLUP = f"""
WITH {VALID_TICKS_CTE}
SELECT coin, {_HOUR} AS window_start_1h, {_HOUR} + INTERVAL 1 HOUR AS window_end_1h,
       avg(price) AS rolling_avg_1h, count(*) AS ticks
FROM usable GROUP BY ALL"""

SLIDING_24H_ROLLUP = f"""
WITH {VALID_TICKS_CTE},
periods AS (SELECT coin, price, {_HOUR} - to_hours(unnest(range(24))) AS window_start_24h FROM usable)
SELECT coin, window_start_24h, window_start_24h + INTERVAL 24 HOUR AS window_end_24h,
       avg(price) AS rolling_avg_24h, count(*) AS ticks
FROM periods GROUP BY ALL"""

REFRESHED_ROLLUP = f"""
WITH {VALID_TICKS_CTE}, {DECODED_CTE},
feeds AS (
    SELECT coin, timestamp, price, false AS is_new FROM usable
    UNION ALL SELECT coin, timestamp, price, true FROM ({valid_ticks_sql("decoded")})
)
SELECT coin, {_HOUR} AS window_start_1h, count(*) AS ticks, avg(price) AS rolling_avg_1h,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM feeds GROUP BY ALL"""

TICKS_WITH_HOURLY_MEAN = f"""
WITH {VALID_TICKS_CTE}
SELECT seq, coin, timestamp, price, {_HOUR} AS window_start_1h, {_HOUR} + INTERVAL 1 HOUR AS window_end_1h,
       avg(price) OVER (PARTITION BY coin, {_HOUR}) AS rolling_avg_1h
FROM usable"""

DAILY_ACTIVITY = f"""
WITH {VALID_TICKS_CTE},
hours AS (
    SELECT coin, date, {_HOUR} AS hour, count(*) AS n, avg(price) AS mean, sum(price) AS total
    FROM usable WHERE date >= DATE '2024-01-01' GROUP BY ALL
)
SELECT coin, date, sum(n)::BIGINT AS ticks, count(*) AS active_hours, min(mean) AS lowest_avg_1h,
       max(mean) AS highest_avg_1h, sum(total) / sum(n) AS avg_24h
FROM hours GROUP BY ALL"""

CANDLES = f"""
WITH {VALID_TICKS_CTE},
periods AS (
    SELECT *, unnest(['1H', '4H', '1D', '1W', '1M']) AS timeframe,
           unnest([{_HOUR}, to_timestamp(floor(epoch(timestamp) / 14400) * 14400), {utc_floor("day", "timestamp")},
                   {utc_floor("week", "timestamp")}, {utc_floor("month", "timestamp")}]) AS period_start
    FROM usable
)
SELECT timeframe, coin, period_start, first(price ORDER BY timestamp, seq) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY timestamp, seq) AS close,
       last(vol_24h ORDER BY timestamp, seq) AS vol_24h, count(*) AS ticks
FROM periods GROUP BY ALL"""

_INDICATORS = "ma_7 ma_20 ma_50 rsi bb_middle bb_upper bb_lower macd macd_signal macd_histogram".split()

CANDLE_INDICATORS = f"""
WITH RECURSIVE candles AS MATERIALIZED ({CANDLES}),
usable AS (
    SELECT * EXCLUDE (coin), coin AS name, timeframe || coin AS coin, period_start AS timestamp,
           0 AS seq, close AS price
    FROM candles
), {EMA_CTE}
SELECT timeframe, name AS coin, period_start, open, high, low, close,
       {", ".join(f"CASE WHEN coin_ticks >= 20 THEN {name} END AS {name}" for name in _INDICATORS)}
FROM smoothed"""

MARKET_INDEX = f"""
WITH {VALID_TICKS_CTE},
hours AS (SELECT DISTINCT {_HOUR} AS hour_start FROM usable),
prices AS (SELECT coin, timestamp, arg_max(price, seq) AS price FROM usable GROUP BY ALL),
caps AS (SELECT coin, timestamp, arg_max(market_cap, seq) AS cap FROM usable WHERE market_cap > 0 GROUP BY ALL),
grid AS (SELECT *, hour_start + INTERVAL 1 HOUR AS hour_end FROM hours, (SELECT DISTINCT coin FROM usable)),
members AS (
    SELECT hour_start, cap, (closing.price - opening.price) / opening.price AS change FROM grid
    ASOF JOIN caps ON caps.coin = grid.coin AND hour_start > caps.timestamp
    ASOF JOIN prices AS opening ON opening.coin = grid.coin AND hour_start > opening.timestamp
    ASOF JOIN prices AS closing ON closing.coin = grid.coin AND hour_end > closing.timestamp
)
SELECT hour_start, count(cap) AS members, coalesce(sum(cap * change) / sum(cap), 0) AS index_return,
       100 * product(1 + index_return) OVER (ORDER BY hour_start) AS level,
       count(*) FILTER (change > 0) AS advancers, count(*) FILTER (change < 0) AS decliners
FROM hours LEFT JOIN members USING (hour_start) GROUP BY hour_start"""

MARKET_BETAS = f"""
WITH market AS MATERIALIZED ({MARKET_INDEX}), {HOURLY_BARS_CTE}
SELECT coin, count(*) AS hours, regr_slope(hourly_return, index_return) AS beta,
       regr_intercept(hourly_return, index_return) AS alpha, {pearson("hourly_return", "index_return")} AS correlation
FROM bars JOIN market ON hour * 3600 = epoch(hour_start)
WHERE hourly_return IS NOT NULL AND members > 0 GROUP BY coin HAVING hours >= 3"""

HOURLY_PRICE_GRID = f"""
WITH {VALID_TICKS_CTE},
spans AS (
    SELECT *, epoch_us(timestamp) AS since,
           coalesce(lead(epoch_us(timestamp)) OVER ({TICK_WINDOW_SPEC}), epoch_us({AS_OF})) AS until
    FROM usable
),
grid AS (
    SELECT range AS hour_start, epoch_us(range) AS opens, epoch_us(range) + 3600000000 AS ends
    FROM range(TIMESTAMPTZ '2023-12-27 00:00:00+00', {AS_OF}, INTERVAL 1 HOUR)
),
shares AS (
    SELECT *, least(until, ends) - greatest(since, opens) AS stood
    FROM spans JOIN grid ON since < ends AND until >= opens
)
SELECT coin, hour_start, count(*) FILTER (since >= opens) AS ticks, last(price ORDER BY timestamp, seq) AS close,
       sum(price * stood) / sum(stood) AS time_weighted_price
FROM shares GROUP BY ALL"""

CHART_POINTS = f"""
WITH {VALID_TICKS_CTE},
bucketed AS (
    SELECT seq, coin, timestamp, price,
           (500 * (epoch_us(timestamp) - epoch_us(min(timestamp) OVER w))
            // (epoch_us(max(timestamp) OVER w) - epoch_us(min(timestamp) OVER w) + 1))::INTEGER AS bucket
    FROM usable WINDOW w AS (PARTITION BY coin)
)
SELECT * FROM bucketed WINDOW w AS (PARTITION BY coin, bucket)
QUALIFY 1 IN (row_number() OVER (w ORDER BY timestamp, seq), row_number() OVER (w ORDER BY timestamp DESC, seq DESC),
              row_number() OVER (w ORDER BY price, timestamp, seq),
              row_number() OVER (w ORDER BY price DESC, timestamp, seq))"""
