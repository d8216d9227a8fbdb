"""Expected output of the streaming jobs after all input is processed, expressed as batch DuckDB SQL."""

from tickloom.plans.feeds_sql import POLLS, SCORED_ARCHIVE
from tickloom.plans.inputs_sql import (
    ALERTS_CTE,
    PRICE_CHANGES_CTE,
    DECODED_CTE,
    TICK_WINDOW_SPEC,
    EMA_CTE,
    TICK_FIELDS,
    cleaned_ticks_sql,
    valid_ticks_sql,
    utc_floor,
)

_LIVE_TICKS_CTE = f"{DECODED_CTE}, usable AS ({valid_ticks_sql('decoded')})"
_ON_TIME_TICKS_CTE = f"{DECODED_CTE}, usable AS ({valid_ticks_sql('decoded')} AND abs(epoch_us(received_at) - epoch_us(timestamp)) <= 600e6)"

INGESTED_LAKE = f"WITH {DECODED_CTE} SELECT seq, {TICK_FIELDS}, date FROM ({cleaned_ticks_sql('decoded')})"

INGESTED_PARTITIONS = f"""
SELECT date, coin, count(*) AS ticks, count(DISTINCT seq) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({INGESTED_LAKE}) GROUP BY ALL"""

DEBUG_TAP_MESSAGES = f"WITH {DECODED_CTE} SELECT seq, {TICK_FIELDS} FROM decoded"

DISTINCT_TICKS = f"SELECT DISTINCT {TICK_FIELDS} FROM ({INGESTED_LAKE})"

LIVE_INDICATORS = f"""
WITH RECURSIVE {_ON_TIME_TICKS_CTE}, {EMA_CTE}
SELECT seq, coin, timestamp, price, ma_7, ma_20, ma_50, rsi, bb_upper, bb_lower, macd, macd_signal, macd_histogram
FROM smoothed"""

LIVE_ALERTS = f"WITH {_ON_TIME_TICKS_CTE}, {ALERTS_CTE} SELECT * FROM alerts"

LIVE_ROLLUPS = f"""
WITH {_LIVE_TICKS_CTE},
periods AS (
    SELECT *, unnest([1, 24]) AS hours,
           unnest([{utc_floor("hour", "timestamp")}, {utc_floor("day", "timestamp")}]) AS window_start
    FROM usable
)
SELECT hours || 'h' AS period, coin, window_start, window_start + to_hours(hours) AS window_end,
       avg(price) AS rolling_avg, count(*) AS ticks
FROM periods GROUP BY ALL"""

CLOSED_CANDLES = f"""
WITH {_LIVE_TICKS_CTE}
SELECT coin, to_timestamp(floor(epoch(timestamp) / 900) * 900) AS period_start,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, last(vol_24h ORDER BY timestamp, seq) AS vol_24h,
       count(*) AS ticks, received_at > period_start + INTERVAL 25 MINUTE AS is_late
FROM usable GROUP BY ALL"""


def _dashboard_sql(refresh_number: int, load_filter: str) -> str:
    indicator_columns = {
        "rsi": "rsi",
        "rsi_signal": "rsi_zone",
        "ma_20": "ma_20",
        "bb_upper": "bb_upper",
    }
    indicator_columns |= {"bb_lower": "bb_lower", "macd": "adjusted_macd"}
    return f"""(
WITH RECURSIVE {DECODED_CTE}, usable AS ({valid_ticks_sql("decoded")} AND {load_filter}), {EMA_CTE},
raised AS (WITH {ALERTS_CTE} SELECT coin, count(*) AS alerts FROM alerts GROUP BY coin)
SELECT {refresh_number} AS refresh, coin, coin_ticks AS ticks, price AS latest_price,
       coalesce(pct_change * 100, 0) AS price_change_pct,
       CASE WHEN position > 1 THEN max(price) OVER w END AS recent_high,
       CASE WHEN position > 1 THEN min(price) OVER w END AS recent_low,
       {", ".join(f"CASE WHEN position >= 20 THEN {source} END AS {name}" for name, source in indicator_columns.items())},
       coalesce(alerts, 0) AS alerts
FROM smoothed LEFT JOIN raised USING (coin) WINDOW w AS ({TICK_WINDOW_SPEC} ROWS 23 PRECEDING) QUALIFY position = coin_ticks)"""


_FIRST_LOAD_FILTER = "received_at < TIMESTAMPTZ '2024-01-30 00:00:00+00'"

DASHBOARD_REFRESHES = (
    f"{_dashboard_sql(1, _FIRST_LOAD_FILTER)} UNION ALL {_dashboard_sql(2, 'true')}"
)

PRICE_BOARD = f"""
WITH {_LIVE_TICKS_CTE}, {PRICE_CHANGES_CTE}
SELECT coin, seq, timestamp, price AS latest_price, coalesce(delta, 0) AS price_change,
       coalesce(pct_change * 100, 0) AS price_change_pct
FROM changes WHERE position = coin_ticks"""

POLL_PRICES = f"WITH {POLLS} SELECT coin, polled_at, aggregator_price, exchange_price, price FROM polls"

HOURLY_SENTIMENT = f"""
WITH {SCORED_ARCHIVE}
SELECT coin, {utc_floor("hour", "created")} AS hour_start, count(*) AS posts, avg(sentiment) AS mean_sentiment,
       count(*) FILTER (sentiment > 0.2) AS positive, count(*) FILTER (sentiment < -0.2) AS negative
FROM scored WHERE created IS NOT NULL GROUP BY ALL"""
