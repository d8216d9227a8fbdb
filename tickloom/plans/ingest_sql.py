"""DuckDB reference SQL for the ingestion and lake maintenance queries."""

from tickloom.plans.inputs_sql import (
    AS_OF,
    DECODED_CTE,
    FILLED_METRICS,
    HISTORY_CTE,
    TICK_FIELDS,
    VALID_TICKS_CTE,
    cleaned_ticks_sql,
    valid_ticks_sql,
    utc_date,
)
from tickloom.plans.market_sql import REPORTS_CTE

DECODED_MESSAGES = f"WITH {DECODED_CTE} SELECT * FROM decoded"

VALID_PRICE_TICKS = "SELECT * FROM ticks WHERE isfinite(price) AND price > 0"

FILLED_TICKS = f"SELECT * REPLACE ({FILLED_METRICS}) FROM ticks"

DATED_TICKS = f"SELECT *, {utc_date('timestamp')} AS date FROM ticks"

HISTORY_RECORDS = f"WITH {HISTORY_CTE} SELECT {TICK_FIELDS} FROM history"

CSV_HISTORY_RECORDS = f"""
WITH history_files AS (FROM main.history_files WHERE path LIKE '%.csv'), {HISTORY_CTE} SELECT {TICK_FIELDS} FROM history"""

JSON_HISTORY_RECORDS = f"""
WITH history_files AS (FROM main.history_files WHERE path LIKE '%.json'), {HISTORY_CTE} SELECT {TICK_FIELDS} FROM history"""

SECOND_RUN_REPORT = f"""
WITH {DECODED_CTE}, {HISTORY_CTE},
sent AS (
    SELECT {TICK_FIELDS} FROM decoded
    UNION ALL SELECT {TICK_FIELDS} FROM history UNION ALL SELECT {TICK_FIELDS} FROM history
),
changes AS (
    SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS pct_change
    FROM ({valid_ticks_sql("sent")}) WINDOW w AS (PARTITION BY coin ORDER BY timestamp, price, sentiment)
), {REPORTS_CTE}
SELECT * FROM reports UNION ALL SELECT 'lake_rows', 1, NULL, count(*) FROM ({cleaned_ticks_sql("sent")})"""

LAKE_SLICE = f"""
SELECT * FROM ({cleaned_ticks_sql("ticks")})
WHERE coin IN ('vorlith', 'quenzar', '007', 'no-such-coin') AND date BETWEEN DATE '2024-01-10' AND DATE '2024-01-30'"""

MERGED_FEEDS = f"""
WITH {DECODED_CTE}, {HISTORY_CTE},
sent AS (SELECT {TICK_FIELDS}, true AS is_live FROM decoded UNION ALL SELECT {TICK_FIELDS}, false FROM history)
SELECT {TICK_FIELDS}, count(*) FILTER (is_live) AS live_copies, count(*) FILTER (NOT is_live) AS history_copies
FROM ({cleaned_ticks_sql("sent")}) GROUP BY ALL"""

TICKS_AFTER_HISTORY_MERGE = f"""
WITH {VALID_TICKS_CTE}, {HISTORY_CTE},
stored AS (SELECT DISTINCT ON (coin, timestamp) {TICK_FIELDS} FROM usable ORDER BY seq DESC),
revised AS (
    SELECT DISTINCT ON (coin, timestamp) {TICK_FIELDS} FROM ({valid_ticks_sql("history")})
    ORDER BY modified_at DESC, price DESC, market_cap DESC, vol_24h DESC, change_24h DESC, sentiment DESC
),
changed AS (FROM revised EXCEPT FROM stored)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changed USING (coin, timestamp)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (coin, timestamp)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (coin, timestamp)"""

COMPACTED_PARTITIONS = f"""
WITH {DECODED_CTE}
SELECT date, coin, count(*) AS ticks, min(seq) AS first_seq, max(seq) AS last_seq, avg(price) AS avg_price,
       ceil(count(*) / 1e6)::BIGINT AS files
FROM ({valid_ticks_sql("decoded")}) GROUP BY ALL"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT seq, decoded.received_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN price IS NULL THEN 'missing_price'
            WHEN NOT isfinite(price) OR price <= 0 THEN 'invalid_price'
            WHEN coalesce(coin, '') = '' THEN 'missing_coin'
            WHEN timestamp IS NULL THEN 'missing_timestamp' END AS reason,
       coalesce(octet_length(value), 0) AS value_bytes
FROM decoded JOIN documents USING (seq) JOIN tick_messages USING (seq) WHERE reason IS NOT NULL"""

TICK_QUALITY = f"""
WITH valid AS (
    SELECT seq,
           (isfinite(market_cap) AND isfinite(vol_24h) AND isfinite(change_24h) AND isfinite(sentiment))
               IS NOT TRUE AS is_filled,
           coin IS NOT NULL AND timestamp IS NOT NULL
               AND row_number() OVER (PARTITION BY coin, timestamp ORDER BY seq) > 1 AS is_repeat,
           coin IS NOT NULL AND timestamp < max(timestamp) OVER (PARTITION BY coin ORDER BY seq) AS is_late
    FROM ticks WHERE isfinite(price) AND price > 0
)
SELECT {utc_date("timestamp")} AS date, coin, count(*) AS received, count(*) - count(is_filled) AS invalid_prices,
       count(*) FILTER (is_filled) AS filled_rows, count(*) FILTER (is_repeat) AS repeated_times,
       count(*) FILTER (is_late) AS out_of_order
FROM ticks LEFT JOIN valid USING (seq) GROUP BY ALL"""

FEED_GAPS = f"""
WITH {VALID_TICKS_CTE},
times AS (
    SELECT coin, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY coin ORDER BY timestamp) AS resumed
    FROM usable
)
SELECT coin, gap_start, coalesce(resumed, {AS_OF}) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, resumed IS NULL AS still_open
FROM times WHERE gap_seconds > 3600"""
