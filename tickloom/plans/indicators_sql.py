"""DuckDB reference SQL for the technical indicator, signal and risk queries."""

from tickloom.plans.inputs_sql import (
    ALERTS_CTE,
    PRICE_CHANGES_CTE,
    ROLLING_INDICATORS_CTE,
    TICK_WINDOW_SPEC,
    EMA_CTE,
    VALID_TICKS_CTE,
)

_POINT_COLUMNS = "seq, coin, timestamp, price"


def _null_below_min_ticks(*columns: str, **aliased_exprs: str) -> str:
    exprs = {column: column for column in columns} | aliased_exprs
    return ", ".join(
        f"CASE WHEN coin_ticks >= 20 THEN {expr} END AS {alias}"
        for alias, expr in exprs.items()
    )


TECHNICAL_INDICATORS = f"""
WITH RECURSIVE {VALID_TICKS_CTE}, {EMA_CTE}
SELECT seq, coin, position, timestamp, price,
       {_null_below_min_ticks("ma_7", "ma_20", "ma_50", "rsi", "bb_middle", "bb_upper", "bb_lower")},
       {_null_below_min_ticks("macd", "macd_signal", "macd_histogram")}
FROM smoothed"""

CHART_SERIES = f"""
WITH RECURSIVE {VALID_TICKS_CTE}, {EMA_CTE}
SELECT {_POINT_COLUMNS}, vol_24h, {_null_below_min_ticks("ma_7", "ma_20", "bb_upper", "bb_lower", "rsi")},
       {_null_below_min_ticks(macd="adjusted_macd", macd_signal="adjusted_signal")},
       {_null_below_min_ticks(macd_histogram="adjusted_macd - adjusted_signal")}
FROM smoothed"""

PRICE_CHANGE = f"WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE} SELECT {_POINT_COLUMNS}, delta, pct_change FROM changes"

MOVING_AVERAGES = f"WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE} SELECT {_POINT_COLUMNS}, ma_7, ma_20, ma_50 FROM framed"

RSI = f"WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE} SELECT {_POINT_COLUMNS}, rsi FROM framed"

BOLLINGER_BANDS = f"WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE} SELECT {_POINT_COLUMNS}, bb_middle, bb_upper, bb_lower FROM framed"

MACD = f"WITH RECURSIVE {VALID_TICKS_CTE}, {EMA_CTE} SELECT {_POINT_COLUMNS}, macd, macd_signal, macd_histogram FROM smoothed"

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {VALID_TICKS_CTE}, {EMA_CTE}
SELECT {_POINT_COLUMNS}, ema_12, ema_26, ema_adjusted_12, ema_adjusted_26 FROM smoothed"""

VOLATILITY = f"""
WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE}
SELECT {_POINT_COLUMNS},
       CASE WHEN position > 20 THEN stddev_samp(pct_change) OVER ({TICK_WINDOW_SPEC} ROWS 19 PRECEDING) END AS volatility
FROM changes"""

PRICE_ANOMALIES = f"""
WITH {VALID_TICKS_CTE}
SELECT {_POINT_COLUMNS}, avg(price) OVER w AS baseline_mean, stddev_samp(price) OVER w AS baseline_stddev,
       (price - baseline_mean) / baseline_stddev AS z_score
FROM usable WINDOW w AS ({TICK_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND min(price) OVER w < max(price) OVER w AND abs(z_score) > 3"""

TRADE_ALERTS = f"WITH {VALID_TICKS_CTE}, {ALERTS_CTE} SELECT * FROM alerts"

INDICATOR_CROSSOVERS = f"""
WITH RECURSIVE {VALID_TICKS_CTE}, {EMA_CTE},
gaps AS (
    SELECT {_POINT_COLUMNS}, position, unnest(['ma', 'macd']) AS indicator, unnest([ma_7 - ma_20, macd_histogram]) AS gap
    FROM smoothed
)
SELECT {_POINT_COLUMNS}, indicator, CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction
FROM gaps WHERE abs(gap) > 1e-9 * price
QUALIFY position >= 20 AND sign(gap) <> lag(sign(gap)) OVER (PARTITION BY coin, indicator ORDER BY position)"""

CROSSOVER_RETURNS = f"""
WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE},
signals AS (
    SELECT *, position >= 20 AND ma_7 - ma_20 > 1e-9 * price AS wanted, lag(wanted, 1, false) OVER ({TICK_WINDOW_SPEC}) AS held
    FROM framed
)
SELECT coin, count(*) FILTER (wanted AND NOT held) AS entries, count(*) FILTER (held) AS ticks_held,
       coalesce(product(1 + pct_change) FILTER (held), 1) - 1 AS signal_return,
       arg_max(price, position) / arg_min(price, position) - 1 AS holding_return
FROM signals GROUP BY coin"""

BOLLINGER_BREAKOUTS = f"""
WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE},
sides AS (
    SELECT *, CASE WHEN price - bb_upper > 1e-9 * price THEN 'above'
                   WHEN bb_lower - price > 1e-9 * price THEN 'below' END AS side
    FROM framed
),
runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY coin, side ORDER BY position) AS run
    FROM sides WHERE side IS NOT NULL
)
SELECT arg_min(seq, position) AS first_seq, coin, side, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS ticks, CASE side WHEN 'above' THEN max(price) ELSE min(price) END AS extreme_price
FROM runs GROUP BY coin, side, run"""

RSI_SIGNAL_OUTCOMES = f"""
WITH {VALID_TICKS_CTE}, {ROLLING_INDICATORS_CTE},
firsts AS (SELECT coin, epoch_us(timestamp) AS micros, arg_min(price, seq) AS later FROM usable GROUP BY ALL),
readings AS (SELECT *, unnest([1, 24]) AS horizon_hours FROM framed WHERE position >= 14)
SELECT readings.coin, rsi_zone AS signal, horizon_hours, count(*) AS outcomes,
       avg((later - price) / price) AS mean_return, avg((later > price)::INTEGER) AS share_up
FROM readings ASOF JOIN firsts
  ON readings.coin = firsts.coin AND epoch_us(timestamp) + horizon_hours * 3600000000 <= micros
GROUP BY ALL"""

TRAILING_24H_STATS = f"""
WITH {VALID_TICKS_CTE},
lasts AS (SELECT coin, epoch_us(timestamp) AS micros, arg_max(price, seq) AS base FROM usable GROUP BY ALL)
SELECT seq, usable.coin, timestamp, price, max(price) OVER w AS high_24h, min(price) OVER w AS low_24h,
       100 * (price - base) / base AS own_change_24h, change_24h AS vendor_change_24h
FROM usable ASOF LEFT JOIN lasts ON usable.coin = lasts.coin AND epoch_us(timestamp) - 86400000000 >= micros
WINDOW w AS (PARTITION BY usable.coin ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING)"""

MAX_DRAWDOWN = f"""
WITH {VALID_TICKS_CTE}, {PRICE_CHANGES_CTE},
falls AS (SELECT *, max(price) OVER ({TICK_WINDOW_SPEC}) AS peak, (peak - price) / peak AS drawdown FROM changes),
troughs AS (
    SELECT coin, drawdown, peak AS peak_price,
           (SELECT min(timestamp) FROM changes AS c WHERE c.coin = worst.coin AND c.price = peak) AS peak_at,
           price AS trough_price, timestamp AS trough_at,
           (SELECT min(timestamp) FROM changes AS c
            WHERE c.coin = worst.coin AND c.position > worst.position AND c.price >= peak) AS recovered_at
    FROM (SELECT DISTINCT ON (coin) * FROM falls WHERE drawdown > 0 ORDER BY drawdown DESC, position) AS worst
)
SELECT coin, coalesce(drawdown, 0) AS max_drawdown, troughs.* EXCLUDE (coin, drawdown)
FROM (SELECT DISTINCT coin FROM usable) LEFT JOIN troughs USING (coin)"""
