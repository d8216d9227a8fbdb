"""DuckDB reference SQL for the account queries."""

from tickloom.plans.inputs_sql import (
    HOURLY_BARS_CTE,
    VALID_TICKS_CTE,
    finite_or,
    utc_date,
)
from tickloom.plans.market_sql import LATEST_PRICE

_OPENING_BALANCE = finite_or("initial_balance", "100000")
_TIME_TEXT = "strftime(timezone('UTC', timestamp), '%H:%M:%S')"

_VALID_TRADES_CTE = """
counted AS (
    SELECT DISTINCT *, CASE type WHEN 'BUY' THEN amount ELSE -amount END AS coins,
           CASE type WHEN 'BUY' THEN -total_usd ELSE total_usd END AS dollars
    FROM trades WHERE type IN ('BUY', 'SELL') AND isfinite(amount) AND isfinite(total_usd)
)"""

POSITIONS = f"""
WITH {_VALID_TRADES_CTE}
SELECT account_id, coin, sum(coins) AS amount, sum(dollars) AS cash_flow, count(*) AS trade_count, max(seq) AS last_seq
FROM counted GROUP BY ALL"""

_PORTFOLIO_CTES = f"""
valued AS (
    SELECT *, amount * coalesce(latest_price, 0) AS value FROM ({POSITIONS}) LEFT JOIN ({LATEST_PRICE}) USING (coin)
),
sums AS (
    SELECT account_id, {_OPENING_BALANCE} AS opening, coalesce(sum(cash_flow), 0) AS flow,
           coalesce(sum(value), 0) AS holdings_value, coalesce(sum(trade_count), 0)::BIGINT AS trade_count
    FROM accounts LEFT JOIN valued USING (account_id) GROUP BY ALL
),
books AS (
    SELECT *, opening + flow AS balance, balance + holdings_value AS total_portfolio_value,
           flow + holdings_value AS total_pnl,
           CASE WHEN opening > 0 THEN total_pnl / opening * 100 ELSE 0 END AS total_pnl_pct
    FROM sums
)"""

CASH_BALANCE = f"WITH {_PORTFOLIO_CTES} SELECT account_id, balance FROM books"

TRADE_COUNT = f"WITH {_PORTFOLIO_CTES} SELECT account_id, trade_count FROM books"

VALUED_HOLDINGS = f"WITH {_PORTFOLIO_CTES} SELECT account_id, coin, amount, latest_price, value FROM valued"

PORTFOLIO_SUMMARY = f"""
WITH {_PORTFOLIO_CTES} SELECT account_id, balance, holdings_value, total_portfolio_value, total_pnl, total_pnl_pct FROM books"""

ALLOCATION = f"""
WITH {_PORTFOLIO_CTES}
SELECT account_id, coin, amount, latest_price, value,
       CASE WHEN total_portfolio_value > 0 THEN value / total_portfolio_value * 100 ELSE 0 END AS allocation
FROM valued JOIN books USING (account_id) WHERE coin IS NOT NULL"""

ACCOUNT_LEADERBOARD = f"""
WITH {_PORTFOLIO_CTES}
SELECT account_id, total_pnl_pct AS return_pct, rank() OVER (ORDER BY round(total_pnl_pct, 4) DESC) AS rank,
       rank / count(*) OVER () AS top_share
FROM books WHERE trade_count > 0"""

DAILY_EQUITY = f"""
WITH {VALID_TICKS_CTE}, {_VALID_TRADES_CTE},
days AS (SELECT range::DATE AS date FROM range(DATE '2023-12-27', DATE '2024-01-31', INTERVAL 1 DAY)),
closes AS (SELECT coin, date, last(price ORDER BY timestamp, seq) AS close FROM usable GROUP BY ALL),
held AS (
    SELECT account_id, coin, date, sum(coins) AS coins, sum(dollars) AS dollars
    FROM counted JOIN days ON {utc_date("timestamp")} <= date GROUP BY ALL
),
totals AS (
    SELECT account_id, held.date, sum(dollars) AS flow, sum(coins * coalesce(close, 0)) AS holdings_value
    FROM held ASOF LEFT JOIN closes ON held.coin = closes.coin AND held.date >= closes.date GROUP BY ALL
)
SELECT account_id, date, {_OPENING_BALANCE} + flow AS cash, holdings_value, cash + holdings_value AS total_value,
       flow + holdings_value AS total_pnl
FROM totals JOIN accounts USING (account_id)"""

ACCOUNT_RISK = f"""
WITH curve AS (
    SELECT account_id, total_value, lag(total_value) OVER by_day AS previous, max(total_value) OVER by_day AS peak,
           CASE WHEN previous > 0 THEN (total_value - previous) / previous END AS change
    FROM ({DAILY_EQUITY}) WINDOW by_day AS (PARTITION BY account_id ORDER BY date)
)
SELECT account_id, count(change) AS days, avg(change) AS mean_daily_return, stddev_samp(change) AS daily_volatility,
       CASE WHEN daily_volatility > 1e-9 THEN mean_daily_return / daily_volatility * sqrt(365) END AS sharpe_ratio,
       max((peak - total_value) / peak) FILTER (peak > 0) AS max_drawdown
FROM curve GROUP BY account_id"""

OPEN_ORDERS = f"""
SELECT DISTINCT account_id, seq, timestamp, {_TIME_TEXT} AS time_text, coin, limit_price, total_usd,
       CASE WHEN isfinite(total_usd) AND isfinite(limit_price) THEN total_usd / nullif(limit_price, 0) END AS amount,
       'PENDING' AS status
FROM order_events AS placed
WHERE type = 'BUY_LIMIT' AND NOT EXISTS (
    FROM order_events WHERE type = 'CANCEL_ALL' AND account_id = placed.account_id AND seq > placed.seq
)"""

COIN_EXPOSURE = f"""
WITH {_PORTFOLIO_CTES},
held AS (
    SELECT coin, count(*) AS holders, sum(amount) AS total, sum(value) AS worth, max(amount) AS largest
    FROM valued WHERE amount > 1e-9 AND coin IS NOT NULL GROUP BY coin
),
waiting AS (
    SELECT coin, count(*) AS orders, sum({finite_or("total_usd")}) AS dollars
    FROM ({OPEN_ORDERS}) WHERE coin IS NOT NULL GROUP BY coin
)
SELECT coin, coalesce(holders, 0) AS holders, coalesce(total, 0) AS held_amount, coalesce(worth, 0) AS held_value,
       largest / total AS top_holder_share, coalesce(orders, 0) AS open_orders, coalesce(dollars, 0) AS open_usd
FROM held FULL JOIN waiting USING (coin)"""

TRADES_AT_MARKET_PRICE = f"""
WITH {VALID_TICKS_CTE},
quotes AS (SELECT coin, timestamp AS tick_timestamp, arg_max(price, seq) AS tick_price FROM usable GROUP BY ALL)
SELECT account_id, seq, trade.coin, total_usd, tick_timestamp, tick_price, total_usd / tick_price AS quantity
FROM (SELECT DISTINCT * FROM trades) AS trade
ASOF LEFT JOIN quotes ON trade.coin = quotes.coin AND timestamp >= tick_timestamp"""

VALUE_AT_RISK = f"""
WITH {_PORTFOLIO_CTES}, {HOURLY_BARS_CTE},
moves AS (SELECT * FROM bars WHERE hourly_return IS NOT NULL),
hours AS (SELECT DISTINCT hour FROM moves),
losses AS (
    SELECT account_id, -sum(value * coalesce(hourly_return, 0)) AS loss
    FROM (FROM valued, hours) LEFT JOIN moves USING (coin, hour) GROUP BY account_id, hour
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= (SELECT ceil(count(*) / 20) FROM hours)
)
SELECT account_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT DISTINCT account_id FROM valued) LEFT JOIN losses USING (account_id) GROUP BY account_id"""

TRADE_SLIPPAGE = f"""
WITH {_VALID_TRADES_CTE}, stated AS (SELECT * REPLACE ({finite_or("price", "NULL")} AS price) FROM counted)
SELECT account_id, count(price) AS priced_trades, count(*) - count(price) AS unpriced_trades,
       count(*) FILTER (abs((price - tick_price) / tick_price) > 0.05::DOUBLE) AS off_market_trades,
       avg((price - tick_price) / tick_price * CASE type WHEN 'BUY' THEN 1 ELSE -1 END) AS mean_slippage,
       sum(coins * (price - tick_price)) AS slippage_usd
FROM stated JOIN ({TRADES_AT_MARKET_PRICE}) USING (account_id, seq) WHERE tick_price IS NOT NULL GROUP BY ALL"""

TRADE_MARKOUTS = f"""
WITH {VALID_TICKS_CTE}, {_VALID_TRADES_CTE},
quotes AS (SELECT coin, timestamp, arg_max(price, seq) AS price FROM usable GROUP BY ALL),
moves AS (
    SELECT account_id, coins, CASE WHEN later.timestamp > known.timestamp THEN later.price - known.price END AS move,
           move / known.price * CASE type WHEN 'BUY' THEN 1 ELSE -1 END AS markout
    FROM counted
    ASOF LEFT JOIN quotes AS known ON counted.coin = known.coin AND counted.timestamp >= known.timestamp
    ASOF LEFT JOIN quotes AS later
        ON counted.coin = later.coin AND counted.timestamp + INTERVAL 1 HOUR >= later.timestamp
)
SELECT account_id, count(*) AS trades, count(move) AS judged_trades, count(*) FILTER (markout > 0) AS well_timed_trades,
       avg(markout) AS mean_markout, sum(coins * move) AS markout_usd
FROM moves GROUP BY account_id"""

LEDGER_AUDIT = f"""
WITH {_VALID_TRADES_CTE}
SELECT account_id, seq, coin, type,
       {_OPENING_BALANCE} + coalesce(sum(dollars) OVER (
           PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cash_before,
       coalesce(sum(coins) OVER (
           PARTITION BY account_id, coin ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS position_before,
       type = 'BUY' AND total_usd - cash_before > 1e-9 * abs(total_usd) AS overdrawn,
       type = 'SELL' AND amount - position_before > 1e-9 * abs(amount) AS oversold
FROM counted LEFT JOIN accounts USING (account_id)"""

REALIZED_PNL = f"""
WITH {_VALID_TRADES_CTE},
lots AS (
    SELECT *, total_usd / amount AS unit, sum(amount) OVER (PARTITION BY account_id, coin, type ORDER BY seq) AS upto
    FROM counted WHERE amount > 0 AND coin IS NOT NULL
),
pairings AS (
    SELECT account_id, coin, buy.unit AS cost, sale.unit AS proceeds,
           least(buy.upto, sale.upto) - greatest(buy.upto - buy.amount, sale.upto - sale.amount) AS quantity
    FROM lots AS buy JOIN lots AS sale USING (account_id, coin)
    WHERE buy.type = 'BUY' AND sale.type = 'SELL' AND quantity > 0
),
matched AS (
    SELECT account_id, coin, sum(quantity) AS units, sum(quantity * (proceeds - cost)) AS profit,
           sum(quantity * cost) AS spent
    FROM pairings GROUP BY ALL
),
bought AS (
    SELECT account_id, coin, sum(greatest(coins, 0)) AS all_units,
           coalesce(sum(total_usd) FILTER (type = 'BUY'), 0) AS all_spent
    FROM lots GROUP BY ALL
)
SELECT account_id, coin, coalesce(units, 0) AS matched_amount, coalesce(profit, 0) AS realized_pnl,
       all_units - matched_amount AS open_amount, all_spent - coalesce(spent, 0) AS open_cost
FROM bought LEFT JOIN matched USING (account_id, coin)"""

RECENT_TRADES = f"""
WITH newest AS (
    SELECT * FROM (SELECT DISTINCT * FROM trades)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) <= 10
)
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY seq))::INTEGER AS position, seq,
       {_TIME_TEXT} AS time_text, coin, type, amount, price
FROM newest"""

LIMIT_ORDER_FIRST_TOUCH = f"""
WITH {VALID_TICKS_CTE},
placed AS MATERIALIZED (
    SELECT DISTINCT *, (
        SELECT arg_min(timestamp, seq) FROM order_events
        WHERE type = 'CANCEL_ALL' AND account_id = event.account_id AND seq > event.seq
    ) AS cancelled_at
    FROM order_events AS event WHERE type = 'BUY_LIMIT'
),
touches AS (
    SELECT account_id, placed.seq, min(tick.timestamp) AS touched_at,
           arg_min(price, (tick.timestamp, tick.seq)) AS touch_price
    FROM placed JOIN usable AS tick USING (coin)
    WHERE isfinite(limit_price) AND price <= limit_price AND tick.timestamp > placed.timestamp
      AND (cancelled_at IS NULL OR tick.timestamp < cancelled_at)
    GROUP BY ALL
)
SELECT account_id, seq, coin, limit_price, cancelled_at, touched_at, touch_price
FROM placed LEFT JOIN touches USING (account_id, seq)"""
