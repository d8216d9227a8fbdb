"""Expected results of the co-movement queries, expressed in DuckDB SQL. The ML models have no exact expected result."""

from tickloom.plans.inputs_sql import HOURLY_BARS_CTE, pearson

SENTIMENT_LEAD_LAG = f"""
WITH {HOURLY_BARS_CTE}
SELECT coin, (moved.hour - felt.hour)::INTEGER AS lag_hours, count(*) AS pairs,
       {pearson("felt.sentiment", "moved.hourly_return", "1e-12")} AS correlation
FROM bars AS felt JOIN bars AS moved USING (coin)
WHERE abs(moved.hour - felt.hour) <= 6 AND moved.hourly_return IS NOT NULL
GROUP BY ALL HAVING pairs >= 3"""

RETURN_CORRELATIONS = f"""
WITH {HOURLY_BARS_CTE}
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS hours,
       {pearson("a.hourly_return", "b.hourly_return")} AS correlation
FROM bars AS a JOIN bars AS b ON a.hour = b.hour AND a.coin < b.coin
WHERE a.hourly_return IS NOT NULL AND b.hourly_return IS NOT NULL
GROUP BY ALL HAVING hours >= 3"""

CORRELATED_COIN_GROUPS = f"""
WITH RECURSIVE {HOURLY_BARS_CTE},
linked AS MATERIALIZED (
    SELECT unnest([coin_a, coin_b]) AS coin, unnest([coin_b, coin_a]) AS neighbour
    FROM ({RETURN_CORRELATIONS}) WHERE hours >= 24 AND correlation > 0.5
),
reached(coin, member) AS (
    SELECT DISTINCT coin, coin FROM usable
    UNION
    SELECT reached.coin, neighbour FROM reached JOIN linked ON member = linked.coin
)
SELECT coin, min(member) AS group_coin, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.coin = reached.coin) AS links
FROM reached GROUP BY coin"""
