"""DuckDB SQL for the results of the jobs on price moves."""

from __future__ import annotations

from candlewick.plans.profile_sql import IQR_FENCES_EXACT_SQL

_SOUND = f"""
SELECT t.* FROM captured_trades t JOIN ({IQR_FENCES_EXACT_SQL}) f ON t.symbol = f.symbol
WHERE t.price BETWEEN f.lo AND f.hi"""

PRICE_AFTER_TRADES_SQL = f"""
WITH sound AS ({_SOUND} AND t.price > 0),
points AS (SELECT symbol, trade_time, last(price ORDER BY trade_id NULLS FIRST, price) AS later FROM sound GROUP BY ALL)
SELECT s.symbol, s.buyer_maker, count(*) AS trades, round(avg((p.later - s.price) / s.price * 100), 9) AS avg_change_pct
FROM sound s ASOF JOIN points p ON s.symbol = p.symbol AND s.trade_time + 60000 >= p.trade_time
GROUP BY s.symbol, s.buyer_maker"""

RETURN_CORRELATIONS_SQL = f"""
WITH closes AS (SELECT symbol, trade_time // 3600000 AS hour, last(price ORDER BY trade_time, trade_id NULLS FIRST, price) AS close
                FROM ({_SOUND}) GROUP BY ALL),
returns AS (SELECT c.symbol, c.hour, c.close / b.close - 1 AS r FROM closes c JOIN closes b ON c.symbol = b.symbol AND c.hour = b.hour + 1
            WHERE c.close > 0 AND b.close > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol HAVING count(*) >= 3"""
