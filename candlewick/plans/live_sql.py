"""DuckDB SQL stating what the jobs in ``live`` return."""

from candlewick.plans.feed_sql import NORMALIZED_SQL, _VALID
from candlewick.plans.profile_sql import IQR_FENCES_EXACT_SQL
from candlewick.plans.replay_sql import LATE_ARRIVALS_SQL, retime_sql
from candlewick.plans.serving_sql import SERVING_CURRENT_SQL, history_sql, oldest_bars_sql, snapshot_sql
from candlewick.plans.sql_fragments import bars_sql, decoded_sql, serving_items_sql

_TOPIC = decoded_sql("kafka_trades", "value", ['"timestamp"', '"partition"', '"offset"'])
_BARS = bars_sql(_TOPIC, 60000)

LIVE_OUTLIER_ALERTS_SQL = f"""
SELECT "partition", "offset", symbol, trade_id, trade_time, price, lo, hi
FROM ({_TOPIC}) JOIN (SELECT symbol, lo, hi FROM ({IQR_FENCES_EXACT_SQL})) USING (symbol)
WHERE price < lo OR price > hi"""

LATE_BAR_CORRECTIONS_SQL = f"""
SELECT b.symbol, window_start, window_end, late_trades, open, high, low, close, volume, trade_count, vwap, avg_price
FROM ({_BARS}) b JOIN (
  SELECT symbol, make_timestamp((trade_time - (((trade_time % 60000) + 60000) % 60000)) * 1000) AS start, count(*) AS late_trades
  FROM ({LATE_ARRIVALS_SQL}) GROUP BY ALL) l ON b.symbol IS NOT DISTINCT FROM l.symbol AND b.window_start = l.start"""

FEED_TO_DASHBOARD_SQL = snapshot_sql(oldest_bars_sql(history_sql(serving_items_sql(
    bars_sql(f"SELECT * FROM ({NORMALIZED_SQL}) WHERE {_VALID}", 60000)))))

MERGE_TRADE_SOURCES_SQL = f"""
SELECT symbol, trade_id, price, quantity, trade_time, buyer_maker, capture_time, in_capture, in_topic
FROM (SELECT *, bool_or(source = 0) OVER trade AS in_capture, bool_or(source = 1) OVER trade AS in_topic,
             row_number() OVER (PARTITION BY symbol, trade_id ORDER BY source, capture_time NULLS LAST, "timestamp", "partition", "offset",
                                price, quantity, trade_time, buyer_maker NULLS FIRST) AS rn
      FROM (SELECT symbol, trade_id, price, quantity, trade_time, buyer_maker, capture_time, 0 AS source,
                   NULL AS "timestamp", NULL AS "partition", NULL AS "offset" FROM captured_trades
            UNION ALL
            SELECT symbol, trade_id, price, quantity, trade_time, buyer_maker, NULL, 1, "timestamp", "partition", "offset" FROM ({_TOPIC}))
      WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL
      WINDOW trade AS (PARTITION BY symbol, trade_id))
WHERE rn = 1"""

OPEN_STREAM_BARS_SQL = (f"SELECT * FROM ({_BARS}) WHERE epoch_us(window_end) // 1000 "
                        f"> (SELECT max(trade_time) FROM ({_TOPIC})) - 30000")

COMPACT_SERVING_TABLE_SQL = SERVING_CURRENT_SQL

RESUME_REPLAY_SQL = f"""
SELECT *, CASE WHEN batch_no < (max(batch_no) OVER () + 1) // 2 THEN 1 ELSE 2 END AS run
FROM ({retime_sql(20.0, with_batches=True, ties=", price NULLS FIRST, quantity NULLS FIRST, buyer_maker NULLS FIRST, capture_time NULLS FIRST")})"""
