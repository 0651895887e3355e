"""DuckDB SQL stating what the batch bar jobs return."""

from candlewick.plans.sql_fragments import bars_sql, decoded_sql, serving_items_sql

# One-minute bars over every captured trade.
OHLCV_1M_SQL = bars_sql("SELECT * FROM captured_trades", 60000)

# One-hour bars over every captured trade.
OHLCV_1H_SQL = bars_sql("SELECT * FROM captured_trades", 3600000)

# Captures of one trade reduced to the earliest captured copy, then one-minute bars.
OHLCV_1M_DEDUPED_SQL = bars_sql(
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id, symbol "
    "ORDER BY capture_time NULLS LAST) AS rn FROM captured_trades) WHERE rn = 1", 60000)

# One-minute bars over the decoded trade topic.
KAFKA_BATCH_BARS_SQL = bars_sql(decoded_sql("kafka_trades", "value", []), 60000)

# One-minute bars of the capture as serving items.
SERVING_ITEMS_SQL = serving_items_sql(OHLCV_1M_SQL)

# One-minute bars with their UTC date, as archived.
ARCHIVE_BARS_BY_DATE_SQL = f"SELECT *, CAST(window_start AS DATE) AS bar_date FROM ({OHLCV_1M_SQL})"

# Bars of the newest UTC day.
ARCHIVE_LATEST_DAY_SQL = (f"SELECT * FROM ({ARCHIVE_BARS_BY_DATE_SQL}) "
                          f"WHERE bar_date = (SELECT max(bar_date) FROM ({ARCHIVE_BARS_BY_DATE_SQL}))")

# Per symbol: traded minutes, minutes from first to last traded minute, covered share.
SYMBOL_MINUTE_COVERAGE_SQL = """
SELECT symbol, count(DISTINCT m) AS active_minutes, max(m) - min(m) + 1 AS span_minutes,
       count(DISTINCT m) / (max(m) - min(m) + 1) AS coverage
FROM (SELECT symbol, floor(trade_time / 60000) AS m FROM captured_trades WHERE trade_time IS NOT NULL)
GROUP BY symbol"""

# Per symbol: the longest run of untraded minutes inside its span (earliest on ties),
# its first minute, and the number of such runs.
SYMBOL_MINUTE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT symbol, CAST(floor(trade_time / 60000) AS BIGINT) AS minute
           FROM captured_trades WHERE trade_time IS NOT NULL),
     g AS (SELECT symbol, minute, lag(minute) OVER (PARTITION BY symbol ORDER BY minute) AS prev FROM m),
     d AS (SELECT symbol, prev, minute - prev - 1 AS gap FROM g WHERE prev IS NOT NULL AND minute - prev - 1 > 0),
     s AS (SELECT symbol, max(gap) AS longest, count(*) AS gaps FROM d GROUP BY symbol),
     f AS (SELECT d.symbol, min(d.prev) AS prev FROM d JOIN s ON d.symbol = s.symbol AND d.gap = s.longest
           GROUP BY d.symbol)
SELECT a.symbol, coalesce(s.longest, 0) AS longest_gap_minutes,
       make_timestamp((f.prev + 1) * 60000 * 1000) AS gap_start, coalesce(s.gaps, 0) AS gaps
FROM (SELECT DISTINCT symbol FROM m) a LEFT JOIN s ON a.symbol = s.symbol LEFT JOIN f ON a.symbol = f.symbol"""
