"""DuckDB SQL stating what the serving-table jobs return."""

from candlewick.plans.bars_sql import OHLCV_1M_SQL
from candlewick.plans.sql_fragments import serving_items_sql

# The newest version of every bar.
SERVING_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM bar_items)
WHERE rn = 1"""


def history_sql(items: str) -> str:
    """Current items as history rows, missing measures as zero."""
    return f"""
SELECT symbol, window_start,
       coalesce(CAST(open AS DOUBLE), 0.0) AS open, coalesce(CAST(high AS DOUBLE), 0.0) AS high,
       coalesce(CAST(low AS DOUBLE), 0.0) AS low, coalesce(CAST(close AS DOUBLE), 0.0) AS close,
       coalesce(CAST(volume AS DOUBLE), 0.0) AS volume, coalesce(CAST(vwap AS DOUBLE), 0.0) AS vwap,
       coalesce(trade_count, 0) AS trade_count
FROM ({items})"""


_HISTORY = history_sql(SERVING_CURRENT_SQL)

_ROW = "window_start, open, high, low, close, volume, vwap, trade_count"

HISTORY_ROWS_SQL = _HISTORY

DASHBOARD_HISTORY_SQL = f"SELECT {_ROW} FROM ({_HISTORY}) WHERE symbol = upper('qrxusd') ORDER BY window_start LIMIT 60"

BAR_HISTORY_NEWEST_SQL = (f"SELECT * FROM (SELECT {_ROW} FROM ({_HISTORY}) WHERE symbol = upper('qrxusd') "
                          f"ORDER BY window_start DESC LIMIT 60) ORDER BY window_start")


def oldest_bars_sql(rows: str) -> str:
    """Each symbol's oldest 60 history rows."""
    return f"""
SELECT symbol, {_ROW} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS rn FROM ({rows}))
WHERE rn <= 60"""


BAR_HISTORY_ALL_SYMBOLS_SQL = oldest_bars_sql(_HISTORY)


def snapshot_sql(rows: str) -> str:
    return f"""
SELECT symbol, window_start, close, vwap,
       CASE WHEN open <> 0 THEN (close - open) / open * 100 ELSE 0.0 END AS change_pct,
       high, low, volume, trade_count, close >= open AS is_up
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS rn FROM ({rows}))
WHERE rn = 1"""


LATEST_SNAPSHOT_SQL = snapshot_sql(_HISTORY)

DASHBOARD_PANEL_SQL = snapshot_sql(BAR_HISTORY_ALL_SYMBOLS_SQL)

BAR_SERIES_SQL = f"""
SELECT symbol, window_start, strftime(CAST(window_start AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%H:%M') AS label,
       close, vwap, volume, close >= open AS is_up
FROM ({_HISTORY})"""

SERVING_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM bar_items ORDER BY symbol"

SERVING_UPSERT_MERGE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) AS rn FROM (
    SELECT * FROM ({SERVING_CURRENT_SQL})
    UNION ALL
    SELECT *, (SELECT max(batch_id) + 1 FROM bar_items) AS batch_id FROM ({serving_items_sql(OHLCV_1M_SQL)})))
WHERE rn = 1"""

# Current items per symbol and UTC date, with the change from the previous close.
DAILY_MARKET_REPORT_SQL = f"""
SELECT *, CASE WHEN close IS NOT NULL AND prev_close = 0 THEN 0.0
               ELSE (CAST(close AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 END AS change_pct
FROM (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
  FROM (
    SELECT symbol, CAST(window_start[1:10] AS DATE) AS bar_date,
           arg_min(open, window_start) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, window_start) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
           CAST(sum(trade_count) AS BIGINT) AS trade_count,
           sum(CAST(vwap AS DOUBLE) * CAST(volume AS DOUBLE))
             / nullif(sum(CAST(volume AS DOUBLE)) FILTER (vwap IS NOT NULL), 0) AS vwap
    FROM ({SERVING_CURRENT_SQL}) GROUP BY ALL))"""
