"""DuckDB SQL stating what the capture profiling jobs return."""

from candlewick.plans.sql_fragments import decoded_sql, exact_quantile_sql

_COLUMNS = ["symbol", "price", "quantity", "trade_time", "buyer_maker", "trade_id", "capture_time"]

OVERVIEW_SQL = """
SELECT count(*) AS records,
       count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS symbols,
       min(trade_time) AS earliest, max(trade_time) AS latest,
       (max(trade_time) - min(trade_time)) / 1000.0 AS span_sec,
       (max(trade_time) - min(trade_time)) / 1000.0 / 60.0 AS span_min
FROM captured_trades"""

SYMBOL_STATS_SQL = """
SELECT symbol, count(*) AS records, count(DISTINCT trade_id) AS unique_trades,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       stddev_samp(price) AS stddev_price, avg(quantity) AS avg_qty
FROM captured_trades GROUP BY symbol"""

SYMBOL_LIST_SQL = "SELECT DISTINCT symbol FROM captured_trades ORDER BY symbol NULLS FIRST"

_UNIQUE = "(SELECT count(*) FROM (SELECT DISTINCT trade_id, symbol FROM captured_trades))"

DUPLICATE_STATS_SQL = f"""
SELECT total, "unique", total - "unique" AS duplicates,
       CASE WHEN total > 0 THEN 100.0 * (total - "unique") / total ELSE 0.0 END AS duplicate_pct
FROM (SELECT count(*) AS total, {_UNIQUE} AS "unique" FROM captured_trades)"""

DUPLICATE_TRADES_SQL = f"""
SELECT symbol, trade_id, count(*) AS copies,
       count(DISTINCT row({', '.join(_COLUMNS)})) AS distinct_rows,
       min(capture_time) AS first_capture, max(capture_time) AS last_capture
FROM captured_trades GROUP BY symbol, trade_id HAVING count(*) > 1"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, count(*) = count({c}) AS is_clean "
    f"FROM captured_trades" for c in _COLUMNS)

_QUARTILES = exact_quantile_sql("SELECT * FROM captured_trades", "price", ["symbol"],
                                [(0.25, "q1"), (0.5, "median"), (0.75, "q3")])

IQR_FENCES_EXACT_SQL = f"""
SELECT symbol, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
FROM ({_QUARTILES})"""

OUTLIER_ROWS_SQL = f"""
SELECT t.*, f.lo, f.hi FROM captured_trades t JOIN ({IQR_FENCES_EXACT_SQL}) f ON t.symbol = f.symbol
WHERE t.price < f.lo OR t.price > f.hi"""

OUTLIER_COUNTS_SQL = f"""
SELECT f.symbol, count(*) FILTER (WHERE t.price < f.lo OR t.price > f.hi) AS outliers
FROM ({IQR_FENCES_EXACT_SQL}) f LEFT JOIN captured_trades t ON t.symbol = f.symbol GROUP BY f.symbol"""

TRADE_LAG_SQL = ("SELECT symbol, trade_id, trade_time, capture_time, capture_time - trade_time AS lag_ms "
                 "FROM captured_trades")

_LAGS = ("SELECT capture_time - trade_time AS lag FROM captured_trades "
         "WHERE capture_time IS NOT NULL AND trade_time IS NOT NULL")
_LAG_Q = exact_quantile_sql(_LAGS, "lag", [], [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")])

LAG_STATS_EXACT_SQL = f"""
SELECT a.avg_lag, q.p50, q.p95, q.p99
FROM (SELECT avg(lag) AS avg_lag FROM ({_LAGS})) a, ({_LAG_Q}) q"""

_OUTLIER_TOTAL = f"(SELECT coalesce(sum(outliers), 0) FROM ({OUTLIER_COUNTS_SQL}))"

QUALITY_SCORE_SQL = f"""
SELECT total, "unique", outliers, uniqueness, outlier_free,
       100.0 * (0.4 * 1.0 + 0.3 * uniqueness + 0.3 * outlier_free) AS score
FROM (SELECT total, "unique", outliers,
             CASE WHEN total > 0 THEN "unique" / total ELSE 1.0 END AS uniqueness,
             CASE WHEN total > 0 THEN 1.0 - outliers / total ELSE 1.0 END AS outlier_free
      FROM (SELECT count(*) AS total, {_UNIQUE} AS "unique", {_OUTLIER_TOTAL} AS outliers FROM captured_trades))"""

_CELLS = " + ".join(f"count({c})" for c in _COLUMNS)

QUALITY_SCORE_MEASURED_SQL = f"""
SELECT total, completeness, uniqueness, outlier_free,
       100.0 * (0.4 * 1.0 + 0.3 * uniqueness + 0.3 * outlier_free) AS score,
       100.0 * (0.4 * completeness + 0.3 * uniqueness + 0.3 * outlier_free) AS score_measured
FROM (SELECT total,
             CASE WHEN total > 0 THEN cells / (7.0 * total) ELSE 1.0 END AS completeness,
             CASE WHEN total > 0 THEN "unique" / total ELSE 1.0 END AS uniqueness,
             CASE WHEN total > 0 THEN 1.0 - outliers / total ELSE 1.0 END AS outlier_free
      FROM (SELECT count(*) AS total, {_CELLS} AS cells, {_UNIQUE} AS "unique", {_OUTLIER_TOTAL} AS outliers
            FROM captured_trades))"""

_NULL_COLUMNS = " + ".join(f"(CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)" for c in _COLUMNS)

PROFILE_CAPTURE_SQL = f"""
SELECT records, symbols, span_sec, records - "unique" AS duplicates,
       CASE WHEN records > 0 THEN 100.0 * (records - "unique") / records ELSE 0.0 END AS duplicate_pct,
       CAST(null_columns AS INTEGER) AS null_columns, outliers,
       l.avg_lag AS lag_avg, l.p50 AS lag_p50, l.p95 AS lag_p95, l.p99 AS lag_p99,
       CASE WHEN records > 0
            THEN 100.0 * (0.4 + 0.3 * "unique" / records + 0.3 * (1.0 - outliers / records)) ELSE 100.0 END AS score
FROM (SELECT count(*) AS records,
             count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS symbols,
             (max(trade_time) - min(trade_time)) / 1000.0 AS span_sec,
             {_UNIQUE} AS "unique", {_NULL_COLUMNS} AS null_columns, {_OUTLIER_TOTAL} AS outliers
      FROM captured_trades) s, ({LAG_STATS_EXACT_SQL}) l"""

CAPTURE_THROUGHPUT_SQL = """
SELECT make_timestamp((capture_time - (((capture_time % 60000) + 60000) % 60000)) * 1000) AS minute,
       count(*) AS records
FROM captured_trades WHERE capture_time IS NOT NULL GROUP BY 1"""


def _delivery_sql(lags: str) -> str:
    q = exact_quantile_sql(lags, "lag_ms", [], [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")])
    return f"""
SELECT a.records, a.avg_lag_ms, q.p50, q.p95, q.p99, a.max_lag_ms
FROM (SELECT count(*) AS records, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms FROM ({lags})) a, ({q}) q"""


KAFKA_DELIVERY_LAG_SQL = _delivery_sql(
    "SELECT epoch_us(\"timestamp\") // 1000 - trade_time AS lag_ms FROM ("
    + decoded_sql("kafka_trades", "value", ['"timestamp"']) + ") WHERE trade_time IS NOT NULL")

REPLAY_DELIVERY_LATENCY_SQL = _delivery_sql(
    "SELECT epoch_us(approximateArrivalTimestamp) // 1000 - trade_time AS lag_ms FROM ("
    + decoded_sql("kinesis_records", "data", ["approximateArrivalTimestamp"], [("trade_time", "bigint")])
    + ") WHERE trade_time IS NOT NULL")

# Runs of absent trade ids between a symbol's captured ids.
MISSED_TRADES_SQL = """
SELECT symbol, before_id + 1 AS first_id, trade_id - 1 AS last_id, trade_id - before_id - 1 AS missed,
       before_time AS from_time, latest AS to_time
FROM (SELECT *, lag(trade_id) OVER w AS before_id, lag(earliest) OVER w AS before_time
      FROM (SELECT symbol, trade_id, min(trade_time) AS earliest, max(trade_time) AS latest
            FROM captured_trades WHERE trade_id IS NOT NULL GROUP BY symbol, trade_id)
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_id))
WHERE trade_id - before_id > 1"""
