"""DuckDB SQL stating what the replay jobs return."""

from candlewick.plans.sql_fragments import decoded_sql

_ORDER = "coalesce(capture_time, trade_time), trade_time, trade_id NULLS FIRST, symbol NULLS FIRST"
_START_MS = 1773100800000

TRADE_GAPS_SQL = f"SELECT *, trade_time - lag(trade_time) OVER (ORDER BY {_ORDER}) AS gap_ms FROM captured_trades"


def retime_sql(speed: float, start_ms: int = _START_MS, with_batches: bool = False, ties: str = "") -> str:
    """Retimed capture: counted gaps (0 < gap / speed < 5000) summed in arrival order."""
    batch = ", (pos - 1) // 500 AS batch_no" if with_batches else ""
    return f"""
SELECT symbol, price, quantity,
       {start_ms} + CAST(floor(sum(counted) OVER (ORDER BY pos) / {speed}) AS BIGINT) AS trade_time,
       buyer_maker, trade_id, capture_time{batch}
FROM (SELECT *, CASE WHEN gap / {speed} > 0 AND gap / {speed} < 5000 THEN gap ELSE 0 END AS counted
      FROM (SELECT *, trade_time - lag(trade_time) OVER (ORDER BY {_ORDER}{ties}) AS gap,
                   row_number() OVER (ORDER BY {_ORDER}{ties}) AS pos
            FROM captured_trades))"""


RETIME_TRADES_SQL = retime_sql(2.0)
RETIME_TRADES_FAST_SQL = retime_sql(20.0)
REPLAY_CAPTURE_KAFKA_SQL = retime_sql(2.0)
REPLAY_CAPTURE_KINESIS_SQL = retime_sql(20.0, with_batches=True)

LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", symbol, trade_id, trade_time, seen - trade_time AS lateness_ms
FROM (SELECT *, max(trade_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM ({decoded_sql("kafka_trades", "value", ['"timestamp"', '"partition"', '"offset"'])}))
WHERE trade_time IS NOT NULL
  AND trade_time - (((trade_time % 60000) + 60000) % 60000) + 60000 <= seen - 30000"""

# Trades a one-minute-trigger stream drops: window end <= (max trade time of minutes
# up to two before) - 30 s.
LATE_TRADE_DROPS_SQL = f"""
WITH r AS (SELECT *, (epoch_us("timestamp") // 1000) // 60000 AS micro_batch
           FROM ({decoded_sql("kafka_trades", "value", ['"timestamp"'])})),
     b AS (SELECT micro_batch, max(max(trade_time)) OVER (ORDER BY micro_batch
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000 AS wm
           FROM r GROUP BY micro_batch)
SELECT count(r.trade_time) AS trades,
       count(*) FILTER (WHERE r.trade_time IS NOT NULL
                          AND r.trade_time - (((r.trade_time % 60000) + 60000) % 60000) + 60000 <= b.wm) AS dropped
FROM r LEFT JOIN b USING (micro_batch)"""

# Records per put batch of 500 in arrival order; a dry run accepts every record.
REPLAY_PUT_COUNTS_SQL = f"""
SELECT batch_no, count(*) AS records, count(*) AS accepted, CAST(0 AS BIGINT) AS failed
FROM ({retime_sql(20.0, with_batches=True)}) GROUP BY batch_no"""
