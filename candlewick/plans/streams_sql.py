"""DuckDB SQL stating what the streaming jobs return once they have drained their input."""

from candlewick.plans.sql_fragments import CAPTURED_FIELDS, bars_sql, decoded_sql, serving_items_sql

_KAFKA = decoded_sql("kafka_trades", "value", ['"partition"', '"offset"'])
_KINESIS = decoded_sql("kinesis_records", "data", [], CAPTURED_FIELDS)


def _final_bars(source: str) -> str:
    """Bars whose window ended at or before the final watermark (greatest trade time - 30 s)."""
    return (f"SELECT * FROM ({bars_sql(source, 60000)}) "
            f"WHERE epoch_us(window_end) // 1000 <= (SELECT max(trade_time) FROM ({source})) - 30000")


STREAM_BARS_KAFKA_SQL = serving_items_sql(bars_sql(_KAFKA, 60000))

STREAM_BARS_KINESIS_SQL = serving_items_sql(bars_sql(_KINESIS, 60000))

STREAM_BAR_ARCHIVE_SQL = _final_bars(_KAFKA)

STREAM_BARS_DEDUPED_SQL = bars_sql(
    f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id, symbol "
    f"ORDER BY \"partition\", \"offset\") AS rn FROM ({_KAFKA})) WHERE rn = 1", 60000)

BACKFILL_BARS_FROM_CAPTURE_SQL = _final_bars("SELECT * FROM captured_trades")

# The serving table of a resumed run, and whether the archive holds each bar.
RESUME_BAR_STREAM_SQL = f"""
SELECT s.*, CASE WHEN epoch_us(CAST(window_end AS TIMESTAMPTZ)) // 1000 <= (SELECT max(trade_time) FROM ({_KAFKA})) - 30000
                 THEN 1 ELSE 0 END AS archived
FROM ({STREAM_BARS_KAFKA_SQL}) s"""
