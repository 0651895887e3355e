"""DuckDB SQL for the records that need repair."""

from __future__ import annotations

from candlewick.plans.sql_fragments import json_field_sql, json_object_sql

_FIELDS = {"price": "double", "quantity": "double", "trade_time": "bigint", "trade_id": "bigint"}
_SENT = ", ".join(json_field_sql("j", name, kind) for name, kind in {"symbol": "string", "buyer_maker": "boolean", **_FIELDS}.items())
_FIXED = ", ".join(
    f"coalesce({name}, CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{name}'), "
    f"'-?[0-9]+{'([.][0-9]+)?' if kind == 'double' else ''}') THEN TRY_CAST(json_extract_string(j, '$.{name}') AS {kind}) END) AS new_{name}"
    for name, kind in _FIELDS.items())

REPAIR_TOPIC_RECORDS_SQL = f"""
WITH sent AS (SELECT "partition", "offset", j, {_SENT}
              FROM (SELECT *, {json_object_sql('t')} AS j FROM (SELECT *, decode(value) AS t FROM kafka_trades))),
fixed AS (SELECT *, {_FIXED}, translate(regexp_replace(symbol, '^[\\s\\x{{85}}\\p{{Z}}]+|[\\s\\x{{85}}\\p{{Z}}]+$', '', 'g'),
                                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_symbol FROM sent),
judged AS (SELECT *, new_symbol IS NOT NULL AND new_symbol IN (SELECT symbol FROM products) AND new_price IS NOT NULL
                  AND new_quantity IS NOT NULL AND new_trade_time IS NOT NULL AND new_trade_id IS NOT NULL AS repaired FROM fixed
           WHERE NOT (symbol IS NOT NULL AND symbol IN (SELECT symbol FROM products) AND price IS NOT NULL
                      AND quantity IS NOT NULL AND trade_time IS NOT NULL AND trade_id IS NOT NULL))
SELECT "partition", "offset", repaired, CASE WHEN repaired THEN new_symbol END AS symbol, CASE WHEN repaired THEN new_price END AS price,
       CASE WHEN repaired THEN new_quantity END AS quantity, CASE WHEN repaired THEN new_trade_time END AS trade_time,
       CASE WHEN repaired THEN buyer_maker END AS buyer_maker, CASE WHEN repaired THEN new_trade_id END AS trade_id FROM judged"""
