"""DuckDB SQL stating what the feed and broker jobs return."""

from candlewick.plans.sql_fragments import (CAPTURED_FIELDS, decimal_text_sql, decoded_sql, iso_ms_sql,
                                            json_field_sql, json_object_sql)

_MESSAGE_FIELDS = [("type", "string"), ("product_id", "string"), ("price", "string"), ("size", "string"),
                   ("side", "string"), ("trade_id", "bigint"), ("time", "string")]

# Feed frames with the message's fields as sent (null when the frame is not a JSON object).
PARSED_FRAMES_SQL = (
    "SELECT recv_id, received_at, message, "
    + ", ".join(json_field_sql("j", n, k) for n, k in _MESSAGE_FIELDS)
    + f" FROM (SELECT *, {json_object_sql('message')} AS j FROM feed_messages)")

# Match messages normalised into trades, with the frame kept.
NORMALIZED_SQL = f"""
SELECT recv_id, received_at, message, product_id,
       replace(product_id, '-', '') AS symbol,
       {decimal_text_sql('price')} AS price,
       {decimal_text_sql('size')} AS quantity,
       {iso_ms_sql('time')} AS trade_time,
       coalesce(side = 'sell', false) AS buyer_maker,
       trade_id
FROM ({PARSED_FRAMES_SQL}) WHERE type = 'match'"""

_VALID = ("(symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL "
          "AND trade_time IS NOT NULL AND trade_id IS NOT NULL)")

MATCH_MESSAGES_SQL = (f"SELECT recv_id, received_at, type, product_id, price, size, side, trade_id, time "
                      f"FROM ({PARSED_FRAMES_SQL}) WHERE type = 'match'")

CONTROL_MESSAGES_SQL = (f"SELECT recv_id, type, substring(message, 1, 200) AS excerpt "
                        f"FROM ({PARSED_FRAMES_SQL}) WHERE type IN ('subscriptions', 'error')")

LISTED_PRODUCT_MATCHES_SQL = (f"SELECT * FROM ({MATCH_MESSAGES_SQL}) "
                              f"WHERE product_id IN (SELECT product_id FROM products WHERE status = 'online')")

NORMALIZE_TRADES_SQL = (f"SELECT recv_id, symbol, price, quantity, trade_time, buyer_maker, trade_id, "
                        f"{_VALID} AS is_valid FROM ({NORMALIZED_SQL})")

FEED_TIME_MS_SQL = (f"SELECT recv_id, time, {iso_ms_sql('time')} AS trade_time "
                    f"FROM ({PARSED_FRAMES_SQL}) WHERE type = 'match' AND time IS NOT NULL")

# The quarantine: kept frames missing a field a trade needs.
TRADE_VALIDATION_SQL = f"SELECT recv_id, message FROM ({NORMALIZED_SQL}) WHERE NOT {_VALID}"

CLEAN_TRADES_SQL = f"""
SELECT symbol, trade_id, min(recv_id) AS recv_id,
       arg_min(price, recv_id) AS price, arg_min(quantity, recv_id) AS quantity,
       arg_min(trade_time, recv_id) AS trade_time, arg_min(buyer_maker, recv_id) AS buyer_maker
FROM ({NORMALIZED_SQL})
WHERE {_VALID} AND product_id IN (SELECT product_id FROM products WHERE status = 'online')
GROUP BY symbol, trade_id"""

FEED_MESSAGE_TYPES_SQL = (f"SELECT type, count(*) AS frames, count(*) / sum(count(*)) OVER () AS share "
                          f"FROM ({PARSED_FRAMES_SQL}) GROUP BY type")

CAPTURE_FEED_SQL = (f"SELECT recv_id, symbol, price, quantity, trade_time, buyer_maker, trade_id, "
                    f"epoch_us(received_at) // 1000 AS capture_time FROM ({NORMALIZED_SQL})")

PUBLISH_LIVE_TRADES_SQL = (f"SELECT recv_id, symbol AS key, symbol, price, quantity, trade_time, buyer_maker, "
                           f"trade_id FROM ({NORMALIZED_SQL})")

DECODE_KAFKA_TRADES_SQL = (
    "SELECT \"partition\", \"offset\", symbol, price, quantity, trade_time, buyer_maker, trade_id, "
    "make_timestamp(trade_time * 1000) AS event_time FROM ("
    + decoded_sql("kafka_trades", "value", ['"partition"', '"offset"']) + ")")

DECODE_KINESIS_TRADES_SQL = (
    "SELECT shardId, sequenceNumber, symbol, price, quantity, trade_time, buyer_maker, trade_id, capture_time, "
    "epoch_us(approximateArrivalTimestamp) // 1000 AS arrival_ms FROM ("
    + decoded_sql("kinesis_records", "data", ["shardId", "sequenceNumber", "approximateArrivalTimestamp"],
                  CAPTURED_FIELDS) + ")")

RECORD_ROUNDTRIP_SQL = ("SELECT symbol AS key, symbol, price, quantity, trade_time, buyer_maker, trade_id "
                        "FROM captured_trades")

CAPTURE_ROUNDTRIP_SQL = ("SELECT buyer_maker, capture_time, price, quantity, symbol, trade_id, trade_time "
                         "FROM captured_trades")
