"""Schemas of the records this package reads and writes.

All fields are nullable: feeds and brokers deliver partial records, and the
operators keep them rather than fail.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

# One exchange feed message of type "match", fields as sent.
FEED_MESSAGE = StructType([
    StructField("type", StringType()),
    StructField("product_id", StringType()),
    StructField("price", StringType()),
    StructField("size", StringType()),
    StructField("side", StringType()),
    StructField("trade_id", LongType()),
    StructField("time", StringType()),
])

# A raw frame as received from the market-data socket.
FEED_FRAME = StructType([
    StructField("recv_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("message", StringType()),
])

# A normalised trade; trade_time is epoch milliseconds.
TRADE = StructType([
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
    StructField("quantity", DoubleType()),
    StructField("trade_time", LongType()),
    StructField("buyer_maker", BooleanType()),
    StructField("trade_id", LongType()),
])

# A trade as captured, with the client clock at capture in epoch milliseconds.
CAPTURED_TRADE = StructType(TRADE.fields + [StructField("capture_time", LongType())])

TRADE_COLUMNS = [f.name for f in TRADE.fields]
CAPTURED_COLUMNS = [f.name for f in CAPTURED_TRADE.fields]

# A record as the Kafka source returns it.
KAFKA_ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A record as the Kinesis source returns it.
KINESIS_ENVELOPE = StructType([
    StructField("partitionKey", StringType()),
    StructField("data", BinaryType()),
    StructField("approximateArrivalTimestamp", TimestampType()),
    StructField("sequenceNumber", StringType()),
    StructField("shardId", StringType()),
    StructField("streamName", StringType()),
])

# An unrounded OHLCV bar.
BAR = StructType([
    StructField("symbol", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("trade_count", LongType()),
    StructField("vwap", DoubleType()),
    StructField("avg_price", DoubleType()),
])

BAR_COLUMNS = [f.name for f in BAR.fields]
PRICE_TYPE = DecimalType(18, 2)
VOLUME_TYPE = DecimalType(24, 6)

# A bar as stored in the serving table: text bounds and fixed-point measures.
SERVING_ITEM = StructType([
    StructField("symbol", StringType()),
    StructField("window_start", StringType()),
    StructField("window_end", StringType()),
    StructField("open", PRICE_TYPE),
    StructField("high", PRICE_TYPE),
    StructField("low", PRICE_TYPE),
    StructField("close", PRICE_TYPE),
    StructField("volume", VOLUME_TYPE),
    StructField("trade_count", LongType()),
    StructField("vwap", PRICE_TYPE),
    StructField("avg_price", PRICE_TYPE),
])

SERVING_COLUMNS = [f.name for f in SERVING_ITEM.fields]
