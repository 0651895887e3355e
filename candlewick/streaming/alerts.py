"""Price alerts: a trade stream joined with stored fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.codec import decode_payload
from candlewick.schemas import TRADE
from candlewick.streaming.bars import Trigger


def price_alerts(envelopes: DataFrame, fences: DataFrame, payload: str = "value") -> DataFrame:
    """Topic records whose price lies outside the fences ``lo`` and ``hi`` of their symbol. Records
    without a price, and symbols without fences, give no alert."""
    trades = decode_payload(envelopes, payload, TRADE, keep=("partition", "offset"))
    return (trades.join(fences.select("symbol", "lo", "hi"), "symbol")
            .where((F.col("price") < F.col("lo")) | (F.col("price") > F.col("hi")))
            .select("partition", "offset", "symbol", "trade_id", "trade_time", "price", "lo", "hi"))


def start_alerts(alerts: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(),
                 name: str | None = "price_alerts") -> StreamingQuery:
    """Append alerts to a Parquet table, each once: a restart goes on after the last finished batch."""
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger.kwargs()))
    return (writer.queryName(name) if name else writer).start(path)
