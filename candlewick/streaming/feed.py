"""The feed as a stream: valid trades go to a topic, other trade frames to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.codec import encode_records
from candlewick.operators.feed import match_messages, normalize_trades
from candlewick.streaming.bars import Trigger

TOPIC = "trades-raw"


def start_table(rows: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    """Append a stream to a Parquet table, each row once."""
    return (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**trigger.kwargs()).queryName(name).start(path))


def start_feed(frames: DataFrame, topic_path: str, quarantine_path: str, checkpoints: str,
               trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Publish the valid trades of a frame stream and set the other trade frames aside.

    The topic is a folder of records as a broker returns them, which the bar stream reads as they are
    committed. Both tables have their own checkpoint, and a frame goes to exactly one of them, once.
    """
    trades = normalize_trades(match_messages(frames, keep=("recv_id", "received_at", "message")), keep=("recv_id", "received_at", "message"))
    records = (encode_records(trades.where("is_valid"), keep=("received_at",))
               .select("key", "value", F.lit(TOPIC).alias("topic"), F.col("received_at").alias("timestamp")))
    return [start_table(records, topic_path, f"{checkpoints}/publish", trigger, "feed_publish"),
            start_table(trades.where("NOT is_valid").select("recv_id", "message"), quarantine_path, f"{checkpoints}/quarantine",
                        trigger, "feed_quarantine")]
