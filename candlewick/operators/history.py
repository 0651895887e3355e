"""A stored trade history that takes in captures and topics, each trade once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from candlewick.operators.ordered import materialize

KEY = ("symbol", "trade_id")
#: The history is partitioned by so many ids of a product, so new trades touch only its last parts.
IDS_PER_PART = 100_000_000
HISTORY_COLUMNS = ("symbol", "trade_id", "price", "quantity", "trade_time", "buyer_maker", "capture_time", "in_capture", "in_topic")
#: Where a topic record stood; decides between records of a trade that no capture has.
PLACE = ("timestamp", "partition", "offset")


def captured_rows(trades: DataFrame) -> DataFrame:
    """Captured trades as rows of the history."""
    return trades.select("symbol", "trade_id", "price", "quantity", "trade_time", "buyer_maker", "capture_time",
                         F.lit(True).alias("in_capture"), F.lit(False).alias("in_topic"), F.lit(None).cast("timestamp").alias("timestamp"),
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))


def topic_rows(records: DataFrame) -> DataFrame:
    """Decoded topic records (with their ``timestamp``, ``partition`` and ``offset``) as rows of the history."""
    return records.select("symbol", "trade_id", "price", "quantity", "trade_time", "buyer_maker",
                          F.lit(None).cast("bigint").alias("capture_time"), F.lit(False).alias("in_capture"),
                          F.lit(True).alias("in_topic"), *PLACE)


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with all that a trade needs, and the others."""
    valid = F.lit(True)
    for name in ("symbol", "trade_id", "price", "quantity", "trade_time"):
        valid &= F.col(name).isNotNull()
    return rows.where(valid), rows.where(~valid)


def one_per_trade(rows: DataFrame) -> DataFrame:
    """Each trade once, whole: the row captured first, else the topic record first in its order. The
    flags say which sources had it."""
    fields = ["capture_time", *PLACE, "price", "quantity", "trade_time", "buyer_maker"]
    best = F.min(F.struct((~F.col("in_capture")).alias("from_topic"), F.col("capture_time").isNull().alias("no_time"), *fields))
    merged = rows.groupBy(*KEY).agg(best.alias("best"), F.max("in_capture").alias("in_capture"), F.max("in_topic").alias("in_topic"))
    return merged.select(*KEY, *[F.col("best")[name].alias(name) for name in fields], "in_capture", "in_topic")


def merge_trades(rows: DataFrame, path: str) -> None:
    """Merge valid ``rows`` into the history at ``path``.

    Only the partitions that the rows fall into are read and rewritten. Merging the same rows again
    changes nothing, so a failed merge is simply repeated.
    """
    spark = rows.sparkSession
    new = materialize(one_per_trade(rows).withColumn("id_range", F.floor(F.col("trade_id") / IDS_PER_PART)), "new_trades")
    touched = [row.id_range for row in new.select("id_range").distinct().collect()]
    try:
        stored = spark.read.schema(new.schema).parquet(path).where(F.col("id_range").isin(touched))
        new = materialize(one_per_trade(stored.unionByName(new)).withColumn("id_range", F.floor(F.col("trade_id") / IDS_PER_PART)), "merged_trades")
    except AnalysisException:
        pass  # the first merge makes the table
    # A large part is written by several tasks.
    (new.hint("rebalance", F.col("id_range")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(path))
