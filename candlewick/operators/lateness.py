"""Which trades a watermarked bar stream discards as late, computed in batch.

A stream with a processing-time trigger takes, in micro-batch k, the records
that arrived during trigger interval k; an interval without records is an idle trigger,
which also moves the watermark on. Spark filters late rows of batch k with
the watermark of the batch before it (the greatest event time of intervals
up to k - 2, minus the delay), and a windowed row is late when its window has
ended by then. The per-batch maxima form a small table, one row per trigger
interval with data, so the prefix maximum over it is cheap; every record is
then judged against its batch's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import window_end_ms
from candlewick.operators.ordered import with_previous_max


def trigger_late_marks(records: DataFrame, arrival_ms: Column, event_ms: str = "trade_time",
                       trigger_ms: int = 60000, watermark_ms: int = 30000, width_ms: int = 60000) -> DataFrame:
    """Add ``micro_batch`` (trigger interval of arrival) and ``late`` (the aggregation
    would discard the row). Rows without an event time are never counted, so
    they are not marked late."""
    tagged = records.withColumn("micro_batch", F.floor(arrival_ms / F.lit(trigger_ms)).cast("bigint"))
    per_batch = tagged.groupBy("micro_batch").agg(F.max(event_ms).alias("_batch_max"))
    two_back = Window.orderBy("micro_batch").rangeBetween(Window.unboundedPreceding, -2)
    marks = per_batch.select("micro_batch", (F.max("_batch_max").over(two_back) - F.lit(watermark_ms))
                             .alias("_late_watermark"))
    late = window_end_ms(F.col(event_ms), width_ms) <= F.col("_late_watermark")
    return (tagged.join(marks, on="micro_batch", how="left")
            .withColumn("late", F.coalesce(F.col(event_ms).isNotNull() & late, F.lit(False)))
            .drop("_late_watermark"))


def mark_late_arrivals(records: DataFrame, watermark_ms: int = 30000, width_ms: int = 60000) -> DataFrame:
    """Add ``late`` and ``seen``, the greatest ``trade_time`` of strictly earlier records by (``timestamp``,
    ``partition``, ``offset``). A record is late if its window had ended by then, less the delay."""
    order = [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]
    marked = with_previous_max(records, order, "trade_time", "seen")
    late = window_end_ms(F.col("trade_time"), width_ms) <= F.col("seen") - F.lit(watermark_ms)
    return marked.withColumn("late", F.coalesce(late, F.lit(False)))


def late_drop_summary(marked: DataFrame, event_ms: str = "trade_time") -> DataFrame:
    """One row: trades with an event time, and trades dropped as late."""
    return marked.agg(F.count_if(F.col(event_ms).isNotNull()).alias("trades"),
                      F.count_if(F.col("late")).alias("dropped"))
