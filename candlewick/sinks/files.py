"""File sinks: JSON Lines captures, the Parquet bar archive and plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_capture(trades: DataFrame, path: str) -> None:
    """Append trades to a JSON Lines capture (one JSON object per line)."""
    trades.write.mode("append").json(path)


def write_archive(bars: DataFrame, path: str, partition_by: str | None = "bar_date") -> None:
    """Write finished bars, unrounded, to a Parquet archive. Partitioned, date filters prune
    whole folders, and the dates written replace those of an earlier run; else bars are
    appended."""
    if partition_by:
        (bars.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
    else:
        bars.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table (per-symbol statistics, compacted serving table, ...)."""
    df.write.mode("overwrite").parquet(path)


def start_capture(trades: DataFrame, path: str, checkpoint: str, every: str | None = "1 minute"):
    """Append a stream of trades to a JSON Lines capture, exactly once per file.
    With ``every`` None, process what is available and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (trades.writeStream.format("json").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(path))
