"""The streaming bar job: broker records -> trades -> one-minute bars behind an
event-time watermark, fanned out to durable and monitoring sinks.

* archive: append mode, Parquet, each bar written once when the watermark
  passes its end, unrounded;
* serving: update mode, ``foreachBatch`` writes the changed bars of each
  micro-batch as serving items into that batch's own folder (idempotent on
  retry; an empty batch writes nothing);
* console: update mode, untruncated, for watching a run.

Each durable sink has its own checkpoint, so a restart resumes where it
stopped. The shuffle partition count is fixed by the first run's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.bars import aggregate_bars, timed_trades, with_bar_date
from candlewick.operators.codec import decode_payload
from candlewick.operators.serving import to_serving_items
from candlewick.sinks.serving import put_items, upsert_batch

TRADE_KEY = ("trade_id", "symbol")


@dataclass(frozen=True)
class Trigger:
    """A micro-batch trigger: a processing-time interval, or every available batch then stop."""

    every: str | None = "1 minute"
    available_now: bool = False

    def kwargs(self) -> dict:
        return {"availableNow": True} if self.available_now else {"processingTime": self.every}


AVAILABLE_NOW = Trigger(every=None, available_now=True)


def stream_bars(envelopes: DataFrame, payload: str = "value", watermark: str = "30 seconds",
                width: str = "1 minute", dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Decode broker envelopes and aggregate one-minute bars behind the watermark.

    With ``dedupe_keys``, repeated records (producer retries, re-puts) are
    dropped within the watermark before aggregation; null equals null. Each
    micro-batch reports, as observed metrics, its records, those whose payload
    gave no fields, and those without a time (which no bar counts).
    """
    decoded = decode_payload(envelopes, payload).observe(
        "decode",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("symbol").isNull() & F.col("trade_time").isNull()).alias("undecoded"),
        F.count_if(F.col("trade_time").isNull()).alias("without_time"))
    timed = timed_trades(decoded, watermark)
    if dedupe_keys:
        timed = timed.dropDuplicatesWithinWatermark(list(dedupe_keys))
    return aggregate_bars(timed, width)


def start_archive(bars: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(),
                  partition_by_date: bool = False, name: str | None = None) -> StreamingQuery:
    """Append each finalised bar once, unrounded, to a Parquet folder."""
    out = with_bar_date(bars) if partition_by_date else bars
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger.kwargs()))
    if partition_by_date:
        writer = writer.partitionBy("bar_date")
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def start_upsert(bars: DataFrame, serving_path: str | None, checkpoint: str, trigger: Trigger = Trigger(),
                 name: str | None = None, unrounded_path: str | None = None,
                 store: Callable[[], Any] | None = None) -> StreamingQuery:
    """Upsert the changed bars of every micro-batch into the serving table, by
    (symbol, window_start), whole item, last write wins.

    With ``unrounded_path``, the same changed bars are also kept unrounded in a
    table of the same layout; the serving items are then made from that written
    batch, so the micro-batch is computed once without caching it. With
    ``store`` (a client factory) the items go to a key-value store instead of
    the Parquet table, one client per task.
    """
    def write_items(items: DataFrame, batch_id: int) -> None:
        if store is not None:
            put_items(items, store).collect()
        else:
            upsert_batch(items, serving_path, batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if unrounded_path is None:
            write_items(to_serving_items(batch), batch_id)
            return
        write_versioned(batch, unrounded_path, batch_id)
        try:
            written = batch.sparkSession.read.parquet(f"{unrounded_path}/batch_id={batch_id}")
        except AnalysisException:
            return  # an empty batch writes no folder and has nothing to upsert
        write_items(to_serving_items(written), batch_id)

    writer = (bars.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(**trigger.kwargs()))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_versioned(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` into the ``batch_id=<n>`` folder of ``path``, replacing only that folder."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def start_console(bars: DataFrame, trigger: Trigger = Trigger(every="30 seconds"),
                  name: str | None = None) -> StreamingQuery:
    """Print every changed bar, untruncated; no checkpoint, it keeps nothing. The driver
    holds one partition of a micro-batch at a time."""
    def print_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}", " | ".join(batch.columns), sep="\n")
        for row in batch.toLocalIterator():
            print(*row, sep=" | ")

    writer = bars.writeStream.foreachBatch(print_batch).outputMode("update").trigger(**trigger.kwargs())
    if name:
        writer = writer.queryName(name)
    return writer.start()


@dataclass(frozen=True)
class PipelinePaths:
    """Where one pipeline keeps its archive, serving table and checkpoints."""

    archive: str
    serving: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "PipelinePaths":
        return cls(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")


def start_pipeline(bars: DataFrame, paths: PipelinePaths, trigger: Trigger = Trigger(),
                   console: Trigger | None = None, archive_by_date: bool = False,
                   unrounded_path: str | None = None) -> list[StreamingQuery]:
    """Start the archive and serving queries (and the console, if asked) over one plan."""
    queries = [start_archive(bars, paths.archive, f"{paths.checkpoints}/archive", trigger,
                             archive_by_date, name="bar_archive"),
               start_upsert(bars, paths.serving, f"{paths.checkpoints}/serving", trigger, name="bar_serving",
                            unrounded_path=unrounded_path)]
    if console is not None:
        queries.append(start_console(bars, console, name="bar_console"))
    return queries


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` stops, then stop the others (a live deployment's main
    loop). Other queries of the session, finished or not, don't matter."""
    try:
        while not any(q.awaitTermination(1) for q in queries):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


@contextmanager
def idle_batches(spark: SparkSession, enabled: bool):
    """Allow or forbid micro-batches without new data while queries start.

    A run that will be resumed later should stop like a pause: without the idle
    batch that would move the watermark on and close windows early.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "true" if enabled else "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
