"""Replay jobs: arrival-order gaps, retiming, lateness, and replays onto brokers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.operators.codec import decode_payload, encode_records
from candlewick.operators.lateness import late_drop_summary, mark_late_arrivals, trigger_late_marks
from candlewick.operators.ordered import retime, with_previous
from candlewick.plans.common import CAPTURED, KAFKA, out_dir, start, table
from candlewick.schemas import CAPTURED_COLUMNS, CAPTURED_TRADE, TRADE
from candlewick.session import folder_names, job_dir
from candlewick.sinks.brokers import COUNTS_SCHEMA, dry_run_clients, publish_batches, with_batch_numbers, write_outbox
from candlewick.sinks.files import write_table
from candlewick.sources.capture import read_capture

# 2026-03-10T00:00:00Z, where replays start by default.
REPLAY_START_MS = 1773100800000
MAX_GAP_MS = 5000.0
LATE_FIELDS = StructType([TRADE[name] for name in ("symbol", "trade_time", "trade_id")])


def arrival_order() -> list[Column]:
    """Capture arrival order: capture time (trade time if missing), trade time, id (nulls
    first), symbol."""
    return [F.coalesce(F.col("capture_time"), F.col("trade_time")).asc(), F.col("trade_time").asc(),
            F.col("trade_id").asc_nulls_first(), F.col("symbol").asc_nulls_first()]


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CAPTURED).select(*CAPTURED_COLUMNS)


def trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap from each captured trade to the previous one in arrival order, across symbols."""
    prev = with_previous(_trades(spark, tables_dir), arrival_order(), "trade_time", "_prev")
    return prev.select(*CAPTURED_COLUMNS, (F.col("trade_time") - F.col("_prev")).alias("gap_ms"))


def retime_trades(spark: SparkSession, tables_dir: str, start_ms: int = REPLAY_START_MS,
                  speed: float = 2.0) -> DataFrame:
    """Retime the capture for a replay at ``speed``: new start, gaps divided, long gaps skipped."""
    return retime(_trades(spark, tables_dir), arrival_order(), start_ms, speed, MAX_GAP_MS).select(
        *CAPTURED_COLUMNS)


def retime_trades_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retime the capture for a twentyfold replay."""
    return retime_trades(spark, tables_dir, speed=20.0)


def late_arrivals(spark: SparkSession, tables_dir: str, watermark_ms: int = 30000,
                  width_ms: int = 60000) -> DataFrame:
    """Topic records a live bar stream would discard as late, judged record by record.

    In arrival order (broker timestamp, partition, offset), a record is late when
    its window ends at or before the greatest earlier trade time minus the
    watermark delay.
    """
    records = decode_payload(table(spark, tables_dir, KAFKA), "value", LATE_FIELDS,
                             keep=("timestamp", "partition", "offset"))
    marked = mark_late_arrivals(records, watermark_ms, width_ms)
    return marked.where("late").select("partition", "offset", "symbol", "trade_id", "trade_time",
                                       (F.col("seen") - F.col("trade_time")).alias("lateness_ms"))


def late_trade_drops(spark: SparkSession, tables_dir: str, trigger_ms: int = 60000,
                     watermark_ms: int = 30000) -> DataFrame:
    """How many topic trades the live bar job, with its one-minute trigger and
    30-second watermark, drops as late: trades with a time and dropped trades."""
    records = decode_payload(table(spark, tables_dir, KAFKA), "value", TRADE, keep=("timestamp",))
    marked = trigger_late_marks(records, F.unix_millis(F.col("timestamp")), trigger_ms=trigger_ms,
                                watermark_ms=watermark_ms)
    return late_drop_summary(marked)


def replay_capture_kafka(spark: SparkSession, capture_path: str,
                         publish: Callable[[DataFrame], None] | None = None,
                         start_ms: int = REPLAY_START_MS, speed: float = 2.0, out: str | None = None,
                         topic: str = "trades-raw") -> DataFrame:
    """Replay a JSON Lines capture onto the trade topic: retimed, keyed by symbol, all
    seven fields in the JSON value. ``publish`` receives the (key, value) records;
    by default they go to a topic outbox in storage. Returns the records decoded back."""
    start(spark)
    trades = read_capture(spark, capture_path, CAPTURED_TRADE)
    retimed = retime(trades, arrival_order(), start_ms, speed, MAX_GAP_MS)
    records = encode_records(retimed.select(*CAPTURED_COLUMNS), fields=CAPTURED_COLUMNS)
    if publish is None:
        path = f"{out_dir(spark, out, 'replay_capture_kafka')}/outbox"
        write_outbox(records, path, topic)
        records = spark.read.parquet(path)
    else:
        publish(records)
    return decode_payload(records, "value", CAPTURED_TRADE).select(*CAPTURED_COLUMNS)


def replay_rows(trades: DataFrame, start_ms: int = REPLAY_START_MS, speed: float = 20.0,
                batch_size: int = 500) -> DataFrame:
    """Retimed trades with their 1-based ``position`` in arrival order and the number
    of the put batch of ``batch_size`` records they belong to. Trades that arrived alike are ordered
    by their other fields, so another run gives the same batches."""
    order = [*arrival_order(), *(F.col(name).asc_nulls_first() for name in ("price", "quantity", "buyer_maker", "capture_time"))]
    rows = retime(trades.select(*CAPTURED_COLUMNS), order, start_ms, speed, MAX_GAP_MS,
                  position="position")
    return with_batch_numbers(rows, size=batch_size)


def replay_capture_kinesis(spark: SparkSession, capture_path: str,
                           client_factory: Callable[[], Any] | None = None, stream: str = "trades-replay",
                           start_ms: int = REPLAY_START_MS, speed: float = 20.0,
                           batch_size: int = 500, out: str | None = None) -> DataFrame:
    """Replay a JSON Lines capture onto a record stream at ``speed`` in put batches of
    ``batch_size``.

    The batches are put in arrival order, one client per task (``client_factory``;
    a dry-run client that accepts everything when none is given), and the
    accepted and failed records of every batch are written as a table under
    ``out``. Returns the retimed rows with their batch number.
    """
    start(spark)
    rows = replay_rows(read_capture(spark, capture_path, CAPTURED_TRADE), start_ms, speed, batch_size)
    counts = replay_put_counts(rows, client_factory, stream)
    write_table(counts, f"{out_dir(spark, out, 'replay_capture_kinesis')}/put_counts")
    return rows.select(*CAPTURED_COLUMNS, "batch_no")


def replay_put_counts(rows: DataFrame, client_factory: Callable[[], Any] | None = None,
                      stream: str = "trades-replay") -> DataFrame:
    """Put replay rows (from ``replay_capture_kinesis``) once and return the results per batch,
    as written. Records that stay refused after the retries raise an error."""
    records = encode_records(rows, fields=CAPTURED_COLUMNS, keep=("batch_no", "position", "symbol"))
    records = records.select("batch_no", "position", F.col("symbol").alias("partition_key"),
                             F.col("value").alias("data"))
    path = job_dir(rows.sparkSession, "put_counts")
    write_table(publish_batches(records, client_factory or dry_run_clients(), stream), path)
    counts = rows.sparkSession.read.parquet(path)
    failed = counts.agg(F.sum("failed")).first()[0]
    if failed:
        raise RuntimeError(f"{failed} records were not accepted; the counts per batch are in {path}")
    return counts


def resume_replay(rows: DataFrame, ledger: str, put: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Put the batches of ``replay_rows`` that the table ``ledger`` doesn't list as accepted, and list what
    became of each. Returns the counts of this run; refused records raise an error once they are listed.

    ``put`` sends keyed records (``batch_no``, ``position``, ``partition_key``, ``data``) and returns the counts per
    batch, as ``publish_batches`` does with a client. Only batches in flight when an executor is lost may be sent again.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    records = encode_records(rows, fields=CAPTURED_COLUMNS, keep=("batch_no", "position", "symbol")).select(
        "batch_no", "position", F.col("symbol").alias("partition_key"), F.col("value").alias("data"))
    if folder_names(spark, ledger):
        records = records.join(spark.read.parquet(ledger).where("failed = 0").select("batch_no"), "batch_no", "left_anti")
    put(records).withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(ledger)
    counts = spark.createDataFrame([], COUNTS_SCHEMA)
    if f"run={run}" in folder_names(spark, ledger):
        counts = spark.read.parquet(f"{ledger}/run={run}")
    failed = counts.agg(F.sum("failed")).first()[0]
    if failed:
        raise RuntimeError(f"{failed} records were refused; run again to continue from the batches listed in {ledger}")
    return counts
