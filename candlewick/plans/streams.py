"""Streaming jobs over broker envelopes and capture files.

Live deployments read Kafka or Kinesis (``candlewick.sources.brokers``). These
jobs run the same plans over envelope files, Parquet with the columns a broker
source returns, so a topic or stream exported to storage is replayed through
the exact streaming code: micro-batches, watermark, state and sinks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.times import iso_text
from candlewick.operators.bars import ohlcv_bars
from candlewick.operators.codec import decode_payload
from candlewick.operators.quality import one_row_join
from candlewick.operators.serving import current_items
from candlewick.plans.common import CAPTURED, KAFKA, KINESIS, out_dir, start
from candlewick.schemas import BAR, BAR_COLUMNS, CAPTURED_TRADE, SERVING_COLUMNS, SERVING_ITEM
from candlewick.sources.brokers import stream_kafka_envelopes, stream_kinesis_envelopes
from candlewick.sources.capture import stream_capture
from candlewick.sources.serving import read_serving
from candlewick.sources.tables import table_path
from candlewick.streaming.bars import (AVAILABLE_NOW, PipelinePaths, idle_batches, run_to_completion,
                                       start_archive, start_console, start_pipeline, stream_bars)
from candlewick.streaming.progress import progress_log

WATERMARK = "30 seconds"
TRADE_KEY = ("trade_id", "symbol")
BAR_KEY = ("symbol", "window_start")


def _table_files(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path pattern that streams just this table, stored as one file or as a folder of part
    files. A missing table raises here; a stream over a pattern would just stay empty."""
    path = table_path(tables_dir, name)
    spark.read.parquet(path)
    return f"{path[:-1]}[{path[-1]}]"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written folder, or an empty frame when a run wrote nothing (no data, no batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_envelope_pipeline(spark: SparkSession, folder: str, name_glob: str | None, paths: PipelinePaths,
                          kinesis: bool = False, files_per_trigger: int | None = None,
                          dedupe: bool = False, console: bool = False,
                          unrounded_path: str | None = None, finish: bool = True) -> list:
    """Run the bar pipeline over envelope files until they are drained.

    With ``finish`` the run ends with an idle batch that moves the watermark to
    the input's end, archiving every bar it has closed; without, it stops like
    a pause and a later run resumes exactly where this one stopped.
    """
    if kinesis:
        env, payload = stream_kinesis_envelopes(spark, folder, name_glob, files_per_trigger), "data"
    else:
        env, payload = stream_kafka_envelopes(spark, folder, name_glob, files_per_trigger), "value"
    bars = stream_bars(env, payload, WATERMARK, dedupe_keys=TRADE_KEY if dedupe else None)
    with idle_batches(spark, finish):
        queries = start_pipeline(bars, paths, AVAILABLE_NOW, console=AVAILABLE_NOW if console else None,
                                 unrounded_path=unrounded_path)
        run_to_completion(queries)
    return queries


def current_serving(spark: SparkSession, path: str) -> DataFrame:
    """The current items of a serving table, without batch numbers."""
    try:
        return read_serving(spark, path).select(*SERVING_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], SERVING_ITEM).select(*SERVING_COLUMNS)


def with_archived(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The current items of a pipeline with ``archived``, how many rows its archive holds for each bar."""
    archive = _read_or_empty(spark, paths.archive, BAR)
    kept = archive.groupBy(F.col("symbol").alias("_symbol"), iso_text(F.col("window_start")).alias("_start")).agg(F.count("*").alias("_rows"))
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("window_start") == F.col("_start"))
    return (current_serving(spark, paths.serving).join(kept, same, "left")
            .select(*SERVING_COLUMNS, F.coalesce("_rows", F.lit(0)).alias("archived")))


def stream_bars_kafka(spark: SparkSession, tables_dir: str, out: str | None = None,
                      console: bool = True) -> DataFrame:
    """Stream the trade topic into bars: archived when final, upserted into the serving
    table as they change and, with ``console``, printed as they change. Returns the
    final serving table."""
    start(spark)
    paths = PipelinePaths.under(out_dir(spark, out, "stream_bars_kafka"))
    run_envelope_pipeline(spark, _table_files(spark, tables_dir, KAFKA), None, paths, console=console)
    return current_serving(spark, paths.serving)


def stream_bars_kinesis(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the replayed record stream into bars, served and archived like the topic job."""
    start(spark)
    paths = PipelinePaths.under(out_dir(spark, out, "stream_bars_kinesis"))
    run_envelope_pipeline(spark, _table_files(spark, tables_dir, KINESIS), None, paths, kinesis=True)
    return current_serving(spark, paths.serving)


def stream_bar_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The archive side of the topic job: finalised bars, each appended once, unrounded."""
    start(spark)
    paths = PipelinePaths.under(out_dir(spark, out, "stream_bar_archive"))
    run_envelope_pipeline(spark, _table_files(spark, tables_dir, KAFKA), None, paths)
    return _read_or_empty(spark, paths.archive, BAR).select(*BAR_COLUMNS)


def stream_bars_deduped(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Topic bars with repeated records (same trade_id and symbol) dropped within the
    watermark before aggregation. The serving table is updated by key; the job
    returns the current bars unrounded."""
    start(spark)
    root = out_dir(spark, out, "stream_bars_deduped")
    paths = PipelinePaths.under(root)
    run_envelope_pipeline(spark, _table_files(spark, tables_dir, KAFKA), None, paths, dedupe=True,
                          unrounded_path=f"{root}/bars")
    bars = _read_or_empty(spark, f"{root}/bars", BAR)
    if "batch_id" not in bars.columns:
        return bars.select(*BAR_COLUMNS)
    return current_items(bars, key=BAR_KEY).select(*BAR_COLUMNS)


def backfill_bars_from_capture(spark: SparkSession, capture_dir: str, out: str | None = None,
                               name_glob: str | None = None, fmt: str = "json",
                               files_per_trigger: int | None = None) -> DataFrame:
    """Backfill the bar archive by streaming capture files through the bar aggregation.

    Files are read with a fixed schema, all of them in one micro-batch, so their order and
    overlap in time don't matter. With ``files_per_trigger``, trades of a later file may
    fall behind the watermark; the backfill then fails and says how many. Final bars are
    appended to a Parquet archive with a checkpoint, so a rerun resumes after the last
    committed file.
    """
    start(spark)
    root = out_dir(spark, out, "backfill")
    trades = stream_capture(spark, capture_dir, files_per_trigger, CAPTURED_TRADE, fmt, name_glob)
    bars = ohlcv_bars(trades, "1 minute", watermark=WATERMARK)
    with progress_log(spark) as log:
        query = start_archive(bars, f"{root}/archive", f"{root}/checkpoints/archive", AVAILABLE_NOW)
        run_to_completion([query])
        counters = log.table(spark, [query])
    late = counters.agg(F.sum("rows_dropped_by_watermark")).first()[0]
    if late:
        raise RuntimeError(f"{late} bar updates came too late; read more files per trigger")
    return _read_or_empty(spark, f"{root}/archive", BAR).select(*BAR_COLUMNS)


def backfill_captured_trades(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Backfill bars by streaming the captured trade table's files."""
    return backfill_bars_from_capture(spark, _table_files(spark, tables_dir, CAPTURED), out, fmt="parquet")


def stream_progress_counters(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run the topic pipeline and report, per query and micro-batch, input rows, records
    per second, duration, rows dropped behind the watermark and rows held in state."""
    start(spark)
    paths = PipelinePaths.under(out_dir(spark, out, "stream_progress"))
    with progress_log(spark) as log:
        return log.table(spark, run_envelope_pipeline(spark, _table_files(spark, tables_dir, KAFKA), None, paths))


def stream_console_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every changed bar of the topic stream to the console, untruncated, and
    report the monitor's micro-batches."""
    start(spark)
    envelopes = stream_kafka_envelopes(spark, _table_files(spark, tables_dir, KAFKA))
    with progress_log(spark) as log:
        q = start_console(stream_bars(envelopes, "value", WATERMARK), AVAILABLE_NOW, name="bar_console")
        run_to_completion([q])
        return log.table(spark, [q])


def stream_late_drops(spark: SparkSession, envelope_dir: str, out: str | None = None,
                     files_per_trigger: int = 1) -> DataFrame:
    """Stream topic envelope files through the bar job and count the trades its
    aggregation dropped as late behind the 30-second watermark.

    A trade with a time is either counted in its bar or dropped, so the dropped
    trades are the input trades with a time minus the trade counts of the final
    bars. Spark's own counter (rows dropped by the state operator) is reported
    too; it counts partially aggregated rows, not trades.
    """
    start(spark)
    root = out_dir(spark, out, "stream_late_drops")
    paths = PipelinePaths.under(root)
    with progress_log(spark) as log:
        queries = run_envelope_pipeline(spark, envelope_dir, None, paths, files_per_trigger=files_per_trigger,
                                        unrounded_path=f"{root}/bars")
        counters = log.table(spark, queries)
    progress = counters.where(F.col("query") == "bar_serving").agg(
        F.count(F.lit(1)).alias("micro_batches"),
        F.coalesce(F.sum("rows_dropped_by_watermark"), F.lit(0)).alias("state_rows_dropped"))
    trades = (decode_payload(spark.read.parquet(envelope_dir), "value")
              .agg(F.count_if(F.col("trade_time").isNotNull()).alias("trades")))
    bars = _read_or_empty(spark, f"{root}/bars", BAR)
    if "batch_id" in bars.columns:
        bars = current_items(bars, key=BAR_KEY)
    counted = bars.agg(F.coalesce(F.sum("trade_count"), F.lit(0)).alias("counted"))
    return (one_row_join(progress, trades, counted)
            .select("micro_batches", "trades", "counted", (F.col("trades") - F.col("counted")).alias("dropped"),
                    "state_rows_dropped"))


def compare_runs(spark: SparkSession, a: PipelinePaths, b: PipelinePaths) -> DataFrame:
    """Compare the archive and the current serving table of two pipeline runs:
    rows in each, and rows found in only one of them (as multisets)."""
    def sides(read) -> DataFrame:
        left, right = read(a), read(b)
        return one_row_join(left.agg(F.count(F.lit(1)).alias("rows_a")),
                            right.agg(F.count(F.lit(1)).alias("rows_b")),
                            left.exceptAll(right).agg(F.count(F.lit(1)).alias("only_in_a")),
                            right.exceptAll(left).agg(F.count(F.lit(1)).alias("only_in_b")))

    archive = sides(lambda p: _read_or_empty(spark, p.archive, BAR).select(*BAR_COLUMNS))
    serving = sides(lambda p: current_serving(spark, p.serving))
    return (archive.select(F.lit("archive").alias("sink"), "*")
            .unionByName(serving.select(F.lit("serving").alias("sink"), "*")))
