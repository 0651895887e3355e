"""Jobs that join streams with stored tables or with each other, and what keeps their results right."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from candlewick.operators.bars import ohlcv_bars
from candlewick.operators.codec import decode_payload
from candlewick.operators.history import HISTORY_COLUMNS, captured_rows, merge_trades, split_valid, topic_rows
from candlewick.operators.lateness import mark_late_arrivals
from candlewick.operators.ordered import materialize
from candlewick.operators.quality import iqr_fences
from candlewick.operators.serving import bar_history, snapshot, to_serving_items
from candlewick.plans.common import CAPTURED, FEED, KAFKA, out_dir, start, table
from candlewick.plans.streams import _table_files, run_envelope_pipeline, stream_bar_archive
from candlewick.schemas import BAR_COLUMNS, FEED_FRAME, TRADE
from candlewick.sinks.serving import upsert_corrections
from candlewick.sources.brokers import stream_files, stream_kafka_envelopes
from candlewick.sources.serving import read_serving
from candlewick.streaming.alerts import price_alerts, start_alerts
from candlewick.streaming.bars import AVAILABLE_NOW, PipelinePaths, run_to_completion
from candlewick.streaming.feed import start_feed
from candlewick.streaming.state import open_bars

MINUTE_MS = 60000


def live_outlier_alerts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every trade of the topic stream whose price lies outside its symbol's fences, which come from
    the exact quartiles of the capture. Alerts are appended to a table while the stream runs."""
    root = out_dir(spark, out, "live_outlier_alerts")
    fences = materialize(iqr_fences(table(spark, tables_dir, CAPTURED), rel_error=None), "price_fences")
    alerts = price_alerts(stream_kafka_envelopes(spark, _table_files(spark, tables_dir, KAFKA)), fences)
    run_to_completion([start_alerts(alerts, f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def late_bar_corrections(spark: SparkSession, tables_dir: str, serving: str | None = None, run: int = 0) -> DataFrame:
    """Recompute the bars that late trades belong to from the whole topic, put them into the
    serving table at ``serving`` in place of the stream's items, and list them unrounded with their late trades.
    A later correction takes a greater ``run``."""
    records = decode_payload(table(spark, tables_dir, KAFKA), "value", TRADE, keep=("timestamp", "partition", "offset"))
    marked = mark_late_arrivals(records)
    start_ms = F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(MINUTE_MS))
    late = materialize(marked.where("late").groupBy(F.col("symbol").alias("late_symbol"), start_ms.alias("late_start"))
                       .agg(F.count("*").alias("late_trades")), "late_bars")
    same_symbol = F.col("symbol").eqNullSafe(F.col("late_symbol"))
    bars = ohlcv_bars(marked.join(late, same_symbol & (start_ms == F.col("late_start")), "left_semi"))
    corrected = materialize(bars.join(late, same_symbol & (F.unix_millis("window_start") == F.col("late_start")))
                            .select("symbol", "window_start", "window_end", "late_trades", *BAR_COLUMNS[3:]), "corrected_bars")
    upsert_corrections(to_serving_items(corrected), serving or f"{out_dir(spark, None, 'late_bar_corrections')}/serving", run)
    return corrected


def feed_to_dashboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream raw feed frames into a trade topic, the topic into bars, and show the dashboard's latest
    figures of every symbol from the serving table. Run again with the same ``out``, all of it goes on where it stopped."""
    start(spark)
    root = out_dir(spark, out, "feed_to_dashboard")
    paths, topic = PipelinePaths.under(f"{root}/bars"), f"{root}/topic"
    frames = stream_files(spark, _table_files(spark, tables_dir, FEED), FEED_FRAME)
    run_to_completion(start_feed(frames, topic, f"{root}/quarantine", f"{root}/checkpoints", AVAILABLE_NOW))
    run_envelope_pipeline(spark, topic, None, paths)
    return snapshot(bar_history(read_serving(spark, paths.serving, current=False), limit=60))


def merge_trade_sources(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the capture and the topic into one trade history, each trade once, with the sources that
    had it. Rows that lack a field a trade needs go to a quarantine."""
    root = out_dir(spark, out, "merge_trade_sources")
    records = decode_payload(table(spark, tables_dir, KAFKA), "value", TRADE, keep=("timestamp", "partition", "offset"))
    rows = materialize(captured_rows(table(spark, tables_dir, CAPTURED)).unionByName(topic_rows(records)), "source_trades")
    valid, invalid = split_valid(rows)
    invalid.write.mode("overwrite").parquet(f"{root}/quarantine")
    merge_trades(valid, f"{root}/history")
    return spark.read.parquet(f"{root}/history").select(*HISTORY_COLUMNS)


def open_stream_bars(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The bars that the archive stream still held open when it had read the topic, from its checkpoint."""
    root = out_dir(spark, out, "open_stream_bars")
    stream_bar_archive(spark, tables_dir, root)
    try:
        return open_bars(spark, f"{PipelinePaths.under(root).checkpoints}/archive")
    except AnalysisException as error:
        raise RuntimeError(f"No finished batch of the bar stream in {root}") from error
