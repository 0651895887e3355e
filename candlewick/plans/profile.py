"""Capture profiling jobs: counts, duplicates, nulls, outliers, lag, score and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.operators import quality as q
from candlewick.operators.codec import decode_payload
from candlewick.operators.delivery import delivery_lag, per_minute
from candlewick.operators.ordered import materialize
from candlewick.plans.common import CAPTURED, KAFKA, KINESIS, out_dir, table
from candlewick.schemas import CAPTURED_COLUMNS, TRADE
from candlewick.sinks.files import write_table
from candlewick.sources.capture import read_capture


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CAPTURED).select(*CAPTURED_COLUMNS)


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct symbols and the trade-time span of the capture."""
    return q.overview(_trades(spark, tables_dir))


def symbol_stats(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-symbol statistics, written over the statistics table and read back."""
    path = f"{out_dir(spark, out, 'symbol_stats')}/stats"
    write_table(q.symbol_stats(_trades(spark, tables_dir)), path)
    return spark.read.parquet(path)


def symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted symbols of the capture."""
    return q.list_symbols(_trades(spark, tables_dir))


def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per (trade_id, symbol)."""
    return q.dedupe(_trades(spark, tables_dir))


def duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate rate on the trade key."""
    return q.duplicate_stats(_trades(spark, tables_dir))


def duplicate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades captured more than once, with copies and capture range."""
    return q.duplicate_trades(_trades(spark, tables_dir)).select(
        "symbol", "trade_id", "copies", "distinct_rows", "first_capture", "last_capture")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and clean flag of every column."""
    return q.null_counts(_trades(spark, tables_dir))


# Spark's merged quantile sketch can miss by about twice its nominal error, so the
# sketch runs ten times finer than the 1% rank error the approximate fences promise.
FENCE_SKETCH_ERROR = 0.001


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles, each within 1% of the symbol's prices in rank, and fences."""
    return q.iqr_fences(_trades(spark, tables_dir), rel_error=FENCE_SKETCH_ERROR)


def iqr_fences_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and fences per symbol."""
    return q.iqr_fences(_trades(spark, tables_dir), rel_error=None)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades outside their symbol's exact fences, with the fences."""
    trades = _trades(spark, tables_dir)
    fences = q.iqr_fences(trades, rel_error=None)
    return q.flag_outliers(trades, fences).where(F.col("is_outlier")).select(*CAPTURED_COLUMNS, "lo", "hi")


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers per symbol against exact fences."""
    trades = _trades(spark, tables_dir)
    return q.outlier_counts(trades, q.iqr_fences(trades, rel_error=None))


def trade_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lag of every trade."""
    return q.with_lag(_trades(spark, tables_dir)).select("symbol", "trade_id", "trade_time", "capture_time", "lag_ms")


def lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and approximate percentiles of capture lag (rank error 0.01%)."""
    return q.lag_stats(_trades(spark, tables_dir), rel_error=0.00002)


def lag_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact percentiles of capture lag."""
    return q.lag_stats(_trades(spark, tables_dir), rel_error=None)


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture's quality score with fixed completeness."""
    return q.quality_score(_trades(spark, tables_dir))


def quality_score_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score with measured completeness."""
    return q.quality_score(_trades(spark, tables_dir), measured=True)


def profile_capture_file(spark: SparkSession, capture_path: str, stats_path: str) -> DataFrame:
    """Profile a JSON Lines capture read with an inferred schema; overwrite the
    per-symbol statistics table at ``stats_path`` and return the one-row report.

    The profile makes several passes; the capture is parsed once and kept as
    Parquet in the shared folder, so each pass reads only the columns it needs.
    """
    trades = materialize(read_capture(spark, capture_path), "capture_columns")
    write_table(q.symbol_stats(trades), stats_path)
    return q.profile(trades)


def capture_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades captured per minute of capture time."""
    return per_minute(_trades(spark, tables_dir), "capture_time")


def kafka_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from exchange trade time to broker timestamp, over every topic record."""
    env = table(spark, tables_dir, KAFKA)
    trades = decode_payload(env, "value", TRADE, keep=("timestamp",))
    return delivery_lag(trades, F.unix_millis(F.col("timestamp")), F.col("trade_time"))


def replay_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream arrival time minus the replayed trade time, over every record."""
    env = table(spark, tables_dir, KINESIS)
    trades = decode_payload(env, "data", StructType([StructField("trade_time", LongType())]),
                            keep=("approximateArrivalTimestamp",))
    return delivery_lag(trades, F.unix_millis(F.col("approximateArrivalTimestamp")), F.col("trade_time"))


def missed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades the capture missed, as runs of ids to fetch again from the exchange."""
    return q.missed_ids(table(spark, tables_dir, CAPTURED).select("symbol", "trade_id", "trade_time"))
