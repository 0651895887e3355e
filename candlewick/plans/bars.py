"""Batch bar jobs over captured trades and the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import ohlcv_bars, with_bar_date
from candlewick.operators.codec import decode_payload
from candlewick.operators.ordered import with_previous
from candlewick.operators.quality import dedupe_earliest
from candlewick.operators.serving import to_serving_items
from candlewick.plans.common import CAPTURED, KAFKA, out_dir, table
from candlewick.schemas import BAR_COLUMNS, CAPTURED_COLUMNS
from candlewick.sinks.files import write_archive

_BAR_INPUT = ["symbol", "price", "quantity", "trade_time", "trade_id"]


def ohlcv_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV and VWAP bars per symbol over every captured trade."""
    return ohlcv_bars(table(spark, tables_dir, CAPTURED).select(*_BAR_INPUT), "1 minute")


def ohlcv_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour bars per symbol over every captured trade."""
    return ohlcv_bars(table(spark, tables_dir, CAPTURED).select(*_BAR_INPUT), "1 hour")


def ohlcv_1m_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars after keeping one capture per (trade_id, symbol): the earliest captured."""
    trades = table(spark, tables_dir, CAPTURED).select(*CAPTURED_COLUMNS)
    return ohlcv_bars(dedupe_earliest(trades).select(*_BAR_INPUT), "1 minute")


def kafka_batch_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars over the trade topic read as a table; producer retries count twice."""
    trades = decode_payload(table(spark, tables_dir, KAFKA), "value")
    return ohlcv_bars(trades.select(*_BAR_INPUT), "1 minute")


def serving_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars of the capture formatted as serving items."""
    return to_serving_items(ohlcv_1m(spark, tables_dir))


def archive_bars_by_date(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Append one-minute bars to a Parquet archive partitioned by UTC bar date and read
    the archive back. Date filters on the archive prune whole folders."""
    path = out_dir(spark, archive, "bar_archive")
    write_archive(with_bar_date(ohlcv_1m(spark, tables_dir)), path, partition_by="bar_date")
    return spark.read.parquet(path).select(*BAR_COLUMNS, "bar_date")


def archive_latest_day(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """The bars of the newest UTC day in the date-partitioned archive.

    The newest day comes from the partition folders alone, and the filter on
    ``bar_date`` prunes every other day's folder from the scan.
    """
    path = out_dir(spark, archive, "bar_archive")
    write_archive(with_bar_date(ohlcv_1m(spark, tables_dir)), path, partition_by="bar_date")
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("bar_date")).first()[0]
    return stored.where(F.col("bar_date") == F.lit(newest)).select(*BAR_COLUMNS, "bar_date")


def symbol_minute_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: minutes with at least one trade, minutes from its first to its last
    traded minute, and the share covered; a low share points at feed gaps."""
    t = F.col("trade_time")
    minute = F.floor(t / F.lit(60000))
    per_minute = (table(spark, tables_dir, CAPTURED).where(t.isNotNull())
                  .groupBy("symbol", minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n")))
    return (per_minute.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("active_minutes"),
                 (F.max("_minute") - F.min("_minute") + F.lit(1)).alias("span_minutes"))
            .withColumn("coverage", F.col("active_minutes") / F.col("span_minutes")))


def symbol_minute_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: the longest run of minutes without a trade inside its traded span
    (the earliest such run on ties), the minute it starts, and how many runs there are;
    0 and null for a symbol without gaps.

    Traded minutes are ordered by (symbol, minute) with the range-partitioned scan,
    so a symbol with very many minutes spreads over several tasks. A symbol's first
    minute is known from the per-symbol minimum, a table with one row per symbol.
    """
    t = F.col("trade_time")
    minutes = (table(spark, tables_dir, CAPTURED).where(t.isNotNull())
               .select("symbol", F.floor(t / F.lit(60000)).cast("bigint").alias("minute")).distinct())
    first = minutes.groupBy("symbol").agg(F.min("minute").alias("_first"))
    order = [F.col("symbol").asc_nulls_first(), F.col("minute").asc()]
    scanned = with_previous(minutes, order, "minute", "_prev")
    gaps = (scanned.join(first.withColumnRenamed("symbol", "_sym"),
                         scanned["symbol"].eqNullSafe(F.col("_sym")))
            .where(F.col("minute") > F.col("_first"))
            .withColumn("_gap", F.col("minute") - F.col("_prev") - F.lit(1))
            .where(F.col("_gap") > 0))
    longest = F.max_by(F.col("_prev"), F.struct(F.col("_gap"), -F.col("_prev")))
    per_symbol = gaps.groupBy("symbol").agg(F.max("_gap").alias("longest_gap_minutes"),
                                            longest.alias("_before"), F.count(F.lit(1)).alias("gaps"))
    return (first.join(per_symbol.withColumnRenamed("symbol", "_sym"),
                       first["symbol"].eqNullSafe(F.col("_sym")), "left")
            .select("symbol",
                    F.coalesce(F.col("longest_gap_minutes"), F.lit(0)).cast("bigint").alias("longest_gap_minutes"),
                    F.timestamp_millis((F.col("_before") + F.lit(1)) * F.lit(60000)).alias("gap_start"),
                    F.coalesce(F.col("gaps"), F.lit(0)).cast("bigint").alias("gaps")))
