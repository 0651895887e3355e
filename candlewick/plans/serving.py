"""Serving-table jobs: current versions, upserts, and the dashboard's queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import serving as ops
from candlewick.plans.bars import serving_items
from candlewick.plans.common import SERVING, out_dir, table
from candlewick.sinks.serving import compact, upsert_batch


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, SERVING)


def serving_current(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The newest item of every bar, written as one compacted table and read back."""
    path = f"{out_dir(spark, out, 'serving_current')}/current"
    compact(_items(spark, tables_dir), path)
    return spark.read.parquet(path)


def serving_upsert_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the capture's bars as the next batch of the serving table.

    The new batch is written into its own ``batch_id`` folder (a retry rewrites
    the same folder), and the table's current version is the newest item per
    key across the stored batches and the new one.
    """
    root = out_dir(spark, out, "serving_upsert")
    old = _items(spark, tables_dir)
    next_batch = old.agg(F.coalesce(F.max("batch_id"), F.lit(-1)) + F.lit(1)).first()[0]
    upsert_batch(serving_items(spark, tables_dir), f"{root}/serving", int(next_batch))
    new = spark.read.parquet(f"{root}/serving")
    return ops.current_items(old.unionByName(new.select(*old.columns)))


def dashboard_history(spark: SparkSession, tables_dir: str, symbol: str = "qrxusd") -> DataFrame:
    """One symbol's oldest 60 current bars, ascending, missing measures as zero."""
    return ops.bar_history(_items(spark, tables_dir), symbol=symbol, limit=60)


def bar_history_newest(spark: SparkSession, tables_dir: str, symbol: str = "qrxusd") -> DataFrame:
    """One symbol's newest 60 current bars, ascending."""
    return ops.bar_history(_items(spark, tables_dir), symbol=symbol, limit=60, newest=True)


def bar_history_all_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's oldest 60 current bars."""
    return ops.bar_history(_items(spark, tables_dir), limit=60)


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current item as a history row."""
    return ops.history_rows(ops.current_items(_items(spark, tables_dir)))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the figures of its latest current bar."""
    return ops.latest_snapshot(_items(spark, tables_dir))


def dashboard_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the latest-bar figures of its served history (oldest 60 bars)."""
    return ops.snapshot(ops.bar_history(_items(spark, tables_dir), limit=60))


def bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of every current bar."""
    return ops.bar_series(_items(spark, tables_dir))


def serving_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted symbols of the serving table."""
    return _items(spark, tables_dir).select("symbol").distinct().orderBy("symbol")


def panel_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's display text per symbol."""
    return ops.panel_text(dashboard_panel(spark, tables_dir))


def daily_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's prices, volume and VWAP per day, with the change from its previous close."""
    return ops.daily_report(ops.current_items(_items(spark, tables_dir)))
