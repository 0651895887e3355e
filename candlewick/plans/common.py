"""Shared job plumbing: session clock, table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import job_dir, use_utc
from candlewick.sources.tables import read_table

CAPTURED = "captured_trades"
FEED = "feed_messages"
PRODUCTS = "products"
KAFKA = "kafka_trades"
KINESIS = "kinesis_records"
SERVING = "bar_items"


def start(spark: SparkSession) -> None:
    """Every job reads and writes times in UTC."""
    use_utc(spark)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    start(spark)
    return read_table(spark, tables_dir, name)


def out_dir(spark: SparkSession, given: str | None, job: str) -> str:
    return given if given else job_dir(spark, job)
