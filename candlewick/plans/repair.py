"""The job that rescues unreadable trades of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.codec import encode_records
from candlewick.operators.ordered import materialize
from candlewick.operators.repair import repair_trades
from candlewick.plans.common import KAFKA, PRODUCTS, out_dir, table
from candlewick.schemas import TRADE_COLUMNS
from candlewick.sinks.brokers import write_outbox
from candlewick.sinks.files import write_table


def repair_topic_records(spark: SparkSession, tables_dir: str, out: str | None = None, topic: str = "trades-raw") -> DataFrame:
    """Find the topic records that the bar stream can't use. Repaired trades go to the topic's outbox as
    keyed JSON records, the others unchanged to a dead-letter table. Returns one row for each."""
    root = out_dir(spark, out, "repair_topic_records")
    records = table(spark, tables_dir, KAFKA)
    checked = materialize(repair_trades(records, table(spark, tables_dir, PRODUCTS)), "checked_records")
    result = checked.select("partition", "offset", "repaired", *[F.col("trade")[name].alias(name) for name in TRADE_COLUMNS])
    write_outbox(encode_records(result.where("repaired")), f"{root}/outbox", topic)
    write_table(checked.where("NOT repaired").select(*records.columns), f"{root}/dead_letters")
    return result
