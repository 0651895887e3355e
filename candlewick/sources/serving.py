"""The serving table: one folder per micro-batch, ``batch_id=<n>``, of serving items, and the
compacted items of older batches in a folder beside them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.operators.serving import current_items
from candlewick.schemas import SERVING_COLUMNS, SERVING_ITEM
from candlewick.session import folder_names

COMPACTED = "_compacted"
STORED_ITEM = StructType([SERVING_ITEM[name] for name in SERVING_COLUMNS] + [StructField("batch_id", LongType())])


def compacted_path(path: str, through: int) -> str:
    return f"{path}/{COMPACTED}/through={through}"


def compacted_through(spark: SparkSession, path: str) -> int:
    """The last batch whose items were compacted, -1 if none were. Only finished compactions count."""
    ends = [int(found[1]) for name in folder_names(spark, f"{path}/{COMPACTED}") if (found := re.fullmatch(r"through=(\d+)", name))]
    return max((end for end in ends if "_SUCCESS" in folder_names(spark, compacted_path(path, end))), default=-1)


def stored_items(spark: SparkSession, path: str) -> DataFrame:
    """All items that the table at ``path`` holds, with the batch that wrote each. Batches that were
    compacted since are skipped, also when a retry has written one of them again."""
    through = compacted_through(spark, path)
    batches = spark.read.schema(STORED_ITEM).parquet(path).where(F.col("batch_id") > through)
    if through < 0:
        return batches
    return batches.unionByName(spark.read.schema(STORED_ITEM).parquet(compacted_path(path, through)))


def read_serving(spark: SparkSession, path: str, current: bool = True) -> DataFrame:
    """All items of the table, or (``current``) the newest version of every bar."""
    items = stored_items(spark, path)
    return current_items(items) if current else items
