"""Serving-table writes: one ``batch_id=<n>`` folder per batch, overwritten on retry.

A batch is written whole into its own folder with dynamic partition
overwrite, so a retried batch replaces exactly what it wrote before and the
write is idempotent. Readers take the newest version per key. ``compact_in_place``
keeps the table small while a stream writes to it.

Corrections of bars are batches of their own, numbered above all of the stream's. So they
replace its items, and a batch of the stream that is written again can't undo them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.serving import current_items
from candlewick.schemas import SERVING_COLUMNS
from candlewick.session import folder_names
from candlewick.sources.serving import COMPACTED, compacted_path, compacted_through, stored_items

#: The number of the first correction.
CORRECTIONS = 1 << 62
#: Folders of serving tables that this process wrote. Only these are ever removed.
_written: set[str] = set()


def upsert_batch(items: DataFrame, path: str, batch_id: int) -> None:
    """Write ``items`` as batch ``batch_id`` of the serving table at ``path``."""
    (items.select(*SERVING_COLUMNS)
     .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))
    _written.add(f"{path}/batch_id={batch_id}")


def write_batches(items: DataFrame, path: str) -> None:
    """Write the items of many batches, each into the folder of its own ``batch_id``."""
    (items.select(*SERVING_COLUMNS, "batch_id").hint("rebalance", F.col("batch_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    _written.update(f"{path}/{name}" for name in folder_names(items.sparkSession, path) if name.startswith("batch_id="))


def upsert_corrections(items: DataFrame, path: str, run: int = 0) -> None:
    """Replace items by corrected ones. A later ``run`` replaces those of earlier ones."""
    upsert_batch(items, path, CORRECTIONS + run)


def compact_in_place(spark: SparkSession, path: str, grace_seconds: float = 0.0) -> None:
    """Keep only the current items of the table at ``path``, while others write to it and read it.

    The stream's newest batch stays as it is, since it may just be written or retried. Of all earlier
    ones, the items that are still current go into one new folder. Readers change over when it is
    complete, and those that started before have ``grace_seconds`` to finish. Then the folders that it
    replaces are removed, as far as this process wrote them; others are ignored from then on.
    """
    batches = sorted(int(name.removeprefix("batch_id=")) for name in folder_names(spark, path) if name.startswith("batch_id="))
    batches = [batch for batch in batches if batch < CORRECTIONS]
    before = compacted_through(spark, path)
    through = max([before, *batches[:-1]])
    if through > before:
        items = current_items(stored_items(spark, path)).where(F.col("batch_id") <= through)
        items.write.mode("overwrite").parquet(compacted_path(path, through))
        _written.add(compacted_path(path, through))
        time.sleep(grace_seconds)
    old = [f"{path}/batch_id={batch}" for batch in batches if batch <= through]
    old += [f"{path}/{COMPACTED}/{name}" for name in folder_names(spark, f"{path}/{COMPACTED}") if name != f"through={through}"]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for made in _written.intersection(old):
        folder = jvm.org.apache.hadoop.fs.Path(made)
        folder.getFileSystem(conf).delete(folder, True)
        _written.discard(made)


def compact(items: DataFrame, path: str) -> None:
    """Write the current version of every item as one table."""
    current_items(items).write.mode("overwrite").parquet(path)


ITEMS_SCHEMA = "items bigint, calls bigint"


def put_items(items: DataFrame, client_factory: Callable[[], Any], batch_size: int = 25) -> DataFrame:
    """Write serving items to a key-value store keyed by (symbol, window_start).

    Each task opens one client from ``client_factory`` and calls its
    ``put_items(list_of_items)`` with at most ``batch_size`` items, each a dict
    whose decimals stay ``Decimal``; the store replaces whole items by key, so
    the last write wins and a retried task rewrites the same items. Returns the
    items and calls of every task.
    """
    def put(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        written = calls = 0
        for pdf in chunks:
            records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
            for start in range(0, len(records), batch_size):
                client.put_items(records[start:start + batch_size])
                calls += 1
            written += len(records)
        yield pd.DataFrame({"items": [written], "calls": [calls]})

    return items.select(*SERVING_COLUMNS).mapInPandas(put, ITEMS_SCHEMA)
