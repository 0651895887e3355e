"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.session import job_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(column: Column, divisor: int) -> Column:
    """crc32 of the value's text modulo ``divisor``: a fixed way to set rows aside."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def with_fields(row: str, df: DataFrame, fields: dict[str, Column]) -> list[Column]:
    """The columns of struct ``row`` plus ``fields``; a field replaces an input column of
    the same name, so inputs may carry any extra columns."""
    taken = {name.lower() for name in fields}
    kept = [F.col(row)[name].alias(name) for name in df.schema[row].dataType.names if name.lower() not in taken]
    return kept + [column.alias(name) for name, column in fields.items()]


def numbered(rows: DataFrame, groups: list[str], order: list[str], job: str) -> DataFrame:
    """``rows`` as stored, with their ``position`` (from 0) within their group by ``order``, nulls
    first, and the group's ``group_rows``.

    Rows are sorted in ranges over all groups and each range is numbered on its own, so a large
    group spreads over many tasks. Only the number of rows by range and group is summed up.
    """
    place = F.monotonically_increasing_id()
    ordered = stored(rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                     .withColumn("_place", place), job).withColumn("_range", F.shiftright("_place", 33))
    own = [F.col(name).alias(f"_group_{i}") for i, name in enumerate(groups)]
    keys = [f"_group_{i}" for i in range(len(groups))]
    by_range = ordered.groupBy("_range", *own).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    starts = by_range.select("_range", *keys, (F.sum("_n").over(group.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
                             F.sum("_n").over(group).alias("group_rows")).withColumnRenamed("_range", "_of")
    same = F.col("_range") == F.col("_of")
    for name, key in zip(groups, keys):
        same &= F.col(name).eqNullSafe(F.col(key))
    return ordered.join(starts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "group_rows")
