"""Scans in a global order without a single-task window.

A running sum, a lag or a running maximum over *all* rows in some order would
be, written naively, a window with no partition: one task holding the table.
Here the rows are range-partitioned on the order key (Spark samples the key,
so ranges hold similar row counts even when one symbol or one instant is
hot) and sorted inside each range; each range is then scanned in order by a
vectorised pass over its Arrow batches, with no second shuffle. A small table
with one row per range supplies what earlier ranges contribute.

The scanned rows are written once to the shared checkpoint folder and read
back. Range bounds come from sampling, so two computations of the range
partitioning could disagree; reading one written copy for both the per-range
summaries and the final rows keeps them consistent, and cuts the lineage so
a lost executor never re-samples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, LongType, StructField, StructType

from candlewick.session import job_dir

PART = "_range"


def range_parts(df: DataFrame, order: Sequence[Column], num_parts: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and tag each row with its range index.

    Equal keys always fall in the same range, so rows tied on the whole order
    key are never split across ranges.
    """
    return _by_range(df, order, num_parts).withColumn(PART, F.spark_partition_id())


def _by_range(df: DataFrame, order: Sequence[Column], num_parts: int | None) -> DataFrame:
    """Range-partition on ``order``. Without ``num_parts`` Spark uses its shuffle
    partition count and AQE may merge neighbouring ranges to a sensible size, which
    keeps them contiguous and in order."""
    return df.repartitionByRange(num_parts, *order) if num_parts else df.repartitionByRange(*order)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _over_ranges() -> Window:
    return Window.orderBy(PART)


def _attach(rows: DataFrame, per_range: DataFrame) -> DataFrame:
    """Join the per-range carries, one row per range. They are written first: Spark then
    knows how small they are and doesn't shuffle the rows to meet them."""
    return rows.join(materialize(per_range, "range_carries"), on=PART, how="left")


def _local_scan(value: str, prev: bool, running_max: bool, speed: float | None, max_gap_ms: float | None):
    """Per range, in order: row number, previous value, greatest earlier value and the
    running sum of counted gaps (``0 < gap / speed < max_gap_ms``), carried across
    the range's Arrow batches. The first row of a range gets no local gap; the
    range boundary is handled by the per-range carry."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, best, total = 0, np.nan, np.nan, 0.0
        for batch in batches:
            v = batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False).astype("float64")
            n = len(v)
            if n == 0:
                continue
            before = np.concatenate(([last], v[:-1]))
            number = np.arange(rows + 1, rows + n + 1, dtype="int64")
            added = {"_rn": pa.array(number)}
            if prev:
                added["_prev_local"] = pa.array(before, from_pandas=True)
            if running_max:
                upto = np.fmax.accumulate(np.concatenate(([best], v)))
                added["_max_local"] = pa.array(upto[:-1], from_pandas=True)
                best = upto[-1]
            if speed is not None:
                gap = v - before
                scaled = gap / speed
                keep = (scaled > 0) & (scaled < max_gap_ms) & (number > 1)
                cum = total + np.cumsum(np.where(keep, gap, 0.0))
                added["_cum"] = pa.array(cum)
                total = float(cum[-1])
            rows += n
            last = v[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])
    return scan


def _scanned(df: DataFrame, order: Sequence[Column], num_parts: int | None, value: str, prev: bool = False,
             running_max: bool = False, speed: float | None = None, max_gap_ms: float | None = None) -> DataFrame:
    """Range-partition, sort each range, scan it, and write the result once.

    The scan carries values as float64, exact for integers up to 2^53 in size:
    epoch milliseconds and their running sums stay far below it.
    """
    value_type = df.schema[value].dataType
    local_type = LongType() if isinstance(value_type, IntegralType) else DoubleType()
    fields = list(df.schema.fields) + [StructField(PART, LongType()), StructField("_rn", LongType())]
    if prev:
        fields.append(StructField("_prev_local", DoubleType()))
    if running_max:
        fields.append(StructField("_max_local", DoubleType()))
    if speed is not None:
        fields.append(StructField("_cum", DoubleType()))
    ranged = (_by_range(df, order, num_parts).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id().cast("bigint")))
    scanned = ranged.mapInArrow(_local_scan(value, prev, running_max, speed, max_gap_ms), StructType(fields))
    typed = scanned
    for c in ("_prev_local", "_max_local"):
        if c in typed.columns:
            typed = typed.withColumn(c, F.col(c).cast(local_type))
    if "_cum" in typed.columns:
        typed = typed.withColumn("_cum", F.col("_cum").cast("bigint"))
    return materialize(typed, "ordered_scan")


def with_previous(df: DataFrame, order: Sequence[Column], value: str, out: str,
                  num_parts: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order``, null for the first row."""
    rows = _scanned(df, order, num_parts, value, prev=True)
    last = rows.groupBy(PART).agg(F.max_by(value, "_rn").alias("_last"))
    carry = last.select(PART, F.lag("_last").over(_over_ranges()).alias("_prev_range"))
    return (_attach(rows, carry)
            .withColumn(out, F.when(F.col("_rn") == 1, F.col("_prev_range")).otherwise(F.col("_prev_local")))
            .drop("_prev_local", "_rn", "_prev_range", PART))


def with_previous_max(df: DataFrame, order: Sequence[Column], value: str, out: str,
                      num_parts: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly earlier in ``order``."""
    rows = _scanned(df, order, num_parts, value, running_max=True)
    per_range = rows.groupBy(PART).agg(F.max(value).alias("_range_max"))
    carry = per_range.select(
        PART, F.max("_range_max").over(_over_ranges().rowsBetween(Window.unboundedPreceding, -1))
        .alias("_max_before"))
    return (_attach(rows, carry)
            .withColumn(out, F.greatest(F.col("_max_local"), F.col("_max_before")))
            .drop("_max_local", "_max_before", "_rn", PART))


def retime(df: DataFrame, order: Sequence[Column], start_ms: int, speed: float,
           max_gap_ms: float, num_parts: int | None = None, time_col: str = "trade_time",
           position: str | None = None) -> DataFrame:
    """Move a trade table to ``start_ms`` and divide its gaps by ``speed``.

    The gap of a row is its ``time_col`` minus the previous row's in ``order``.
    A gap counts only if ``0 < gap / speed < max_gap_ms``; otherwise it adds
    nothing (it is not capped). The new time is ``start_ms + floor(sum of
    counted gaps up to the row / speed)``, so new times never decrease and rows
    tied on the whole key share one. With ``position``, also number the rows
    1, 2, ... in that order.
    """
    def counted(gap: Column) -> Column:
        scaled = gap / F.lit(float(speed))
        return F.when((scaled > F.lit(0.0)) & (scaled < F.lit(float(max_gap_ms))), gap).otherwise(F.lit(0))

    rows = _scanned(df, order, num_parts, time_col, speed=speed, max_gap_ms=max_gap_ms)
    ends = rows.groupBy(PART).agg(F.min_by(time_col, "_rn").alias("_first"),
                                  F.max_by(time_col, "_rn").alias("_last"),
                                  F.max_by("_cum", "_rn").alias("_total"),
                                  F.max("_rn").alias("_rows"))
    before = _over_ranges().rowsBetween(Window.unboundedPreceding, -1)
    upto = _over_ranges().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundary = F.coalesce(counted(F.col("_first") - F.lag("_last").over(_over_ranges())), F.lit(0))
    carry = (ends.withColumn("_boundary", boundary)
             .select(PART,
                     (F.coalesce(F.sum("_total").over(before), F.lit(0))
                      + F.sum("_boundary").over(upto)).alias("_carry"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")))
    out = _attach(rows, carry).withColumn(
        time_col, F.lit(start_ms) + F.floor((F.col("_carry") + F.col("_cum")) / F.lit(float(speed))))
    if position:
        out = out.withColumn(position, F.col("_rows_before") + F.col("_rn"))
    return out.drop("_rn", "_cum", "_carry", "_rows_before", PART)
