"""Quantiles per group: exact by distributed ranking, or approximate by a bounded sketch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.operators.ordered import PART, _by_range, materialize


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` with null equal to null; the right side is small."""
    if not keys:
        return left.join(right.withColumnRenamed(PART, "_r"), F.col(PART) == F.col("_r"), "inner").drop("_r")
    cond = F.col(PART) == F.col("_r")
    renamed = right.withColumnRenamed(PART, "_r")
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
        cond = cond & left[k].eqNullSafe(F.col(f"_r_{k}"))
    return left.join(renamed, cond, "inner").drop("_r", *[f"_r_{k}" for k in keys])


def _running_counts(by: Sequence[str]):
    """Running sum of ``_cnt`` within each group, along a range sorted by (group, value),
    carried across the range's Arrow batches."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last_total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            cnt = pdf["_cnt"].to_numpy(dtype="int64")
            if by:
                keys = pdf[list(by)]
                prev = keys.shift(1)
                changed = ((keys != prev) & ~(keys.isna() & prev.isna())).any(axis=1).to_numpy()
                first_key = tuple(None if pd.isna(v) else v for v in keys.iloc[0])
                changed[0] = first_key != last_key
                group = np.cumsum(changed)
                cum = pd.Series(cnt).groupby(group).cumsum().to_numpy()
                if not changed[0]:
                    cum = cum + np.where(group == group[0], last_total, 0)
                last_key = tuple(None if pd.isna(v) else v for v in keys.iloc[-1])
            else:
                cum = last_total + np.cumsum(cnt)
            last_total = int(cum[-1])
            yield pdf.assign(_cum_local=cum)
    return scan


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), num_parts: int | None = None) -> DataFrame:
    """For each group and each p, the ceil(p * n)-th smallest of the group's n non-null values.

    Rows are first counted per distinct (group, value), which merges repeats on
    the map side. The counts are range-partitioned on (group, value), so a hot
    group spreads over many tasks, and each range is sorted and scanned once for
    running counts; a group's counts in earlier ranges complete every value's
    rank. The ranked counts are written once to the shared folder, so ranks and
    range totals agree. Only values whose rank interval holds a target survive.
    Groups without values give no row; with no ``by``, the one result row holds
    nulls when there are no values.
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col(value).asc()]
    ranged = (_by_range(counts, order, num_parts).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id().cast("bigint")))
    schema = StructType(list(ranged.schema.fields) + [StructField("_cum_local", LongType())])
    rows = materialize(ranged.mapInPandas(_running_counts(by), schema), "quantile_ranks")
    per_range = rows.groupBy(PART, *by).agg(F.sum("_cnt").alias("_range_n"))
    group_w = Window.partitionBy(*by)
    carry = per_range.select(
        PART, *by,
        F.coalesce(F.sum("_range_n").over(group_w.orderBy(PART)
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"),
        F.sum("_range_n").over(group_w).alias("_n"))
    # Written first, so that Spark knows how small it is and doesn't shuffle the ranked counts to meet it.
    ranked = _join_on(rows, materialize(carry, "quantile_carries"), by).withColumn("_cum", F.col("_before") + F.col("_cum_local"))
    hits = []
    for p, name in zip(probs, names):
        target = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(str(p))))
        hit = (F.col("_cum") >= target) & ((F.col("_cum") - F.col("_cnt")) < target)
        ranked = ranked.withColumn(f"_hit_{name}", hit)
        hits.append(F.col(f"_hit_{name}"))
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    picked = ranked.where(any_hit)
    aggs = [F.max(F.when(F.col(f"_hit_{name}"), F.col(value))).alias(name) for name in names]
    return picked.groupBy(*by).agg(*aggs)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = (), rel_error: float = 0.01) -> DataFrame:
    """Approximate quantiles: observed values whose rank is within ``rel_error * n`` of exact.

    One mergeable sketch per group, of size bounded by ``1 / rel_error``, so a
    hot group costs no more memory than a cold one.
    """
    accuracy = int(round(1.0 / rel_error))
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
