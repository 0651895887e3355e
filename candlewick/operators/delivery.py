"""Latency and load of a trade flow: delivery lag, replay latency and trades per minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.quality import one_row_join
from candlewick.operators.quantiles import exact_quantiles

PROBS = (0.5, 0.95, 0.99)


def delivery_lag(df: DataFrame, arrived_ms: Column, sent_ms: Column, num_parts: int | None = None) -> DataFrame:
    """One row over rows where both times are set: records, mean lag, exact p50/p95/p99
    (the ceil(p * n)-th smallest lag) and the greatest lag. No rows: 0 and nulls."""
    lags = df.select((arrived_ms - sent_ms).alias("lag_ms")).where(F.col("lag_ms").isNotNull())
    basic = lags.agg(F.count(F.lit(1)).alias("records"), F.avg("lag_ms").alias("avg_lag_ms"),
                     F.max("lag_ms").alias("max_lag_ms"))
    q = exact_quantiles(lags, "lag_ms", PROBS, ("p50", "p95", "p99"), num_parts=num_parts)
    return one_row_join(basic, q).select("records", "avg_lag_ms", "p50", "p95", "p99", "max_lag_ms")


def per_minute(df: DataFrame, time_ms: str = "capture_time") -> DataFrame:
    """Rows per epoch-aligned UTC minute of ``time_ms``; rows without a time are not counted."""
    minute = F.timestamp_millis(F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(60000)))
    return (df.where(F.col(time_ms).isNotNull())
            .groupBy(minute.alias("minute"))
            .agg(F.count(F.lit(1)).alias("records")))
