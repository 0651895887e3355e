"""A price and lag profile that grows with a capture: each file adds its own part once.

A part holds exact counts, extremes and sums, and quantile sketches that can be merged. The
sketches' rank error depends on their size, not on how many are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Values that a sketch keeps at its widest level; its rank error is then about 0.3%.
SKETCH_SIZE = 1000
PRICE_SUM = "decimal(38,12)"
PART = "file"


def add_file(trades: DataFrame, path: str, name: str) -> None:
    """Bring the profile at ``path`` up to date with one capture file. Adding a file again, under the same
    name, replaces its part."""
    size = F.lit(SKETCH_SIZE)
    lag = F.col("capture_time") - F.col("trade_time")
    prices = trades.groupBy("symbol").agg(
        F.count("*").alias("records"), F.count("price").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.sum(F.col("price").cast(PRICE_SUM)).alias("total"), F.kll_sketch_agg_double("price", size).alias("sketch"))
    lags = trades.select(lag.alias("lag")).agg(F.count("lag").alias("n"), F.sum("lag").alias("total"), F.kll_sketch_agg_bigint("lag", size).alias("sketch"))
    for part, table in ((prices, "prices"), (lags, "lags")):
        (part.withColumn(PART, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(f"{path}/{table}"))


def price_profile(spark: SparkSession, path: str, k: float = 1.5) -> DataFrame:
    """Per symbol of all files: ``records``, price range and mean, approximate quartiles, and fences ``k``
    interquartile ranges outside them. Without a price all but ``records`` are null."""
    merged = spark.read.parquet(f"{path}/prices").groupBy("symbol").agg(
        F.sum("records").alias("records"), F.sum("n").alias("n"), F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        F.sum("total").alias("total"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), F.lit(SKETCH_SIZE)).alias("sketch"))

    def quantile(p: float, name: str) -> Column:
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)

    iqr = F.col("q3") - F.col("q1")
    return (merged.select("symbol", "records", "min_price", "max_price",
                          F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("avg_price"),
                          quantile(0.25, "q1"), quantile(0.5, "median"), quantile(0.75, "q3"))
            .withColumn("lo", F.col("q1") - k * iqr).withColumn("hi", F.col("q3") + k * iqr))


def lag_profile(spark: SparkSession, path: str) -> DataFrame:
    """One row over all files: mean, median, 95th and 99th percentile of the capture lag in milliseconds."""
    merged = spark.read.parquet(f"{path}/lags").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("sketch")), F.lit(SKETCH_SIZE)).alias("sketch"))
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).alias(name)
                 for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))]
    return merged.select(F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean"), *quantiles)
