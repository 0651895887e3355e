"""Data-quality profile of a trade capture: counts, duplicates, nulls, price outliers,
capture lag and a weighted quality score.

Every measure is a distributed aggregate; single-row results are combined by
joining one-row tables on a constant key, never by collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ordered import materialize
from candlewick.operators.quantiles import approx_quantiles, exact_quantiles

TRADE_KEY = ("trade_id", "symbol")
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")
LAG_PROBS = (0.5, 0.95, 0.99)
# Score weights: completeness, uniqueness, outlier-free share.
SCORE_WEIGHTS = (0.4, 0.3, 0.3)


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Combine single-row results side by side (each input has exactly one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), on="_one", how="inner")
    return out.drop("_one")


def overview(trades: DataFrame) -> DataFrame:
    """Rows, distinct symbols (a null symbol counts as one value) and the trade-time span."""
    return (trades
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct("symbol")).alias("symbols"),
                 F.min("trade_time").alias("earliest"),
                 F.max("trade_time").alias("latest"))
            .withColumn("span_sec", (F.col("latest") - F.col("earliest")) / F.lit(1000.0))
            .withColumn("span_min", F.col("span_sec") / F.lit(60.0)))


def symbol_stats(trades: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct non-null trade ids, price range, mean, sample deviation
    and mean quantity."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("trade_id").alias("unique_trades"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
        F.avg("quantity").alias("avg_qty"))


def list_symbols(df: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Distinct symbols in code-point order; a null symbol is one row."""
    return df.select(symbol).distinct().orderBy(F.col(symbol).asc_nulls_first())


def dedupe(trades: DataFrame, keys: Sequence[str] = TRADE_KEY) -> DataFrame:
    """One whole input row per distinct key, null equal to null."""
    return trades.dropDuplicates(list(keys))


def dedupe_earliest(trades: DataFrame, keys: Sequence[str] = TRADE_KEY,
                    by: str = "capture_time") -> DataFrame:
    """One row per key: the copy with the smallest ``by``, nulls last; ties take any.

    An aggregation, not a window, so the map side keeps one candidate per key
    and a key with very many copies never gathers in one task.
    """
    cols = trades.columns
    rank = F.struct(F.col(by).isNull(), F.col(by))
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), rank)
    return trades.groupBy(*keys).agg(best.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])


def key_copies(trades: DataFrame, keys: Sequence[str] = TRADE_KEY) -> DataFrame:
    """Rows per distinct key, null equal to null."""
    return trades.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_stats(trades: DataFrame, keys: Sequence[str] = TRADE_KEY) -> DataFrame:
    """total, unique keys, duplicates = total - unique, and duplicates as a percentage."""
    return (key_copies(trades, keys)
            .agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total"),
                 F.count(F.lit(1)).alias("unique"))
            .withColumn("duplicates", F.col("total") - F.col("unique"))
            .withColumn("duplicate_pct",
                        F.when(F.col("total") > 0, F.lit(100.0) * F.col("duplicates") / F.col("total"))
                        .otherwise(F.lit(0.0))))


def duplicate_trades(trades: DataFrame, keys: Sequence[str] = TRADE_KEY,
                     capture: str = "capture_time") -> DataFrame:
    """Keys with more than one row: copies, distinct whole rows and the capture range."""
    whole = F.struct(*[F.col(c) for c in trades.columns])
    return (trades.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(whole).alias("distinct_rows"),
                 F.min(capture).alias("first_capture"),
                 F.max(capture).alias("last_capture"))
            .where(F.col("copies") > 1))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: its name, rows where it is null, and whether it has none.

    One aggregation over all columns, then an unpivot of the single row.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], list(df.columns), "column", "nulls")
            .withColumn("is_clean", F.col("nulls") == 0))


def iqr_fences(trades: DataFrame, k: float = 1.5, rel_error: float | None = 0.01,
               num_parts: int | None = None) -> DataFrame:
    """Per symbol with prices: quartiles, IQR and fences ``[q1 - k*IQR, q3 + k*IQR]``.

    ``rel_error`` gives approximate quartiles from a bounded sketch; ``None``
    gives exact ones (the ceil(p * n)-th smallest price).
    """
    if rel_error is None:
        q = exact_quantiles(trades, "price", QUARTILES, QUARTILE_NAMES, by=["symbol"], num_parts=num_parts)
    else:
        q = approx_quantiles(trades, "price", QUARTILES, QUARTILE_NAMES, by=["symbol"], rel_error=rel_error)
    iqr = F.col("q3") - F.col("q1")
    return q.select("symbol", "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(k) * iqr).alias("lo"),
                    (F.col("q3") + F.lit(k) * iqr).alias("hi"))


def flag_outliers(trades: DataFrame, fences: DataFrame) -> DataFrame:
    """Add the symbol's fences and ``is_outlier``: price strictly below lo or above hi.

    The fences table has one row per symbol. It is written first, so Spark knows its
    size and broadcasts it when that allows, instead of shuffling all trades. A null price, or a symbol
    without fences, is never an outlier.
    """
    f = materialize(fences.select(F.col("symbol").alias("_fsym"), "lo", "hi"), "fences")
    joined = trades.join(f, trades["symbol"].eqNullSafe(F.col("_fsym")), "left").drop("_fsym")
    outlier = (F.col("price") < F.col("lo")) | (F.col("price") > F.col("hi"))
    return joined.withColumn("is_outlier", F.coalesce(outlier, F.lit(False)))


def outlier_counts(trades: DataFrame, fences: DataFrame) -> DataFrame:
    """Outliers per symbol that has fences, 0 if none."""
    flagged = flag_outliers(trades, fences).where(F.col("lo").isNotNull())
    return flagged.groupBy("symbol").agg(F.count_if(F.col("is_outlier")).alias("outliers"))


def with_lag(trades: DataFrame) -> DataFrame:
    """``lag_ms = capture_time - trade_time``; null when either is null, negatives kept."""
    return trades.withColumn("lag_ms", F.col("capture_time") - F.col("trade_time"))


def lag_stats(trades: DataFrame, rel_error: float | None = 0.0001, num_parts: int | None = None,
              lag: str = "lag_ms") -> DataFrame:
    """Mean lag and its 50th, 95th and 99th percentiles, exact when ``rel_error`` is None."""
    lagged = with_lag(trades) if lag not in trades.columns else trades
    lagged = lagged.where(F.col(lag).isNotNull())
    names = ("p50", "p95", "p99")
    if rel_error is None:
        q = exact_quantiles(lagged, lag, LAG_PROBS, names, num_parts=num_parts)
    else:
        q = approx_quantiles(lagged, lag, LAG_PROBS, names, rel_error=rel_error)
    avg = lagged.agg(F.avg(lag).alias("avg_lag"))
    return one_row_join(avg, q).select("avg_lag", *[F.col(n).cast("bigint").alias(n) for n in names])


def score(uniqueness: Column, outlier_free: Column, completeness: Column | None = None,
          weights: tuple[float, float, float] = SCORE_WEIGHTS) -> Column:
    """``100 * (w1 * completeness + w2 * uniqueness + w3 * outlier_free)``; completeness
    defaults to the constant 1, so nulls never lower the score."""
    c = completeness if completeness is not None else F.lit(1.0)
    return F.lit(100.0) * (F.lit(weights[0]) * c + F.lit(weights[1]) * uniqueness
                           + F.lit(weights[2]) * outlier_free)


def _share(part: Column, total: Column) -> Column:
    return F.when(total > 0, part / total).otherwise(F.lit(1.0))


def quality_score(trades: DataFrame, keys: Sequence[str] = TRADE_KEY, num_parts: int | None = None,
                  measured: bool = False) -> DataFrame:
    """One row: total, unique keys, outliers against exact fences, the two rates and the score.

    With ``measured``, completeness is the share of non-null cells and both
    scores are returned.
    """
    fences = iqr_fences(trades, rel_error=None, num_parts=num_parts)
    flagged = flag_outliers(trades, fences)
    cells = None
    for c in trades.columns:
        term = F.count(F.col(c))
        cells = term if cells is None else cells + term
    per_row = flagged.agg(F.count(F.lit(1)).alias("total"),
                          F.count_if(F.col("is_outlier")).alias("outliers"),
                          cells.alias("_cells"))
    uniq = key_copies(trades, keys).agg(F.count(F.lit(1)).alias("unique"))
    total = F.col("total")
    out = (one_row_join(per_row, uniq)
           .withColumn("uniqueness", _share(F.col("unique"), total))
           .withColumn("outlier_free", F.when(total > 0, F.lit(1.0) - F.col("outliers") / total)
                       .otherwise(F.lit(1.0)))
           .withColumn("completeness", _share(F.col("_cells"), total * F.lit(len(trades.columns))))
           .withColumn("score", score(F.col("uniqueness"), F.col("outlier_free"))))
    if measured:
        return out.select("total", "completeness", "uniqueness", "outlier_free", "score",
                          score(F.col("uniqueness"), F.col("outlier_free"), F.col("completeness"))
                          .alias("score_measured"))
    return out.select("total", "unique", "outliers", "uniqueness", "outlier_free", "score")


def profile(trades: DataFrame, keys: Sequence[str] = TRADE_KEY, num_parts: int | None = None) -> DataFrame:
    """The whole profile in one row.

    records, symbols, span_sec, duplicates, duplicate_pct, null_columns,
    outliers (exact fences), lag_avg and exact lag percentiles, and the score.
    Four scans of the input, each a distributed aggregate. A capture without a
    ``capture_time`` column has no lag: those figures are null.
    """
    fences = iqr_fences(trades, rel_error=None, num_parts=num_parts)
    has_lag = "capture_time" in trades.columns
    flagged = flag_outliers(trades, fences)
    lag_avg = F.avg(F.col("capture_time") - F.col("trade_time")) if has_lag else F.lit(None).cast("double")
    scan = flagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("trade_time").alias("_earliest"),
        F.max("trade_time").alias("_latest"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        lag_avg.alias("lag_avg"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in trades.columns])
    null_columns = sum((F.when(F.col(f"_null_{c}") > 0, F.lit(1)).otherwise(F.lit(0)) for c in trades.columns),
                       F.lit(0))
    keyed = key_copies(trades, keys).agg(F.count(F.lit(1)).alias("_unique"),
                                         F.count_distinct(F.struct("symbol")).alias("symbols"))
    lag_names = ("lag_p50", "lag_p95", "lag_p99")
    if has_lag:
        lag_q = exact_quantiles(with_lag(trades), "lag_ms", LAG_PROBS, lag_names, num_parts=num_parts)
    else:
        lag_q = trades.agg(*[F.lit(None).cast("bigint").alias(n) for n in lag_names])
    rec = F.col("records")
    dup = rec - F.col("_unique")
    return (one_row_join(scan, keyed, lag_q)
            .select("records", "symbols",
                    ((F.col("_latest") - F.col("_earliest")) / F.lit(1000.0)).alias("span_sec"),
                    dup.alias("duplicates"),
                    F.when(rec > 0, F.lit(100.0) * dup / rec).otherwise(F.lit(0.0)).alias("duplicate_pct"),
                    null_columns.cast("int").alias("null_columns"),
                    "outliers", "lag_avg",
                    F.col("lag_p50").cast("bigint").alias("lag_p50"),
                    F.col("lag_p95").cast("bigint").alias("lag_p95"),
                    F.col("lag_p99").cast("bigint").alias("lag_p99"),
                    F.when(rec > 0, score(F.col("_unique") / rec, F.lit(1.0) - F.col("outliers") / rec))
                    .otherwise(F.lit(100.0)).alias("score")))


ID_BLOCK_BITS = 20


def missed_ids(trades: DataFrame) -> DataFrame:
    """Runs of trade ids absent between a symbol's smallest and greatest id, with the time
    of the trade before and after each run. Null ids are ignored.

    Ids are compared within blocks of 2^20, so a busy symbol spreads over many tasks; a
    second, small table of the blocks' ends finds the runs between blocks.
    """
    ids = (trades.where(F.col("trade_id").isNotNull())
           .select("symbol", F.shiftright("trade_id", ID_BLOCK_BITS).alias("block"), "trade_id", "trade_time")
           .repartition("symbol", "block").groupBy("symbol", "block", "trade_id")
           .agg(F.min("trade_time").alias("earliest"), F.max("trade_time").alias("latest")))
    seen = ids.select("symbol", "block", F.struct("trade_id", "earliest", "latest").alias("here"))
    within = Window.partitionBy("symbol", "block").orderBy("here")
    inside = seen.select("symbol", F.lag("here").over(within).alias("before"), F.col("here").alias("after"))
    ends = seen.groupBy("symbol", "block").agg(F.min("here").alias("after"), F.max("here").alias("last"))
    between = ends.select("symbol", F.lag("last").over(Window.partitionBy("symbol").orderBy("block")).alias("before"), "after")
    first, last = F.col("before.trade_id") + 1, F.col("after.trade_id") - 1
    return inside.unionByName(between).where(first <= last).select(
        "symbol", first.alias("first_id"), last.alias("last_id"), (last - first + 1).alias("missed"),
        F.col("before.earliest").alias("from_time"), F.col("after.latest").alias("to_time"))
