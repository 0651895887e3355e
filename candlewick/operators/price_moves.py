"""How prices move: after trades of either side, and together across symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
#: Fewer shared returns than this say nothing: two points always lie on a line.
LEAST_HOURS = 3


def _step_start(step_ms: int) -> Column:
    """The start of the epoch-aligned step that holds ``trade_time``."""
    return F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(step_ms))


def _last_price() -> Column:
    """The price of the latest trade; ties go to the greater id, then to the greater price."""
    return F.max_by("price", F.struct("trade_time", "trade_id", "price"))


def change_after_trades(trades: DataFrame, after_ms: int = 60_000) -> DataFrame:
    """Per symbol and side, the number of ``trades`` and the mean change in percent from a trade's price
    to the symbol's last price up to ``after_ms`` later. Rows need a price above 0.

    The later price lies in the trade's own step of ``after_ms`` or in the next one. So each row is sent to its
    step and, as a later price, to the step before, and no task needs all trades of a busy symbol.
    """
    start = _step_start(after_ms)
    steps = (trades.where("price > 0").select("symbol", "buyer_maker", "trade_time", "trade_id", "price")
             .withColumn("own_step", start).withColumn("step", F.explode(F.array(start, start - after_ms))))
    until = Window.partitionBy("symbol", "step").orderBy("trade_time").rangeBetween(Window.unboundedPreceding, after_ms)
    change = (F.col("later") - F.col("price")) / F.col("price") * 100
    return (steps.withColumn("later", _last_price().over(until)).where("step = own_step")
            .groupBy("symbol", "buyer_maker").agg(F.count("*").alias("trades"), F.round(F.avg(change), 9).alias("avg_change_pct")))


def hourly_returns(trades: DataFrame) -> DataFrame:
    """``symbol``, ``hour`` (its start in epoch ms) and ``hourly_return``: the hour's last price over that of
    the hour before, less 1. Hours without both prices above 0 are left out."""
    closes = (trades.where("price IS NOT NULL").withColumn("hour", _step_start(HOUR_MS))
              .groupBy("symbol", "hour").agg(_last_price().alias("close")).where("close > 0"))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    return (closes.withColumn("last_hour", F.lag("hour").over(by_hour)).withColumn("last_close", F.lag("close").over(by_hour))
            .where(F.col("hour") - F.col("last_hour") == HOUR_MS)
            .select("symbol", "hour", (F.col("close") / F.col("last_close") - 1).alias("hourly_return")))


def return_correlations(returns: DataFrame) -> DataFrame:
    """The correlation of every two symbols' returns over the hours that both have, if at least
    ``LEAST_HOURS``; null if either symbol's returns are all equal there.

    Its size follows the number of symbols and hours, not of trades: each hour meets at most all pairs of
    listed symbols, which are summed before they are shuffled.
    """
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("hourly_return").alias("a"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("hourly_return").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return (a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("hours"), F.when(varied, F.round(bounded, 6)).alias("correlation"))
            .where(F.col("hours") >= LEAST_HOURS))
