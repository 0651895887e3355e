"""Look into the state that a stopped bar stream left in its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

#: What the bar aggregation holds for an open window, in the order of ``operators.bars.bar_measures``.
_AT = "struct<trade_time:bigint,trade_id:bigint>"
HELD = (f"struct<open:double,open_at:{_AT},high:double,low:double,close:double,close_at:{_AT},volume:double,"
        "trade_count:bigint,notional:double,price_sum:double,prices:bigint>")


def open_bars(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The bars that the query with this ``checkpoint`` had not finished when it stopped, as they stood.

    Only the checkpoint is read, and nothing in it changes. The query must not drop repeats, as that
    needs a second state.
    """
    held = (spark.read.format("statestore").load(checkpoint)
            .select("key.symbol", F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                    F.col("value").cast(HELD).alias("held")).select("symbol", "window_start", "window_end", "held.*"))
    return held.select("symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "trade_count",
                       F.when(F.col("volume") != 0, F.try_divide("notional", "volume")).alias("vwap"),
                       F.try_divide("price_sum", "prices").alias("avg_price"))
