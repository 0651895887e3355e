"""OHLCV and VWAP bars per symbol over epoch-aligned tumbling windows of event time.

The aggregate is one aggregation with one shuffle: Spark combines partial bars
on the map side, so a hot symbol never lands whole in one task, and the same
expressions run unchanged as a stateful streaming aggregation behind a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import ms_to_timestamp

def trade_order_key(time_col: str = "trade_time", id_col: str = "trade_id") -> Column:
    """The order of trades within a bar: ``(trade_time, trade_id)``, null ids first.

    A struct key makes ``min_by``/``max_by`` a sort-based aggregation. Packing
    the pair into one 38-digit decimal would keep a hash aggregation, but the
    decimal arithmetic on every trade measured about 30% slower than sorting
    each task's rows; both combine partial bars on the map side.
    """
    return F.struct(F.col(time_col), F.col(id_col))


# Decimal used for exact sums: each double enters as its shortest decimal text.
EXACT_SUM_TYPE = "decimal(38,12)"


def bar_measures(price: str = "price", quantity: str = "quantity",
                 time_col: str = "trade_time", id_col: str = "trade_id",
                 exact_sums: bool = False) -> list[Column]:
    """Aggregate expressions of one bar.

    open/close are the prices of the first/last trade that has a price, by
    (trade_time, trade_id); trade_count counts every row; vwap is
    sum(price * quantity) / sum(quantity), null when the volume is 0 or null.
    Double sums depend on the order partial sums meet; with ``exact_sums`` the
    volume and the price-quantity sum accumulate as decimals, so every
    partitioning gives the same bits (the mean price too), at some cost in speed.
    """
    p, q = F.col(price), F.col(quantity)
    key = F.when(p.isNotNull(), trade_order_key(time_col, id_col))
    if exact_sums:
        dq = q.cast(EXACT_SUM_TYPE)
        volume = F.sum(dq).cast("double")
        notional = F.sum((p * q).cast(EXACT_SUM_TYPE)).cast("double")
        mean = F.avg(p.cast(EXACT_SUM_TYPE)).cast("double")
    else:
        volume = F.sum(q)
        notional = F.sum(p * q)
        mean = F.avg(p)
    return [
        F.min_by(p, key).alias("open"),
        F.max(p).alias("high"),
        F.min(p).alias("low"),
        F.max_by(p, key).alias("close"),
        volume.alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.when(volume != F.lit(0.0), F.try_divide(notional, volume)).alias("vwap"),
        mean.alias("avg_price"),
    ]


def with_event_time(trades: DataFrame, time_col: str = "trade_time", out: str = "event_time") -> DataFrame:
    """Add the event time, a timestamp from epoch milliseconds."""
    return trades.withColumn(out, ms_to_timestamp(F.col(time_col)))


def aggregate_bars(timed: DataFrame, width: str = "1 minute", symbol: str = "symbol",
                   time_col: str = "trade_time") -> DataFrame:
    """Bars from trades that already carry ``event_time`` (and, on streams, a watermark)."""
    return (timed
            .groupBy(F.col(symbol).alias("symbol"), F.window("event_time", width).alias("window"))
            .agg(*bar_measures(time_col=time_col))
            .select("symbol",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "open", "high", "low", "close", "volume", "trade_count", "vwap", "avg_price"))


def timed_trades(trades: DataFrame, watermark: str | None = None, time_col: str = "trade_time") -> DataFrame:
    """Trades with an event time; rows without a trade time are dropped. With ``watermark``
    (streams), Spark tracks the greatest event time seen minus that delay."""
    timed = with_event_time(trades.where(F.col(time_col).isNotNull()), time_col)
    return timed.withWatermark("event_time", watermark) if watermark else timed


# Lengths of the bar widths a batch job accepts, in milliseconds.
_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60000, "hour": 3600000, "day": 86400000}


def width_ms(width: str) -> int:
    """Milliseconds of a width such as ``"1 minute"`` or ``"15 seconds"``."""
    count, unit = width.split()
    return int(count) * _UNIT_MS[unit.lower().rstrip("s")]


def ohlcv_bars(trades: DataFrame, width: str = "1 minute", watermark: str | None = None,
               symbol: str = "symbol", time_col: str = "trade_time", exact_sums: bool = False) -> DataFrame:
    """Bars per symbol and window ``[window_start, window_end)``; empty windows give no row.

    Rows without a trade time are ignored; repeated trades count. With
    ``watermark`` (streams), state for a window is dropped once the watermark
    passes its end and later rows for it are discarded. ``exact_sums`` makes the
    volume and VWAP independent of partitioning (see ``bar_measures``).

    In batch the window is an epoch-aligned long key. Rows without a time fall
    in one null group that is dropped after aggregation by a condition on an
    aggregate, which Spark cannot push below the aggregation; a filter on the
    time itself would be pushed into the projection and, over broker payloads,
    parse every JSON record again.
    """
    if watermark:
        return aggregate_bars(timed_trades(trades, watermark, time_col), width, symbol, time_col)
    w = width_ms(width)
    t = F.col(time_col)
    start = t - F.pmod(t, F.lit(w))
    return (trades
            .groupBy(F.col(symbol).alias("symbol"), start.alias("_start"))
            .agg(*bar_measures(time_col=time_col, exact_sums=exact_sums), F.max(t).alias("_latest"))
            .where(F.col("_latest").isNotNull())
            .select("symbol",
                    F.timestamp_millis(F.col("_start")).alias("window_start"),
                    F.timestamp_millis(F.col("_start") + F.lit(w)).alias("window_end"),
                    "open", "high", "low", "close", "volume", "trade_count", "vwap", "avg_price"))


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Add ``bar_date``, the UTC date of ``window_start``, as the archive's partition column."""
    return bars.withColumn("bar_date", F.to_date(F.col("window_start")))
