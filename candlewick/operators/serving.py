"""The serving table of bars: fixed-point items keyed by (symbol, window_start),
their current versions, and the dashboard's history, snapshot, series and text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import change_pct, fixed_text, half_up_decimal, is_up
from candlewick.functions.times import iso_text, minute_label
from candlewick.schemas import PRICE_TYPE, SERVING_COLUMNS

ITEM_KEY = ("symbol", "window_start")
MEASURES = ("open", "high", "low", "close", "volume", "vwap")
HISTORY_COLUMNS = ("window_start", "open", "high", "low", "close", "volume", "vwap", "trade_count")


def to_serving_items(bars: DataFrame) -> DataFrame:
    """Bars as serving items: ``yyyy-MM-ddTHH:mm:ssZ`` bounds, prices to 2 places and
    volume to 6, each ``floor(x * 10^d + 0.5) / 10^d`` as a decimal; nulls stay null."""
    def price(c: str):
        return half_up_decimal(F.col(c), 2, PRICE_TYPE.precision).alias(c)

    return bars.select(
        "symbol",
        iso_text(F.col("window_start")).alias("window_start"),
        iso_text(F.col("window_end")).alias("window_end"),
        price("open"), price("high"), price("low"), price("close"),
        half_up_decimal(F.col("volume"), 6, 24).alias("volume"),
        "trade_count",
        price("vwap"), price("avg_price"))


def current_items(items: DataFrame, key: Sequence[str] = ITEM_KEY, version: str = "batch_id") -> DataFrame:
    """The current version of every item: its row with the greatest ``version``.

    An aggregation per key, so Spark keeps one candidate per key on the map
    side and a key rewritten in many batches never gathers in one task.
    """
    cols = items.columns
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return items.groupBy(*key).agg(newest.alias("_item")).select(*[F.col("_item")[c].alias(c) for c in cols])


def history_rows(items: DataFrame, with_symbol: bool = True) -> DataFrame:
    """Items as history rows: measures as double with missing ones as 0, trade_count 0 if missing."""
    measures = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MEASURES]
    cols = (["symbol"] if with_symbol else []) + [
        "window_start", *measures, F.coalesce(F.col("trade_count"), F.lit(0)).cast("bigint").alias("trade_count")]
    return items.select(*cols)


def for_symbol(items: DataFrame, symbol: str) -> DataFrame:
    """Items of one symbol; the argument is upper-cased, stored symbols compare exactly.

    The predicate is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return items.where(F.col("symbol") == F.lit(symbol.upper()))


def bar_history(items: DataFrame, symbol: str | None = None, limit: int = 60,
                newest: bool = False) -> DataFrame:
    """History of current items, ascending by window_start.

    The oldest ``limit`` bars by default (what the dashboard reads), the newest
    ``limit`` with ``newest=True``. For one symbol: a top-k of that symbol. For
    all symbols: a per-symbol ``row_number`` filter, which Spark plans as a
    group limit applied before the shuffle.
    """
    order = F.col("window_start").desc() if newest else F.col("window_start").asc()
    if symbol is not None:
        rows = history_rows(current_items(for_symbol(items, symbol)), with_symbol=False)
        return rows.orderBy(order).limit(limit).orderBy("window_start")
    rows = history_rows(current_items(items))
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy(order))
    return rows.withColumn("_rn", rn).where(F.col("_rn") <= limit).drop("_rn")


def latest_bar(rows: DataFrame) -> DataFrame:
    """Per symbol, the history row with the greatest window_start."""
    cols = [c for c in rows.columns if c != "symbol"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("window_start"))
    return rows.groupBy("symbol").agg(last.alias("_bar")).select("symbol", *[F.col("_bar")[c].alias(c) for c in cols])


def snapshot(rows: DataFrame) -> DataFrame:
    """The dashboard's latest-bar figures of each symbol's rows."""
    return latest_bar(rows).select(
        "symbol", "window_start", "close", "vwap",
        change_pct(F.col("open"), F.col("close")).alias("change_pct"),
        "high", "low", "volume", "trade_count",
        is_up(F.col("open"), F.col("close")).alias("is_up"))


def latest_snapshot(items: DataFrame) -> DataFrame:
    """Per symbol, figures of its latest current bar, with null measures read as 0."""
    return snapshot(history_rows(current_items(items)))


def bar_series(items: DataFrame) -> DataFrame:
    """Chart series of every current bar: minute label, close, vwap, volume and direction."""
    rows = history_rows(current_items(items))
    return rows.select("symbol", "window_start",
                       minute_label(F.col("window_start").cast("timestamp")).alias("label"),
                       "close", "vwap", "volume",
                       is_up(F.col("open"), F.col("close")).alias("is_up"))


def button_label(symbol: str = "symbol"):
    """The symbol with its first 'USD' removed (``QRXUSD`` -> ``QRX``)."""
    s = F.col(symbol)
    pos = F.instr(s, "USD")
    return F.when(pos > 0, F.concat(F.substring(s, F.lit(1), pos - 1), F.substring(s, pos + 3, F.lit(1 << 30)))
                  ).otherwise(s)


def panel_text(snap: DataFrame) -> DataFrame:
    """Display text of each symbol's latest-bar figures: '$' prices to 2 decimals, volume
    to 4, signed change to 3 with '%', all rounded half up on the exact double."""
    def money(c: str):
        return F.concat(F.lit("$"), fixed_text(F.col(c), 2)).alias(f"{c}_text")

    change = F.concat(F.when(F.col("change_pct") >= 0, F.lit("+")).otherwise(F.lit("")),
                      fixed_text(F.col("change_pct"), 3), F.lit("%"))
    return snap.select("symbol", button_label().alias("label"),
                       money("close"), money("vwap"), change.alias("change_text"),
                       money("high"), money("low"),
                       fixed_text(F.col("volume"), 4).alias("volume_text"),
                       F.col("trade_count").alias("trades"))


def daily_report(items: DataFrame) -> DataFrame:
    """Current items summed up per symbol and UTC date, with the change from the close of the
    symbol's latest earlier date that has one. Missing measures are skipped."""
    def at(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("window_start"))

    weight = F.when(F.col("vwap").isNotNull(), F.col("volume")).cast("double")
    days = (items.groupBy("symbol", F.to_date(F.substring("window_start", 1, 10)).alias("bar_date"))
            .agg(F.min_by("open", at("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", at("close")).alias("close"), F.sum("volume").alias("volume"),
                 F.sum("trade_count").alias("trade_count"),
                 F.try_divide(F.sum(F.col("vwap").cast("double") * weight), F.sum(weight)).alias("vwap")))
    earlier = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    close, before = F.col("close").cast("double"), F.col("prev_close").cast("double")
    return (days.withColumn("prev_close", F.last("close", ignorenulls=True).over(earlier))
            .withColumn("change_pct", F.when(close.isNotNull() & (before == 0), F.lit(0.0))
                        .otherwise(F.try_divide(close - before, before) * 100)))
