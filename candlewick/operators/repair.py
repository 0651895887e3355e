"""Repair topic records whose trades can't be read as they were sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candlewick.functions.text import json_object
from candlewick.schemas import TRADE, TRADE_COLUMNS

#: The fields a usable trade has, and how a number sent as text must look to be read.
NUMBERS = {"price": r"^-?[0-9]+(\.[0-9]+)?\z", "quantity": r"^-?[0-9]+(\.[0-9]+)?\z",
           "trade_time": r"^-?[0-9]+\z", "trade_id": r"^-?[0-9]+\z"}
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tidy_symbol(symbol: Column) -> Column:
    """Without white space of any script at its ends, and a-z in upper case."""
    return F.translate(F.regexp_replace(symbol, r"(?U)^\s+|\s+\z", ""), LOWER, UPPER)


def repair_trades(records: DataFrame, products: DataFrame, payload: str = "value") -> DataFrame:
    """The records without a usable trade, with ``repaired`` and the ``trade`` (null if it can't be repaired).

    A trade is usable if its symbol is some product's and no number is missing. Two repairs are tried
    together: numbers sent as text are read, and symbols are tidied. ``products`` has the listed symbols.
    """
    text = F.col(payload).cast("string")
    as_text = StructType([StructField(name, StringType()) for name in NUMBERS])
    read = records.withColumn("_sent", json_object(text, TRADE)).withColumn("_text", json_object(text, as_text))

    def number(name: str) -> Column:
        found = F.col("_text")[name]
        return F.coalesce(F.col("_sent")[name], F.when(found.rlike(NUMBERS[name]), found.try_cast(TRADE[name].dataType)))

    values = {name: F.col("_sent")[name] for name in TRADE_COLUMNS} | {name: number(name) for name in NUMBERS}
    values["symbol"] = tidy_symbol(F.col("_sent")["symbol"])
    fixed = read.withColumn("trade", F.struct(*[value.alias(name) for name, value in values.items()])).drop("_text")
    listed = products.select("symbol").where("symbol IS NOT NULL").distinct()
    fixed = (fixed.join(listed.select(F.col("symbol").alias("_as_sent")), F.col("_sent")["symbol"] == F.col("_as_sent"), "left")
             .join(listed.select(F.col("symbol").alias("_tidy")), F.col("trade")["symbol"] == F.col("_tidy"), "left"))

    def usable(trade: str, symbol: str) -> Column:
        found = F.col(symbol).isNotNull()
        for name in NUMBERS:
            found &= F.col(trade)[name].isNotNull()
        return found

    return (fixed.where(~usable("_sent", "_as_sent")).withColumn("repaired", usable("trade", "_tidy"))
            .withColumn("trade", F.when(F.col("repaired"), F.col("trade"))).drop("_sent", "_as_sent", "_tidy"))
