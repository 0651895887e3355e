"""Broker records: encode trades as keyed JSON, decode payloads against a fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.functions.text import json_object
from candlewick.schemas import TRADE, TRADE_COLUMNS


def decode_payload(envelopes: DataFrame, payload: str = "value", schema: StructType = TRADE,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Decode a UTF-8 JSON payload column and flatten it next to the ``keep`` columns.

    Parsing is permissive: text that is not one JSON object gives all nulls, a wrongly
    typed field (a quoted number) gives null for that field only, integers are
    read as doubles and unknown fields are ignored.
    """
    parsed = json_object(F.col(payload).cast("string"), schema)
    return (envelopes
            .select(*[F.col(c) for c in keep], parsed.alias("_record"))
            .select(*keep, *[F.col("_record")[f.name].alias(f.name) for f in schema.fields]))


def encode_records(trades: DataFrame, key: str = "symbol",
                   fields: Sequence[str] = TRADE_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed broker records: ``key`` is the symbol as UTF-8 bytes, ``value`` a JSON object
    holding exactly ``fields``, with nulls written as null."""
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return trades.select(*keep, F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value"))
