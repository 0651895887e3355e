import json
from collections import Counter
import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions.times import iso_to_ms
from candlewick.operators.codec import decode_payload, encode_records
from candlewick.schemas import TRADE

RECEIVED = dt.datetime(2026, 5, 6, 14, 30, 45, 200000, tzinfo=dt.timezone.utc)


def _frames(spark, messages):
    rows = [(i, RECEIVED, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "recv_id bigint, received_at timestamp, message string")


def _match(**fields):
    """A made-up match frame in the exchange's feed format, with ``fields`` overridden."""
    base = {"type": "match", "product_id": "ELM-EUR", "price": "812.25", "size": "3.5", "side": "buy",
            "trade_id": 7001, "time": "2026-03-04T05:06:07.089Z"}
    base.update(fields)

    return json.dumps(base)


def test_iso_times(spark):
    cases = {"2026-05-06T14:30:45.123Z": 1778077845123, "2026-05-06T14:30:45.123999Z": 1778077845123,
             "2026-05-06T14:30:45Z": 1778077845000, "2026-05-06T09:30:45.1-05:00": 1778077845100,
             "2026-05-06T20:00:45.123+05:30": 1778077845123, "2026-05-06 14:30:45Z": None,
             "2026-05-06T14:30:45.1234567Z": None, "2026-02-30T14:30:45Z": None, "n/a": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", iso_to_ms(F.col("t")).alias("ms"))
    assert {r.t: r.ms for r in df.collect()} == cases


def test_decode_is_permissive(spark):
    payloads = [b'{"symbol":"X","price":2,"quantity":1.5,"trade_time":5,"buyer_maker":true,"trade_id":9,"extra":1}',
                b'{"symbol":"X","price":"61250.00","quantity":null}', b'{"symbol":"X","pri', b""]
    env = spark.createDataFrame([(p,) for p in payloads], "value binary")
    rows = decode_payload(env, "value", TRADE).collect()
    assert tuple(rows[0]) == ("X", 2.0, 1.5, 5, True, 9)
    assert tuple(rows[1]) == ("X", None, None, None, None, None)
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3])


def test_encode_decode_round_trip(spark):
    trades = spark.createDataFrame([("X", 0.1 + 0.2, 1e-7, 1, None, None), (None, None, None, None, True, 3)], TRADE)
    back = decode_payload(encode_records(trades), "value", TRADE, keep=("key",))
    got = Counter((tuple(r)[1:], bytes(r.key) if r.key is not None else None) for r in back.collect())
    want = Counter((tuple(r), r.symbol.encode() if r.symbol else None) for r in trades.collect())
    assert got == want
