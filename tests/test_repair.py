"""Repair of topic records, on payloads made up for the test."""

import json

from candlewick.operators.codec import decode_payload
from candlewick.plans.repair import repair_topic_records

SOUND = {"symbol": "ABC", "price": 1.5, "quantity": 2, "trade_time": 7, "buyer_maker": True, "trade_id": 9}


def test_repaired_records_are_published_and_others_set_aside(spark, tmp_path):
    changes = [{}, {"price": "1.50"}, {"symbol": " abc ", "trade_id": "9"}, {"price": "1,5"}, {"trade_time": "7.0"},
               {"quantity": None}, {"symbol": "XYZ"}, {"price": "+1"}, {"price": "1.5\n"}, {"trade_id": "9" * 30}]
    payloads = [json.dumps(SOUND | change) for change in changes] + ["", '{"symbol": "ABC"']
    rows = [(0, i, bytearray(text.encode())) for i, text in enumerate(payloads)]
    spark.createDataFrame(rows, "partition int, offset long, value binary").write.parquet(f"{tmp_path}/kafka_trades.parquet")
    spark.createDataFrame([("ABC",), (None,)], "symbol string").write.parquet(f"{tmp_path}/products.parquet")
    found = {r.offset: r for r in repair_topic_records(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert set(found) == set(range(1, 12))
    assert {i for i, r in found.items() if r.repaired} == {1, 2}
    assert found[2][3:] == ("ABC", 1.5, 2.0, 7, True, 9) and found[3][3:] == (None,) * 6
    published = decode_payload(spark.read.parquet(f"{tmp_path}/out/outbox"), keep=("key",)).collect()
    assert [(bytes(r.key), *r[1:]) for r in published] == [(b"ABC", *found[2][3:])] * 2
    dead = {r.offset: bytes(r.value) for r in spark.read.parquet(f"{tmp_path}/out/dead_letters").collect()}
    assert dead == {i: payloads[i].encode() for i in range(3, 12)}
