"""Jobs that keep stored results right while streams run, stop and restart. All trades, frames and
items here are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from candlewick.functions.text import json_object
from candlewick.operators.history import captured_rows, merge_trades, topic_rows
from candlewick.operators.sketch_profile import add_file, lag_profile, price_profile
from candlewick.plans import live, streams
from candlewick.plans.replay import replay_rows, resume_replay
from candlewick.schemas import FEED_MESSAGE, KAFKA_ENVELOPE, TRADE
from candlewick.sinks.serving import compact_in_place, upsert_batch, upsert_corrections
from candlewick.sources.serving import read_serving, stored_items
from fixtures import T0, ten_trades

ITEM = ("symbol string, window_start string, window_end string, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
        "close decimal(18,2), volume decimal(24,6), trade_count bigint, vwap decimal(18,2), avg_price decimal(18,2)")


def _items(spark, counts):
    rows = [("X", minute, minute, None, None, None, None, None, n, None, None) for minute, n in counts.items()]
    return spark.createDataFrame(rows, ITEM)


def _counts(items):
    return {r.window_start: r.trade_count for r in items.collect()}


def _topic(spark, trades, path, first_offset=0):
    """Append trades (symbol, price, seconds after T0, id) to a topic table."""
    rows = [(s.encode(), json.dumps({"symbol": s, "price": p, "quantity": 1.0, "trade_time": T0 + sec * 1000, "buyer_maker": False,
                                     "trade_id": i}).encode(), "trades-raw", 0, first_offset + n, None, 0)
            for n, (s, p, sec, i) in enumerate(trades)]
    (spark.createDataFrame(rows, KAFKA_ENVELOPE).withColumn("timestamp", F.timestamp_seconds(F.lit(T0 // 1000) + F.col("offset")))
     .coalesce(1).write.mode("append").parquet(path))


def test_compaction_keeps_current_items_while_the_stream_goes_on(spark, scratch):
    path = f"{scratch}/serving"
    for batch, counts in enumerate([{"a": 1, "b": 1}, {"b": 2, "c": 1}, {"c": 2, "d": 1}]):
        upsert_batch(_items(spark, counts), path, batch)
    current = {"a": 1, "b": 2, "c": 2, "d": 1}
    compact_in_place(spark, path)
    assert _counts(read_serving(spark, path)) == current and stored_items(spark, path).count() == 4
    assert not os.path.exists(f"{path}/batch_id=0") and not os.path.exists(f"{path}/batch_id=1")
    compact_in_place(spark, path)
    assert stored_items(spark, path).count() == 4
    for batch, counts in ((1, {"b": 2, "c": 1}), (2, {"c": 2, "d": 1})):  # retries
        upsert_batch(_items(spark, counts), path, batch)
        assert _counts(read_serving(spark, path)) == current
    upsert_batch(_items(spark, {"a": 5}), path, 3)
    compact_in_place(spark, path)
    assert _counts(stored_items(spark, path)) == current | {"a": 5} and stored_items(spark, path).count() == 4


def test_a_retried_batch_cannot_undo_a_correction(spark, scratch):
    path = f"{scratch}/serving"
    upsert_batch(_items(spark, {"a": 1, "b": 1}), path, 7)
    upsert_corrections(_items(spark, {"a": 2}), path, run=0)
    upsert_batch(_items(spark, {"a": 1, "b": 1}), path, 7)
    upsert_batch(_items(spark, {"b": 3}), path, 8)
    assert _counts(read_serving(spark, path)) == {"a": 2, "b": 3}
    compact_in_place(spark, path)
    assert _counts(read_serving(spark, path)) == {"a": 2, "b": 3}
    upsert_corrections(_items(spark, {"a": 4}), path, run=1)
    assert _counts(read_serving(spark, path)) == {"a": 4, "b": 3}


def test_late_trades_are_put_back_into_their_bars(spark, scratch):
    _topic(spark, [("X", 1.0, 10, 1), ("X", 2.0, 70, 2), ("X", 3.0, 300, 3), ("X", 9.0, 20, 4)], f"{scratch}/kafka_trades.parquet")
    serving = f"{scratch}/serving"
    upsert_batch(_items(spark, {"2026-05-06T14:30:00Z": 1, "2026-05-06T14:31:00Z": 1}), serving, 0)
    rows = live.late_bar_corrections(spark, scratch, serving).collect()
    assert [(r.late_trades, r.trade_count, r.high, r.close) for r in rows] == [(1, 2, 9.0, 9.0)]
    assert _counts(read_serving(spark, serving)) == {"2026-05-06T14:30:00Z": 2, "2026-05-06T14:31:00Z": 1}


def test_alerts_go_on_after_a_restart(spark, scratch):
    captured = [("X", float(p), 1.0, T0, False, p, T0) for p in range(10, 20)]
    spark.createDataFrame(captured, ten_trades(spark).schema).write.parquet(f"{scratch}/captured_trades.parquet")
    topic, out = f"{scratch}/kafka_trades.parquet", f"{scratch}/out"
    _topic(spark, [("X", 15.0, 1, 1), ("X", 99.0, 2, 2), ("Y", 99.0, 2, 3)], topic)
    first = live.live_outlier_alerts(spark, scratch, out)
    assert [(r.trade_id, r.price) for r in first.collect()] == [(2, 99.0)]
    _topic(spark, [("X", 0.5, 3, 4), ("X", 16.0, 3, 5)], topic, first_offset=3)
    assert sorted(r.trade_id for r in live.live_outlier_alerts(spark, scratch, out).collect()) == [2, 4]


def test_every_frame_is_published_or_set_aside_once(spark, scratch):
    def frames(first, prices):
        texts = [json.dumps({"type": "match", "product_id": "ELM-EUR", "price": p, "size": "2", "side": "buy", "trade_id": first + i,
                             "time": "2026-03-04T05:06:07.089Z"}) for i, p in enumerate(prices)]
        rows = [(first + i, text) for i, text in enumerate([*texts, "no frame", '{"type": "heartbeat"}'])]
        (spark.createDataFrame(rows, "recv_id bigint, message string").withColumn("received_at", F.current_timestamp())
         .select("recv_id", "received_at", "message").write.mode("append").parquet(f"{scratch}/feed_messages.parquet"))

    out = f"{scratch}/out"
    frames(0, ["10", "11", "n/a"])
    first = live.feed_to_dashboard(spark, scratch, out).collect()
    assert [(r.symbol, r.trade_count, r.close) for r in first] == [("ELMEUR", 2, 11.0)]
    frames(100, ["12", "", "13"])
    again = live.feed_to_dashboard(spark, scratch, out).collect()
    assert [(r.trade_count, r.close, r.volume) for r in again] == [(4, 13.0, 8.0)]
    assert spark.read.parquet(f"{out}/topic").count() == 4
    assert sorted(r.recv_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 101]


def test_merging_again_adds_nothing_and_leaves_other_parts_alone(spark, scratch):
    path, trades = f"{scratch}/history", ten_trades(spark).where("symbol = 'BTCUSD'")
    merge_trades(captured_rows(trades), path)
    far = captured_rows(trades.limit(1).withColumn("trade_id", F.lit(900_000_000_000)))
    merge_trades(far, path)
    def files():
        return {name: os.stat(f"{path}/id_range=0/{name}").st_mtime_ns for name in os.listdir(f"{path}/id_range=0")}

    before, rows = files(), spark.read.parquet(path).count()
    merge_trades(far, path)
    assert files() == before and spark.read.parquet(path).count() == rows == 7
    topic = trades.where("trade_id = 1").withColumn("price", F.lit(1.0)).selectExpr(
        "*", "current_timestamp() AS timestamp", "0 AS partition", "5L AS offset")
    merge_trades(topic_rows(topic), path)
    one = spark.read.parquet(path).where("trade_id = 1").collect()
    assert [(r.price, r.in_capture, r.in_topic) for r in one] == [(100.0, True, True)]


def test_accepted_batches_are_not_sent_again(spark, scratch):
    rows, sent = replay_rows(ten_trades(spark), batch_size=3), []

    def stream(refused):
        def put(records):
            numbers = sorted({r.batch_no for r in records.select("batch_no").collect()})
            sent.append(numbers)
            failed = F.when(F.col("batch_no").isin(refused or [-1]), F.col("records")).otherwise(0)
            return records.groupBy("batch_no").agg(F.count("*").alias("records")).select(
                "batch_no", "records", (F.col("records") - failed).alias("accepted"), failed.alias("failed"))
        return put

    with pytest.raises(RuntimeError, match="refused"):
        resume_replay(rows, f"{scratch}/ledger", stream([2, 3]))
    assert resume_replay(rows, f"{scratch}/ledger", stream([])).count() == 2
    assert resume_replay(rows, f"{scratch}/ledger", stream([])).count() == 0
    assert sent == [[0, 1, 2, 3], [2, 3], []]


def test_profile_grows_by_files_and_adds_each_once(spark, scratch):
    trades = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'A', 'B') AS symbol", "CAST(id AS double) AS price", "id AS trade_time", "IF(id % 5 = 0, NULL, id + 40) AS capture_time")
    path = f"{scratch}/profile"
    for name, part in (("one", "price < 1000"), ("two", "price >= 1000"), ("one", "price < 1000")):
        add_file(trades.where(part), path, name)
    add_file(spark.createDataFrame([("C", None, 1, None)], "symbol string, price double, trade_time long, capture_time long"), path, "three")
    rows = {r.symbol: r for r in price_profile(spark, path).collect()}
    assert (rows["A"].records, rows["A"].min_price, rows["A"].max_price, rows["A"].avg_price) == (1000, 0.0, 2997.0, 1498.5)
    assert abs(rows["A"].median - 1497) <= 30 and rows["A"].hi == rows["A"].q3 + 1.5 * (rows["A"].q3 - rows["A"].q1)
    assert rows["C"].records == 1 and rows["C"].median is None and rows["C"].lo is None and rows["C"].avg_price is None
    assert tuple(lag_profile(spark, path).first()) == (40.0, 40, 40, 40)


def test_open_bars_and_archive_are_all_bars(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    held = live.open_stream_bars(spark, tables, scratch).collect()
    archive = spark.read.parquet(f"{scratch}/archive").count()
    assert held and len(held) + archive == streams.stream_bars_kafka(spark, tables, console=False).count()


def test_only_one_whole_json_object_is_read(spark):
    texts = ['{"type": "match", "trade_id": 5}', ' {"type": "match"} ', '{"type": "match", "trade_id": "5"}', "{'type': 'match'}",
             '{"type": "match"} {"type": "match"}', '{"type": "match"},{"type": "match"}', '{"type": "match"} junk}', '[{"type": "match"}]',
             '{"type": "match"', "", "null", "7", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    read = {r.i: r.o for r in rows.select("i", json_object(F.col("text"), FEED_MESSAGE).alias("o")).collect()}
    assert [i for i in read if read[i] is not None] == [0, 1, 2]
    assert read[0].trade_id == 5 and read[2].trade_id is None
    trade = spark.createDataFrame([('{"symbol": "X", "price": 3}',)], "text string").select(json_object(F.col("text"), TRADE).alias("o")).first().o
    assert trade.price == 3.0


def test_a_stream_reads_only_the_named_table(spark, scratch):
    _topic(spark, [("X", 1.0, 10, 1)], f"{scratch}/kafka_trades.parquet")
    _topic(spark, [("X", 1.0, 10, 1)], f"{scratch}/kafka_trades.parquet.bak")
    assert [r.trade_count for r in streams.stream_bars_kafka(spark, scratch, console=False).collect()] == [1]
