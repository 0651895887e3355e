import datetime as dt
import json
import os
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlewick.plans.streams import backfill_bars_from_capture, backfill_captured_trades
from candlewick.sinks.files import write_capture
from candlewick.sources.brokers import stream_kafka_envelopes
from candlewick.streaming.bars import (AVAILABLE_NOW, PipelinePaths, Trigger, idle_batches, run_to_completion,
                                      run_until_any_stops, start_console, start_pipeline, stream_bars)

T0 = 1778077800000  # a minute boundary

# Made-up micro-batches of (seconds after T0, trade id); None is a trade without a time.
BATCHES = [[(10, 1), (50, 2), (50, 2)], [(95, 3)], [(20, 4)], [(25, 5), (61, 6), (None, 7)], [(200, 8)]]

ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                      ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
                      ("timestampType", pa.int32())])

CAPTURED_TRADE_DDL = ("symbol string, price double, quantity double, trade_time bigint, buyer_maker boolean, "
                      "trade_id bigint, capture_time bigint")


def _write_batches(folder, batches, first_offset=0):
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = []
        for sec, tid in batch:
            t = None if sec is None else T0 + sec * 1000
            value = json.dumps({"symbol": "BTCUSD", "price": 100.0 + tid, "quantity": 1.0, "trade_time": t,
                                "buyer_maker": False, "trade_id": tid}).encode()
            rows.append({"key": b"BTCUSD", "value": value, "topic": "trades-raw", "partition": 0, "offset": offset,
                         "timestamp": dt.datetime.fromtimestamp((T0 + 60000 * (first_offset + i) + offset) / 1000,
                                                                dt.timezone.utc),
                         "timestampType": 0})
            offset += 1
        path = f"{folder}/batch-{first_offset + i:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, ENVELOPE), path)
        stamp = 1_700_000_000 + first_offset + i
        os.utime(path, (stamp, stamp))
    return offset


def _run(spark, folder, root, dedupe=False, finish=True):
    env = stream_kafka_envelopes(spark, folder, files_per_trigger=1)
    bars = stream_bars(env, "value", "30 seconds", dedupe_keys=("trade_id", "symbol") if dedupe else None)
    paths = PipelinePaths.under(root)
    with idle_batches(spark, finish):
        run_to_completion(start_pipeline(bars, paths, AVAILABLE_NOW))
    return paths


def _counts(df):
    start = F.unix_millis(F.col("window_start").cast("timestamp")) - F.lit(T0)
    return {(int(r.s) // 1000): r.trade_count for r in df.select(start.alias("s"), "trade_count").collect()}


def _per_batch(spark, serving):
    items = spark.read.parquet(serving)
    out = {}
    for b in sorted(r.batch_id for r in items.select("batch_id").distinct().collect()):
        out[b] = _counts(items.where(F.col("batch_id") == b))
    return out


def test_late_data_script(spark, scratch):
    _write_batches(f"{scratch}/in", BATCHES)
    paths = _run(spark, f"{scratch}/in", f"{scratch}/out")
    assert _per_batch(spark, paths.serving) == {0: {0: 3}, 1: {60: 1}, 2: {0: 4}, 3: {60: 2}, 4: {180: 1}}
    assert _counts(spark.read.parquet(paths.archive)) == {0: 4, 60: 2}


def test_dedupe_within_watermark_drops_late_repeats(spark, scratch):
    _write_batches(f"{scratch}/in", BATCHES)
    paths = _run(spark, f"{scratch}/in", f"{scratch}/out", dedupe=True)
    assert _counts(spark.read.parquet(paths.archive)) == {0: 2, 60: 1}


def test_restart_resumes_from_checkpoints(spark, scratch):
    whole = _run(spark, _copy_all(scratch), f"{scratch}/whole")
    folder = f"{scratch}/parts"
    offset = _write_batches(folder, BATCHES[:2])
    _run(spark, folder, f"{scratch}/resumed", finish=False)
    _write_batches(folder, BATCHES[2:], first_offset=offset)
    resumed = _run(spark, folder, f"{scratch}/resumed")
    assert _counts(spark.read.parquet(resumed.archive)) == _counts(spark.read.parquet(whole.archive))
    from candlewick.operators.serving import current_items
    def cur(p):
        return sorted(map(tuple, current_items(spark.read.parquet(p)).drop("batch_id").collect()))

    assert cur(resumed.serving) == cur(whole.serving)


def _copy_all(scratch):
    folder = f"{scratch}/all"
    _write_batches(folder, BATCHES)
    return folder


def test_upsert_is_idempotent(spark, scratch):
    from candlewick.operators.serving import current_items
    from candlewick.sinks.serving import upsert_batch
    cols = ("symbol string, window_start string, window_end string, open decimal(18,2), high decimal(18,2), "
            "low decimal(18,2), close decimal(18,2), volume decimal(24,6), trade_count bigint, vwap decimal(18,2), "
            "avg_price decimal(18,2)")
    a = spark.createDataFrame([("X", "2026-05-06T14:30:00Z", "2026-05-06T14:31:00Z", 1, 1, 1, 1, 1, 1, 1, 1)],
                              cols.replace("decimal(18,2)", "int").replace("decimal(24,6)", "int")).selectExpr(
        "symbol", "window_start", "window_end", *[f"cast({c} as decimal(18,2)) as {c}" for c in
                                                   ("open", "high", "low", "close")],
        "cast(volume as decimal(24,6)) as volume", "cast(trade_count as bigint) as trade_count",
        "cast(vwap as decimal(18,2)) as vwap", "cast(avg_price as decimal(18,2)) as avg_price")
    b = a.withColumn("trade_count", F.lit(2).cast("bigint"))
    path = f"{scratch}/serving"
    upsert_batch(a, path, 0)
    upsert_batch(b, path, 1)
    upsert_batch(b, path, 1)
    rows = current_items(spark.read.parquet(path)).collect()
    assert len(rows) == 1 and rows[0].trade_count == 2 and rows[0].batch_id == 1
    assert spark.read.parquet(path).count() == 2



def test_batch_model_of_late_drops_matches_the_stream(spark, scratch):
    from candlewick.operators.codec import decode_payload
    from candlewick.operators.lateness import late_drop_summary, trigger_late_marks
    from candlewick.plans.streams import stream_late_drops
    folder = f"{scratch}/in"
    _write_batches(folder, BATCHES)
    streamed = stream_late_drops(spark, folder, f"{scratch}/out").first()
    records = decode_payload(spark.read.parquet(folder), "value", keep=("timestamp",))
    model = late_drop_summary(trigger_late_marks(records, F.unix_millis(F.col("timestamp")))).first()
    assert (streamed.trades, streamed.dropped) == (model.trades, model.dropped) == (8, 1)


def test_an_idle_minute_moves_the_watermark_on(spark, scratch):
    """Made-up trades: one at 200 s in the first minute, none in the second, a late one in the third."""
    from candlewick.operators.codec import decode_payload
    from candlewick.operators.lateness import late_drop_summary, trigger_late_marks
    _write_batches(f"{scratch}/in", [[(200, 1)]])
    _run(spark, f"{scratch}/in", f"{scratch}/out")  # ends with a batch without data, as an idle trigger is
    _write_batches(f"{scratch}/in", [[(20, 2)]], first_offset=2)
    paths = _run(spark, f"{scratch}/in", f"{scratch}/out")
    records = decode_payload(spark.read.parquet(f"{scratch}/in"), "value", keep=("timestamp",))
    model = late_drop_summary(trigger_late_marks(records, F.unix_millis(F.col("timestamp")))).first()
    counted = spark.read.parquet(paths.serving).agg(F.sum("trade_count")).first()[0]
    assert (model.trades, model.dropped) == (2, 1) and model.trades - model.dropped == counted


def test_progress_counters_account_for_every_record(spark, scratch):
    from candlewick.plans.streams import run_envelope_pipeline
    from candlewick.streaming.progress import progress_log
    folder = f"{scratch}/in"
    _write_batches(folder, BATCHES)
    history = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(history, 2)  # fewer than there are micro-batches
    try:
        with progress_log(spark) as log:
            queries = run_envelope_pipeline(spark, folder, None, PipelinePaths.under(f"{scratch}/out"), files_per_trigger=1)
            rows = log.table(spark, queries).collect()
    finally:
        spark.conf.unset(history)
    records = sum(len(b) for b in BATCHES)
    for name in ("bar_archive", "bar_serving"):
        mine = [r for r in rows if r.query == name]
        assert sum(r.input_rows > 0 for r in mine) == len(BATCHES)
        assert sum(r.input_rows for r in mine) == records
        assert sum(r.without_time or 0 for r in mine) == 1


def test_upsert_into_a_key_value_store(spark, scratch):
    from candlewick.streaming.bars import start_upsert

    def store():
        class Store:
            """A fake key-value store: items must be whole serving items."""

            def put_items(self, items):
                for item in items:
                    assert set(item) >= {"symbol", "window_start", "window_end", "trade_count"}
        return Store()

    folder = f"{scratch}/in"
    _write_batches(folder, BATCHES)
    bars = stream_bars(stream_kafka_envelopes(spark, folder, files_per_trigger=1), "value", "30 seconds")
    run_to_completion([start_upsert(bars, None, f"{scratch}/checkpoint", AVAILABLE_NOW, store=store)])


def test_a_table_of_part_files_streams_whole(spark, scratch):
    """Made-up trades in part files that overlap in time."""
    rows = [("BTCUSD", 100.0 + i, 1.0, T0 + i * 1000, False, i, T0 + i * 1000 + 50) for i in range(600)]
    trades = spark.createDataFrame(rows, CAPTURED_TRADE_DDL)
    trades.repartition(5).write.parquet(f"{scratch}/captured_trades.parquet")
    bars = backfill_captured_trades(spark, scratch, f"{scratch}/out")
    assert bars.agg(F.sum("trade_count")).first()[0] >= 540


def test_a_json_backfill_goes_on_with_new_files(spark, scratch):
    """Made-up trades, one a second; a later run reads only the capture files added since."""
    def add(seconds):
        rows = [("BTCUSD", 100.0 + i, 1.0, T0 + i * 1000, False, i, T0 + i * 1000 + 50) for i in seconds]
        write_capture(spark.createDataFrame(rows, CAPTURED_TRADE_DDL), f"{scratch}/capture")

    def backfilled():
        return _counts(backfill_bars_from_capture(spark, f"{scratch}/capture", f"{scratch}/out"))

    add(range(0, 120))
    assert backfilled() == {0: 60}
    add(range(120, 301))
    assert backfilled() == {0: 60, 60: 60, 120: 60, 180: 60}
    assert spark.read.parquet(f"{scratch}/out/archive").count() == 4
    backfilled()
    assert spark.read.parquet(f"{scratch}/out/archive").count() == 4


def test_the_monitor_prints_each_changed_bar_whole(spark, scratch, capsys):
    _write_batches(f"{scratch}/in", BATCHES[:3])
    bars = stream_bars(stream_kafka_envelopes(spark, f"{scratch}/in", files_per_trigger=1))
    run_to_completion([start_console(bars, AVAILABLE_NOW)])
    lines = capsys.readouterr().out.splitlines()
    header = " | ".join(bars.columns)
    assert lines.count(header) >= 3 and lines[:2] == ["Batch 0", header]
    printed = [dict(zip(bars.columns, line.split(" | "))) for line in lines if line.startswith("BTCUSD")]
    assert [(row["trade_count"], row["close"]) for row in printed] == [("3", "102.0"), ("1", "103.0"), ("4", "102.0")]


def test_a_live_run_ends_when_one_query_stops(spark, scratch):
    _write_batches(f"{scratch}/in", BATCHES[:1])
    paths = PipelinePaths.under(f"{scratch}/out")
    bars = stream_bars(stream_kafka_envelopes(spark, f"{scratch}/in"))
    queries = start_pipeline(bars, paths, Trigger("1 second"), console=Trigger("1 second"))

    def feed_then_stop():
        for query in queries:
            query.processAllAvailable()
        _write_batches(f"{scratch}/in", BATCHES[1:2], first_offset=3)
        deadline = time.time() + 60
        while time.time() < deadline and len(_per_batch(spark, paths.serving)) < 2:
            time.sleep(0.5)
        queries[0].stop()

    other = threading.Thread(target=feed_then_stop)
    other.start()
    run_until_any_stops(spark, queries)
    other.join()
    assert not any(query.isActive for query in queries)
    assert list(_per_batch(spark, paths.serving).values()) == [{0: 3}, {60: 1}]  # idle batches write nothing
