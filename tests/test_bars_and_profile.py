import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import quality as q
from candlewick.operators.bars import ohlcv_bars
from candlewick.operators.serving import to_serving_items
from fixtures import T0, ten_trades


def _utc(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_minute_bars(spark):
    rows = {(r.symbol, r.window_start): r for r in ohlcv_bars(ten_trades(spark)).collect()}
    assert len(rows) == 4
    b = rows[("BTCUSD", _utc(T0))]
    assert (b.open, b.high, b.low, b.close, b.volume, b.trade_count) == (100, 104, 98, 104, 8, 4)
    assert b.vwap == pytest.approx(99.75) and b.avg_price == pytest.approx(101)
    b = rows[("BTCUSD", _utc(T0 + 60000))]
    assert (b.open, b.high, b.low, b.close, b.volume, b.trade_count) == (101, 500, 101, 500, 4, 3)
    assert b.vwap == pytest.approx(300.5) and b.avg_price == pytest.approx(234)
    e = rows[("ETHUSD", _utc(T0))]
    assert (e.open, e.close, e.volume, e.trade_count, e.vwap) == (10, 10, 0, 1, None)
    s = rows[("SOLUSD", _utc(T0))]
    assert (s.open, s.close, s.volume, s.vwap) == (5, 7, 4, 5.5)


def test_bars_survive_repartitioning(spark):
    base = sorted(ohlcv_bars(ten_trades(spark)).collect())
    for n in (1, 3, 7):
        assert sorted(ohlcv_bars(ten_trades(spark).repartition(n)).collect()) == base


def test_bars_skip_null_prices_and_times(spark):
    # Made-up rows: a null price cannot open or close a bar; a null time is not counted.
    df = spark.createDataFrame(
        [("X", None, 1.0, T0, False, 1, None), ("X", 3.0, 1.0, T0 + 1, False, 2, None),
         ("X", 4.0, 1.0, None, False, 3, None)], ten_trades(spark).schema)
    [b] = ohlcv_bars(df).collect()
    assert (b.open, b.close, b.trade_count, b.volume, b.vwap) == (3.0, 3.0, 2, 2.0, 1.5)


def test_serving_items_round_half_up(spark):
    bars = spark.createDataFrame([("X", dt.datetime(2026, 5, 6, 14, 30), dt.datetime(2026, 5, 6, 14, 31),
                                   0.125, 1.005, 2.675, None, 0.1234565, 1, None, 1.0)],
                                 "symbol string, window_start timestamp, window_end timestamp, open double, "
                                 "high double, low double, close double, volume double, trade_count bigint, "
                                 "vwap double, avg_price double")
    [r] = to_serving_items(bars).collect()
    assert r.window_start == "2026-05-06T14:30:00Z" and r.window_end == "2026-05-06T14:31:00Z"
    assert str(r.open) == "0.13" and r.close is None and r.vwap is None
    assert str(r.high) in ("1.00", "1.01") and str(r.low) in ("2.67", "2.68")


def test_profile_of_ten_trades(spark):
    trades = ten_trades(spark)
    ov = q.overview(trades).first()
    assert (ov.records, ov.symbols, ov.span_sec) == (10, 3, 70.0)
    dup = q.duplicate_stats(trades).first()
    assert (dup.total, dup.unique, dup.duplicates, dup.duplicate_pct) == (10, 9, 1, 10.0)
    nulls = {r.column: r.nulls for r in q.null_counts(trades).collect()}
    assert nulls == {"symbol": 0, "price": 0, "quantity": 0, "trade_time": 0, "buyer_maker": 1,
                     "trade_id": 0, "capture_time": 0}
    fences = {r.symbol: (r.q1, r.median, r.q3, r.lo, r.hi) for r in q.iqr_fences(trades, rel_error=None).collect()}
    assert fences == {"BTCUSD": (100, 101, 104, 94, 110), "ETHUSD": (10, 10, 10, 10, 10), "SOLUSD": (5, 5, 7, 2, 10)}
    outliers = {r.symbol: r.outliers for r in q.outlier_counts(trades, q.iqr_fences(trades, rel_error=None)).collect()}
    assert outliers == {"BTCUSD": 1, "ETHUSD": 0, "SOLUSD": 0}
    lag = q.lag_stats(trades, rel_error=None).first()
    assert (lag.avg_lag, lag.p50, lag.p95, lag.p99) == (189.0, 120, 900, 900)
    score = q.quality_score(trades).first()
    assert score.score == pytest.approx(94.0)
    measured = q.quality_score(trades, measured=True).first()
    assert measured.score_measured == pytest.approx(100 * (0.4 * 69 / 70 + 0.3 * 0.9 + 0.3 * 0.9))
    prof = q.profile(trades).first()
    assert (prof.records, prof.symbols, prof.duplicates, prof.null_columns, prof.outliers) == (10, 3, 1, 1, 1)
    assert (prof.lag_p50, prof.lag_p95, prof.lag_p99) == (120, 900, 900) and prof.score == pytest.approx(94.0)


def test_empty_capture_scores_100(spark):
    empty = ten_trades(spark).where(F.lit(False))
    assert q.quality_score(empty).first().score == pytest.approx(100.0)
    assert q.profile(empty).first().score == pytest.approx(100.0)
    lag = q.lag_stats(empty, rel_error=None).first()
    assert (lag.avg_lag, lag.p50) == (None, None)


def test_dedupe_earliest_prefers_known_capture_time(spark):
    df = spark.createDataFrame([("X", 1.0, 1.0, T0, False, 7, None), ("X", 2.0, 1.0, T0, False, 7, T0 + 5),
                                ("X", 3.0, 1.0, T0, False, 7, T0 + 3)], ten_trades(spark).schema)
    [r] = q.dedupe_earliest(df).collect()
    assert r.price == 3.0


def test_exact_sums_do_not_depend_on_partitioning(spark, data_root):
    trades = spark.read.parquet(f"{data_root}/sf0.01/captured_trades.parquet")
    base = sorted(ohlcv_bars(trades.coalesce(1), exact_sums=True).collect())
    assert sorted(ohlcv_bars(trades.repartition(13), exact_sums=True).collect()) == base
    plain = {(r.symbol, r.window_start): r.volume for r in ohlcv_bars(trades).collect()}
    assert all(r.volume == pytest.approx(plain[(r.symbol, r.window_start)]) for r in base)


def test_profile_without_capture_time_has_no_lag(spark):
    prof = q.profile(ten_trades(spark).drop("capture_time")).first()
    assert (prof.records, prof.duplicates, prof.outliers) == (10, 1, 1)
    assert (prof.lag_avg, prof.lag_p50, prof.lag_p99) == (None, None, None)
    assert prof.score == pytest.approx(94.0)
