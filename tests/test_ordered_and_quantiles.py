import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.functions.numbers import fixed_text
from candlewick.operators.ordered import retime, with_previous, with_previous_max
from candlewick.operators.quantiles import exact_quantiles


def _random_trades(n=3000, seed=7):
    """Made-up trades: one hot symbol with a third of the rows, many time ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sym = "HOT" if i % 3 == 0 else f"S{rnd.randint(0, 20)}"
        t = 1_000_000 + rnd.randint(0, 400) * 37
        cap = None if rnd.random() < 0.05 else t + rnd.randint(-50, 500)
        tid = None if rnd.random() < 0.03 else rnd.randint(0, 200)
        rows.append((sym, float(rnd.randint(1, 50)), 1.0, t, False, tid, cap))
    return rows


SCHEMA = ("symbol string, price double, quantity double, trade_time bigint, buyer_maker boolean, "
          "trade_id bigint, capture_time bigint")


def _order():
    return [F.coalesce(F.col("capture_time"), F.col("trade_time")).asc(), F.col("trade_time").asc(),
            F.col("trade_id").asc_nulls_first(), F.col("symbol").asc_nulls_first()]


def _pandas_sorted(rows):
    pdf = pd.DataFrame(rows, columns=["symbol", "price", "quantity", "trade_time", "buyer_maker", "trade_id",
                                      "capture_time"])
    pdf["_k"] = pdf["capture_time"].fillna(pdf["trade_time"])
    pdf["_id"] = pdf["trade_id"].fillna(-10**18)
    return pdf.sort_values(["_k", "trade_time", "_id", "symbol"], kind="stable").reset_index(drop=True)


def test_retime_matches_a_sequential_scan(spark):
    rows = _random_trades()
    df = spark.createDataFrame(rows, SCHEMA)
    for speed in (2.0, 20.0):
        got = retime(df, _order(), 0, speed, 5000.0, num_parts=5, position="pos").select(
            "pos", "trade_time").orderBy("pos").toPandas()
        pdf = _pandas_sorted(rows)
        gaps = pdf["trade_time"].diff()
        counted = [g if (not math.isnan(g)) and 0 < g / speed < 5000 else 0 for g in gaps]
        cum = pd.Series(counted).cumsum()
        want = [math.floor(c / speed) for c in cum]
        assert list(got["pos"]) == list(range(1, len(rows) + 1))
        assert list(got["trade_time"]) == want


def test_previous_and_running_max_match_a_sequential_scan(spark):
    rows = _random_trades(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    pdf = _pandas_sorted(rows)
    prev = with_previous(df, _order(), "trade_time", "prev", num_parts=6).collect()
    got = [r.trade_time - r.prev for r in prev if r.prev is not None]
    assert len(prev) - len(got) == 1
    assert sorted(got) == sorted(int(x) for x in pdf["trade_time"].diff().dropna())
    mx = with_previous_max(df, _order(), "price", "seen", num_parts=6).collect()
    assert sorted(r.seen for r in mx if r.seen is not None) == sorted(pdf["price"].cummax().shift(1).dropna())


def test_exact_quantiles_match_ranks(spark):
    rows = _random_trades(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.symbol: (r.q1, r.q2, r.q3)
           for r in exact_quantiles(df, "price", (0.25, 0.5, 0.75), ("q1", "q2", "q3"), by=["symbol"],
                                    num_parts=7).collect()}
    pdf = pd.DataFrame(rows, columns=SCHEMA.replace(",", "").split()[::2])
    for sym, g in pdf.groupby("symbol"):
        v = sorted(g["price"])
        n = len(v)
        assert got[sym] == tuple(v[math.ceil(Decimal(str(p)) * n) - 1] for p in (0.25, 0.5, 0.75))
    whole = exact_quantiles(df, "price", (0.99,), ("p99",), num_parts=4).first()
    v = sorted(pdf["price"])
    assert whole.p99 == v[math.ceil(Decimal("0.99") * len(v)) - 1]


def test_fixed_text_rounds_the_exact_binary_value(spark):
    rnd = random.Random(5)
    values = [1.005, 0.125, 2.675, -0.125, 0.0, -0.001, 123456.785, 0.03125, 1e-9, 99.995]
    values += [round(rnd.uniform(-1000, 1000), rnd.randint(0, 7)) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 3, 4):
        got = [r.t for r in df.select(fixed_text(F.col("x"), places).alias("t")).collect()]
        for v, t in zip(values, got):
            q = Decimal(v).copy_abs().quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
            assert t == ("-" if v < 0 else "") + str(q), (v, places, t)


def test_approximate_fences_stay_within_one_percent_of_rank(spark, data_root):
    from candlewick.plans.profile import iqr_fences
    tables = f"{data_root}/sf0.01"
    approx = {r.symbol: (r.q1, r.median, r.q3) for r in iqr_fences(spark, tables).collect()}
    prices = (spark.read.parquet(f"{tables}/captured_trades.parquet").where("price is not null")
              .groupBy("symbol").agg(F.sort_array(F.collect_list("price")).alias("v")).collect())
    for r in prices:
        v, n = r.v, len(r.v)
        for p, q in zip((0.25, 0.5, 0.75), approx[r.symbol]):
            target = math.ceil(Decimal(str(p)) * n)
            first, last = v.index(q) + 1, n - v[::-1].index(q)
            miss = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert miss <= 0.01 * n, (r.symbol, p, miss, n)


def test_approximate_lag_percentiles_stay_within_bound(spark, data_root):
    from candlewick.plans.profile import lag_stats
    tables = f"{data_root}/sf0.01"
    got = lag_stats(spark, tables).first()
    lags = sorted(r.l for r in spark.read.parquet(f"{tables}/captured_trades.parquet")
                  .select((F.col("capture_time") - F.col("trade_time")).alias("l")).where("l is not null").collect())
    n = len(lags)
    assert got.avg_lag == pytest.approx(sum(lags) / n)
    for p, q in zip((0.5, 0.95, 0.99), (got.p50, got.p95, got.p99)):
        target = math.ceil(Decimal(str(p)) * n)
        first, last = lags.index(q) + 1, n - lags[::-1].index(q)
        miss = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert miss <= 0.0001 * n
