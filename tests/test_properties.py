"""Properties of bars over random trades."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators.bars import ohlcv_bars
from candlewick.schemas import CAPTURED_TRADE

T0 = 1778077800000

# Made-up trades: few symbols and times, so bars collect several trades and ties.
trade = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.one_of(st.none(), st.integers(1, 500).map(float)),
    st.integers(0, 20).map(float),
    st.one_of(st.none(), st.integers(0, 600000).map(lambda d: T0 + d)),
    st.none(),
    st.one_of(st.none(), st.integers(0, 30)),
    st.none(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=60), st.integers(1, 5))
def test_bar_laws(spark, rows, parts):
    df = spark.createDataFrame(rows, CAPTURED_TRADE).repartition(parts)
    bars = ohlcv_bars(df).collect()
    timed = [r for r in rows if r[3] is not None]
    assert sum(b.trade_count for b in bars) == len(timed)
    assert sum(b.volume for b in bars) == sum(r[2] for r in timed)
    for b in bars:
        for v in (b.open, b.close):
            if v is not None:
                assert b.low <= v <= b.high
    assert sorted(bars) == sorted(ohlcv_bars(spark.createDataFrame(rows, CAPTURED_TRADE).coalesce(1)).collect())


def test_streaming_equals_batch_when_nothing_is_late(spark, data_root, scratch):
    from candlewick.plans.bars import kafka_batch_bars
    from candlewick.plans.streams import stream_bars_kafka
    from candlewick.operators.serving import to_serving_items
    tables = f"{data_root}/sf0.001"
    streamed = stream_bars_kafka(spark, tables, f"{scratch}/run")
    batch = to_serving_items(kafka_batch_bars(spark, tables))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.count() == batch.count() > 0
    assert streamed.where(F.col("trade_count") < 1).count() == 0


# Made-up records: any symbol text, extreme and tiny doubles, nulls anywhere.
record = st.tuples(
    st.one_of(st.none(), st.text(max_size=8)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1e12, allow_nan=False)),
    st.one_of(st.none(), st.integers(-2**62, 2**62)),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.integers(-2**62, 2**62)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    from collections import Counter

    from candlewick.operators.codec import decode_payload, encode_records
    from candlewick.schemas import TRADE
    df = spark.createDataFrame(rows, TRADE)
    back = decode_payload(encode_records(df), "value", TRADE).collect()
    assert Counter(tuple(r) for r in back) == Counter(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40).map(float)), min_size=1, max_size=80),
       st.integers(2, 9))
def test_exact_quantiles_do_not_depend_on_ranges(spark, rows, parts):
    from candlewick.operators.quantiles import exact_quantiles
    df = spark.createDataFrame(rows, "symbol string, price double")
    probs, names = (0.25, 0.5, 0.99), ("a", "b", "c")
    one = sorted(exact_quantiles(df, "price", probs, names, by=["symbol"], num_parts=1).collect())
    many = sorted(exact_quantiles(df, "price", probs, names, by=["symbol"], num_parts=parts).collect())
    assert one == many
