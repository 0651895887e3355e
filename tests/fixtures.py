"""Small hand-built inputs."""

from candlewick.schemas import CAPTURED_TRADE

# 2026-05-06 14:30:00 UTC; offsets below are milliseconds from it.
T0 = 1778077800000

# Ten trades made up for the tests, in arrival order: an out-of-order open, a time tie closed by the
# higher id, window edges, an exact repeat, an outlier, zero volume, an id
# shared across symbols, a null field and a negative lag.
TEN_TRADES = [
    ("BTCUSD", 102.0, 1.0, T0 + 20000, False, 2, T0 + 20120),
    ("BTCUSD", 100.0, 2.0, T0 + 0, True, 1, T0 + 100),
    ("BTCUSD", 104.0, 1.0, T0 + 59999, False, 4, T0 + 60149),
    ("BTCUSD", 98.0, 4.0, T0 + 59999, True, 3, T0 + 60129),
    ("BTCUSD", 101.0, 1.0, T0 + 60000, False, 5, T0 + 60110),
    ("BTCUSD", 101.0, 1.0, T0 + 60000, False, 5, T0 + 60900),
    ("BTCUSD", 500.0, 2.0, T0 + 70000, False, 6, T0 + 70140),
    ("ETHUSD", 10.0, 0.0, T0 + 5000, True, 1, T0 + 5090),
    ("SOLUSD", 5.0, 3.0, T0 + 1000, None, 1, T0 + 990),
    ("SOLUSD", 7.0, 1.0, T0 + 2000, True, 2, T0 + 2160),
]


def ten_trades(spark):
    return spark.createDataFrame(TEN_TRADES, CAPTURED_TRADE)
