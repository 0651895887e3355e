"""Price moves of small made-up trades."""

import pytest

from candlewick.operators import price_moves

TRADE = "symbol string, price double, trade_time long, buyer_maker boolean, trade_id long"


def test_later_price_crosses_steps_and_breaks_ties(spark):
    trades = spark.createDataFrame([
        ("A", 100.0, 59_999, True, 1), ("A", 110.0, 119_999, False, 3), ("A", 120.0, 119_999, False, 2),
        ("A", 500.0, 120_000, None, 4), ("A", None, 60_000, True, 5), ("A", 0.0, 60_000, True, 6), ("B", 7.0, -1, True, None)], TRADE)
    found = {(r.symbol, r.buyer_maker): (r.trades, r.avg_change_pct) for r in price_moves.change_after_trades(trades).collect()}
    to_last = ((500 - 110) / 110 + (500 - 120) / 120) * 50
    assert found == {("A", True): (1, 10.0), ("A", False): (2, pytest.approx(to_last)), ("A", None): (1, 0.0), ("B", True): (1, 0.0)}


def test_correlations_need_shared_hours_and_movement(spark):
    closes = {"A": [100, 110, 99, 120, 90], "B": [10, 11, 9.9, 12, 9], "C": [50, 45, 55, 40, 60], "D": [1, 2, 4, 8, 16],
              "E": [5, 6, None, 7, 8]}
    rows = [(s, float(p), hour * price_moves.HOUR_MS + 5, True, hour) for s, prices in closes.items() for hour, p in enumerate(prices) if p]
    found = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation)
             for r in price_moves.return_correlations(price_moves.hourly_returns(spark.createDataFrame(rows, TRADE))).collect()}
    assert set(found) == {("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D")}  # E has two returns only
    assert found["A", "B"] == (4, 1.0) and found["A", "C"][1] < -0.9 and found["A", "D"] == (4, None)
