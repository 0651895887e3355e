"""Jobs whose result is any one of several correct answers, checked by their laws
or against a plain Python computation."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from candlewick.plans import profile, serving


def test_dedupe_keeps_one_whole_input_row_per_key(spark, data_root):
    tables = f"{data_root}/odd"
    out = [tuple(r) for r in profile.dedupe_trades(spark, tables).collect()]
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/captured_trades.parquet").collect()]
    assert not Counter(out) - Counter(rows)
    keys = {(r[5], r[0]) for r in rows}
    assert len(out) == len(keys) == len({(r[5], r[0]) for r in out})


def _text(x: float, places: int) -> str:
    q = Decimal(x).copy_abs().quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 else "") + str(q)


def test_panel_text_matches_a_plain_computation(spark, data_root):
    tables = f"{data_root}/odd"
    items = spark.read.parquet(f"{tables}/bar_items.parquet").collect()
    current = {}
    for r in items:
        k = (r.symbol, r.window_start)
        if k not in current or r.batch_id > current[k].batch_id:
            current[k] = r
    history = {}
    for (sym, start), r in sorted(current.items()):
        history.setdefault(sym, []).append(r)
    want = {}
    for sym, rows in history.items():
        b = rows[:60][-1]
        f = {c: float(getattr(b, c)) if getattr(b, c) is not None else 0.0
             for c in ("open", "high", "low", "close", "volume", "vwap")}
        ch = (f["close"] - f["open"]) / f["open"] * 100 if f["open"] else 0.0
        want[sym] = (sym.replace("USD", "", 1), "$" + _text(f["close"], 2), "$" + _text(f["vwap"], 2),
                     ("+" if ch >= 0 else "") + _text(ch, 3) + "%", "$" + _text(f["high"], 2),
                     "$" + _text(f["low"], 2), _text(f["volume"], 4), b.trade_count or 0)
    got = {r.symbol: tuple(r)[1:] for r in serving.panel_text(spark, tables).collect()}
    assert got == want
